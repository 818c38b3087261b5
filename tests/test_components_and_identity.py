"""Connected components of any shape; document ids and load times through appends and rewrites."""

import datetime as dt
from stratus.models.weather_models import reading_anomaly_score
from stratus.operators.components import connected_components


def test_a_chain_and_a_star_are_one_component_each(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1100)]
    links = spark.createDataFrame(chain + star + [(7, 7), (5, None), (1, 0), (2000, 2000)], "a int, b int")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1100)}
    assert connected_components(links.limit(0)).count() == 0


def test_an_hour_seen_once_has_an_anomaly_score(spark):
    # made-up readings: one hour of May seen once, others often
    rows = [("S1", dt.datetime(2020, 5, 1 + d, 3), 10.0 + d % 3, 5.0, 1010.0, 70, 10.0) for d in range(20)] + [("S1", dt.datetime(2020, 7, 1, 9), 11.0, 5.0, 1010.0, 70, 10.0)]
    s = spark.createDataFrame(rows, "station_id string, obs_time timestamp, temperature float, dewPoint float, pressure float, relativeHumidity int, windSpeed float")
    assert reading_anomaly_score(s).where("score is null").count() == 0
