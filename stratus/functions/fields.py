"""The hourly record: its raw fields, output types, output names and rules.

These values define the document format of the weather sink and must stay as
they are for documents to line up with those already loaded.
"""

from __future__ import annotations

# The twelve raw fields of an hourly record, in the order the provider sends them.
RAW_FIELDS: tuple[str, ...] = (
    "time", "temp", "dwpt", "rhum", "prcp", "snow",
    "wdir", "wspd", "wpgt", "pres", "tsun", "coco",
)

# Measurement fields, that is every raw field except the time key.
MEASUREMENT_FIELDS: tuple[str, ...] = RAW_FIELDS[1:]

# Spark type of each raw field once cleaned.
OUTPUT_TYPES: dict[str, str] = {
    "time": "string",
    "temp": "float",
    "dwpt": "float",
    "rhum": "int",
    "prcp": "float",
    "snow": "int",
    "wdir": "int",
    "wspd": "float",
    "wpgt": "float",
    "pres": "float",
    "tsun": "int",
    "coco": "string",
}

# Readable document name of each raw field.
OUTPUT_NAMES: dict[str, str] = {
    "time": "timestamp",
    "temp": "temperature",
    "dwpt": "dewPoint",
    "rhum": "relativeHumidity",
    "prcp": "precipitation",
    "snow": "snowDepth",
    "wdir": "windDirection",
    "wspd": "windSpeed",
    "wpgt": "peakWindGust",
    "pres": "pressure",
    "tsun": "sunshine",
    "coco": "weatherCondition",
}

# Inclusive plausibility bounds (lower, upper); None means unbounded on that side.
# Only these seven fields are checked; wdir, wpgt, tsun and coco are not.
RANGE_RULES: dict[str, tuple[float | None, float | None]] = {
    "temp": (-50.0, 60.0),
    "dwpt": (-50.0, 60.0),
    "rhum": (0.0, 100.0),
    "prcp": (0.0, None),
    "snow": (0.0, None),
    "wspd": (0.0, None),
    "pres": (870.0, 1085.0),
}
CHECKED_FIELDS: tuple[str, ...] = tuple(RANGE_RULES)

# Weather condition labels for codes 1 to 27, in code order.
WEATHER_CONDITIONS: tuple[str, ...] = (
    "clear", "fair", "cloudy", "overcast", "fog", "freezing fog",
    "light rain", "rain", "heavy rain", "freezing rain", "heavy freezing rain",
    "sleet", "heavy sleet", "light snowfall", "snowfall", "heavy snowfall",
    "rain shower", "heavy rain shower", "sleet shower", "heavy sleet shower",
    "snow shower", "heavy snow shower", "lightning", "hail", "thunderstorm",
    "heavy thunderstorm", "storm",
)

# Document columns of the sink, in order (the cleaned record plus its station label).
DOCUMENT_COLUMNS: tuple[str, ...] = tuple(OUTPUT_NAMES[f] for f in RAW_FIELDS) + ("climateStation",)

# Float document columns (the ones where older lossy loads left NaN).
FLOAT_DOCUMENT_COLUMNS: tuple[str, ...] = tuple(
    OUTPUT_NAMES[f] for f in RAW_FIELDS if OUTPUT_TYPES[f] == "float"
)

# Mean Earth radius used by every great-circle distance, in km.
EARTH_RADIUS_KM = 6371.0
