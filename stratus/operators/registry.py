"""Checks on the station registry: labelling problems and co-located stations."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from stratus.operators.components import connected_components


@pandas_udf(StringType())
def _fold_name(names: pd.Series) -> pd.Series:
    return names.map(lambda s: s.strip(" ").casefold(), na_action="ignore")
