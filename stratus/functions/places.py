"""Place-label normalisation shared by every query that groups by place.

A place is the label NFC-normalised, stripped of surrounding white space and
case-folded, so ``" Oslo"``, ``"OSLO"`` and a decomposed ``"Ålesund"`` match
their plain spellings. Spark has no Unicode normalisation built in, so this
one step is an Arrow-batched pandas UDF over a single string column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_place_text(label: str | None) -> str | None:
    """Plain-Python form of the place rule (NFC, strip, casefold)."""
    if label is None:
        return None
    return unicodedata.normalize("NFC", label).strip().casefold()


@pandas_udf(StringType())
def _normalize_place_udf(labels: pd.Series) -> pd.Series:
    return labels.map(normalize_place_text, na_action="ignore")


def normalize_place(label: Column | str) -> Column:
    """Column expression giving the normalised place of a label."""
    c = F.col(label) if isinstance(label, str) else label
    return _normalize_place_udf(c)
