"""Text helpers that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def tidy_city(city: pd.Series) -> pd.Series:
    """Trim surrounding blanks of a city string and normalize it to Unicode NFC, with its case kept."""
    return city.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip(" ")))


@F.pandas_udf(StringType())
def canonical_city(city: pd.Series) -> pd.Series:
    """Trim surrounding blanks, normalize to Unicode NFC and lower-case a city string."""
    return city.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s.strip(" ")).lower()
    )
