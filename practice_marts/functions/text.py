"""Normalization of user-entered text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from practice_marts.schemas import TEXT


def lower_case(text: Column) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the system locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


@F.pandas_udf(TEXT)
def compose(text: pd.Series) -> pd.Series:
    """Normalize to Unicode NFC, which has no Spark built-in. Apply this UDF to distinct values."""
    return text.astype(object).str.normalize("NFC")
