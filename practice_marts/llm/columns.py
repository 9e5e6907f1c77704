"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Normalise text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def word_count(column: Column | str = "text") -> Column:
    return F.regexp_count(sanitize_text(column), F.lit(WORD_PATTERN)).cast("long")


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing predicate pushdown from evaluating it twice."""
    return df.withColumn(name, F.explode(F.array(value)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, overwriting any column of the same name."""
    name = temp_column_name()
    return unnest(with_column_computed_once(df, name, struct), name)


def unnest(df: DataFrame, name: str) -> DataFrame:
    """Flatten the struct column ``name`` into its fields, overwriting columns of the same name."""
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def with_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` where ``new_text`` is not null, and update ``n_chars`` if present."""
    columns = {"text": F.coalesce(new_text, "text")}
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumns(columns)
