"""Small synthetic corpora for tests."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from practice_marts.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Covers null, empty, blank and non-alphabetic text, plus non-ASCII and unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "12 !?",
    "a\xa0b\u2003c \x1cd\x00e",
    "😀 Ünï ÇA\r\nİ",
]

# Names that the operators use for their temporary columns.
_CONFLICTING_COLUMN_NAMES = (
    "count digest draw label n node pattern row shingle size tile word words _salt _hot_key"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, schema_ddl: str, rows):
    schema = StructType.fromDDL(schema_ddl)
    return create_small_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def documents(spark, texts, lang="en", source="web"):
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, DOCUMENT_SCHEMA, rows)


def add_conflicting_columns(df, *output_columns: str):
    """Add columns that collide with temporary and output columns, plus one with a dotted name."""
    return df.withColumns(
        {
            name: F.lit("own")
            for name in (*_CONFLICTING_COLUMN_NAMES, "a.b", *output_columns)
        }
    )


def assert_conflicting_columns_preserved(df) -> None:
    """Assert that the conflicting columns are unchanged and all column names are unique."""
    assert len(set(df.columns)) == len(df.columns)
    distinct_rows = df.select(*_CONFLICTING_COLUMN_NAMES, "`a.b`").distinct().collect()
    assert [set(row) for row in distinct_rows] == [{"own"}]


def collect_sorted(df, key="doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def stored(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, count: int, alphabet=string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_sentence(
    rng: random.Random, count: int, alphabet=string.ascii_lowercase
) -> str:
    return " ".join(generate_words(rng, count, alphabet)).capitalize() + "."
