"""Quote identifiers and literals for DDL statements, which do not support bind parameters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import StructField


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_table_name(name: str) -> str:
    """Quote each part of a dot-separated table name."""
    return ".".join(map(quoted_name, name.split(".")))


def quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_column_definitions(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted_name(field.name)} {field.dataType.simpleString()}" for field in fields
    )
