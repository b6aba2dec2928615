"""Carrying a table's own columns through a computation without clashes of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_rows(df: DataFrame, *replaced: str) -> F.Column:
    """All columns of `df` but the replaced ones, as one struct `row`."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in replaced]).alias("row")


def with_rows(df: DataFrame, *added: str) -> DataFrame:
    """The columns held in `row`, followed by those of `added`."""
    held = [F.col(f"row.`{name}`") for name in df.schema["row"].dataType.names]
    return df.select(*held, *added)
