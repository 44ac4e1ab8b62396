"""Vertical tags: the pipe-separated text of the user export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tags(text: Column) -> Column:
    """Split at every pipe, keeping pieces exactly (empty ones too); null or empty text is []."""
    return F.when(text.isNull() | (text == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(text, r"\|", -1)
    )
