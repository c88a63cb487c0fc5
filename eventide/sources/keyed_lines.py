"""``key|json`` text lines, the format a console producer loads.

The key is the text before the first ``|`` (untrimmed); the value is the rest.
A line without ``|`` has a null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_key_value(line: Column) -> tuple[Column, Column]:
    parts = F.split(line, "\\|", 2)
    has_separator = F.size(parts) == 2
    key = F.when(has_separator, parts.getItem(0))
    value = F.when(has_separator, parts.getItem(1)).otherwise(line)
    return key, value


def with_key_value(df: DataFrame, line_col: str = "line") -> DataFrame:
    key, value = split_key_value(F.col(line_col))
    return df.withColumn("line_key", key).withColumn("line_value", value)
