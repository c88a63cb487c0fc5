"""Deterministic placeholder scores.

The default language model gives each mention scores in [0, 1) that carry no
meaning. They are derived from an MD5 of the post id, the token position and
the field name, so a retried task or another engine computes the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 13 hex digits = 52 bits, exactly representable in a double.
_HEX_DIGITS = 13


def unit_hash(*parts: Column) -> Column:
    """A value in [0, 1) from the MD5 of ``parts`` joined with ':'."""
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    as_long = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("double")
    return as_long / F.lit(float(16 ** _HEX_DIGITS))


def placeholder_scores(id_col: Column, position: Column) -> dict[str, Column]:
    return {
        "sentiment_score": unit_hash(id_col, position, F.lit("sentiment_score")),
        "sentiment_magnitude": unit_hash(id_col, position, F.lit("sentiment_magnitude")),
        "salience": unit_hash(id_col, position, F.lit("salience")),
    }
