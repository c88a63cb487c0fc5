"""JSON payload codecs as column expressions.

Payloads are parsed once into a VARIANT (``try_parse_json``), which keeps the
job JVM-side and lenient: a truncated or non-JSON value becomes null instead
of failing the task. Fields are then read by path with a target type, so field
order, extra fields and numbers sent as strings are all handled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a JSON integer (optional minus sign, then digits) and of a digit string.
_INTEGER_TEXT = "^-?[0-9]+$"
_DIGITS_TEXT = "^[0-9]+$"


def parse(value: Column) -> Column:
    """VARIANT of a JSON text; null when the text is null or not valid JSON."""
    return F.try_parse_json(value)


def is_json_null(variant: Column) -> Column:
    """True for the JSON literal ``null``."""
    return F.coalesce(F.is_variant_null(variant), F.lit(False))


def is_object(variant: Column) -> Column:
    """True when the parsed value is a JSON object."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def get_string(variant: Column, field: str) -> Column:
    """A top-level field as text; null when absent or JSON null."""
    return F.try_variant_get(variant, f"$.{field}", "string")


def get_typed(variant: Column, field: str, type_name: str) -> Column:
    return F.try_variant_get(variant, f"$.{field}", type_name)


def get_integer_id(variant: Column, field: str = "id") -> Column:
    """A 64-bit id sent as a JSON integer or as a string of digits; else null.

    Fractions, exponents, signs inside strings and values beyond 64 bits give null.
    """
    kind = F.schema_of_variant(F.try_variant_get(variant, f"$.{field}", "variant"))
    text = get_string(variant, field)
    number = (kind == "BIGINT") & text.rlike(_INTEGER_TEXT)
    digits = (kind == "STRING") & text.rlike(_DIGITS_TEXT)
    return F.when(number | digits, text.try_cast("bigint"))


def encode_struct(col: Column) -> Column:
    """JSON text of a struct or array; null fields are left out, null stays null."""
    return F.to_json(col, {"ignoreNullFields": "true"})
