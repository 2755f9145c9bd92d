"""Column expressions that read typed fields out of a JSON order message.

Messages are parsed once into a VARIANT with ``try_parse_json`` (strict JSON:
double quotes only, no NaN), so that every field keeps its
JSON type.  That lets the decoder tell a JSON number from numeric text, an
explicit ``null`` from a missing key, and an object from an array, all inside
the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds as reported by schema_of_variant for a scalar value.
_TEXT = "STRING"
_JSON_NULL = "VOID"
_BOOLEAN = "BOOLEAN"


def parse_single_object(text: Column, keys: tuple[str, ...]) -> Column:
    """Parse ``text`` as exactly one JSON object and pick ``keys`` from it.

    Returns a struct with one VARIANT field per key (SQL null for a missing
    key, a variant null for an explicit JSON null), or null when the text is
    not exactly one JSON object.  ``try_parse_json`` stops after the first
    value, so the text becomes the first element of an array whose second is a
    hash of the text: only if the text is one value does the hash come second.
    Keys match exactly (case-sensitive); of a repeated key the last value
    counts, given ``spark.sql.variant.allowDuplicateKeys``.
    """
    struct_type = "struct<" + ",".join(f"`{k}`:variant" for k in keys) + ">"
    seal = F.xxhash64(text)
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    whole = F.try_variant_get(sealed, "$[1]", "bigint") == seal
    return F.when(whole, F.try_variant_get(sealed, "$[0]", struct_type))


def is_present(raw: Column) -> Column:
    """True when the key exists, whatever its value (JSON null included)."""
    return raw.isNotNull()


def json_kind(raw: Column) -> Column:
    """Type name of a raw field (``STRING``, ``BIGINT``, ``DECIMAL(4,2)`` ...)."""
    return F.schema_of_variant(raw)


def is_json_null(raw: Column) -> Column:
    return F.coalesce(F.is_variant_null(raw), F.lit(False))


def is_json_number(raw: Column) -> Column:
    kind = json_kind(raw)
    return (
        raw.isNotNull()
        & ~kind.isin(_TEXT, _JSON_NULL, _BOOLEAN)
        & ~kind.startswith("OBJECT")
        & ~kind.startswith("ARRAY")
    )


def text_value(raw: Column) -> Column:
    """A text field as written (exact, untrimmed); JSON null gives null.

    Numbers or booleans given where text is expected are kept as their JSON
    text, objects and arrays as their JSON.
    """
    return F.try_variant_get(raw, "$", "string")


def decimal_value(raw: Column, precision: int = 18, scale: int = 6) -> Column:
    """A JSON number or numeric text as decimal; anything else gives null."""
    dtype = f"decimal({precision},{scale})"
    from_number = F.try_variant_get(raw, "$", dtype)
    from_text = F.try_variant_get(raw, "$", "string").try_cast(dtype)
    kind = json_kind(raw)
    return F.when(is_json_number(raw), from_number).when(kind == _TEXT, from_text)


def integral_value(raw: Column) -> Column:
    """An integral JSON number as bigint; text, fractions and overflow give null."""
    written = F.try_variant_get(raw, "$", "string")
    whole = F.regexp_extract(written, r"^(-?\d+)(?:\.0*)?$", 1).try_cast("bigint")
    wide = F.try_variant_get(raw, "$", "double")  # numbers with an exponent
    from_wide = F.when(wide == F.floor(wide), wide.try_cast("bigint"))
    return F.when(is_json_number(raw), F.when(json_kind(raw) == "DOUBLE", from_wide).otherwise(whole))


# An ISO-8601 timestamp: date, optionally time and fraction, and a zone suffix
# (Z, a +hh:mm offset), which is ignored.
_TS = r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)\s*(?:[Zz]|[+-]\d{2}(?::?\d{2})?)?$"


def wall_clock_timestamp(text: Column) -> Column:
    """Wall-clock time as written in ISO-8601 text, zone suffix ignored.

    Text that is no such time (junk, a bare year, a date followed by something
    else) gives null, as does an impossible date.  Fractions beyond
    microseconds are cut.
    """
    head = F.regexp_extract(text, _TS, 1)
    micros = F.regexp_replace(head, r"(\.\d{6})\d+$", "$1")
    return F.when(head != "", micros.try_cast("timestamp_ntz"))
