"""Typed access to fields of JSON text parsed into a VARIANT.

App logs are untrusted JSON: a field may be missing, JSON null, a number where text is expected or
the other way round. Parsing once into a VARIANT and checking each leaf's type keeps the exact
semantics (a quoted "123" is not the number 123) without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """VARIANT of the JSON text, or NULL when it is not one valid JSON value. An object with a repeated key is
    not valid. The parser stops after the first value, so the text is read as the first of an array's two elements.
    The second, the text's own hash, is in its place only if the text is one value, which no bracket closes early."""
    mark = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(whole, "$[1]", "bigint") == mark) & F.variant_get(whole, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(whole, "$[0]", "variant"))


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text parsed and its top-level value is a JSON object."""
    return parsed.isNotNull() & text.rlike(r"^[ \t\r\n]*\{")


def _path(key: str) -> str:
    return f"$['{key}']"


def leaf(parsed: Column, key: str) -> Column:
    """The VARIANT under ``key`` of a JSON object (NULL when absent)."""
    return F.variant_get(parsed, _path(key), "variant")


def leaf_type(parsed: Column, key: str) -> Column:
    """Type name of the value under ``key``: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID ..."""
    return F.schema_of_variant(leaf(parsed, key))


def string_field(parsed: Column, key: str) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(leaf_type(parsed, key) == "STRING", F.try_variant_get(parsed, _path(key), "string"))


def text_field(parsed: Column, key: str) -> Column:
    """Strings as given, numbers as their decimal text; NULL when absent or JSON null."""
    return F.try_variant_get(parsed, _path(key), "string")


# ---- leaf columns ------------------------------------------------------------------------------
# Decoders read each key of a message once: ``leaf_struct`` yields, per key, the value's type name
# (``_t_<key>``), its text (``_s_<key>``) and, for integer keys, its 64-bit value (``_n_<key>``).
# The typed accessors below then only compare those columns.

def leaf_struct(parsed: Column, keys: list[str], integer_keys: list[str], typed_keys: list[str]) -> list[Column]:
    """Leaf columns of ``keys``; type names only for ``typed_keys`` (plain text fields skip them)."""
    cols = []
    for k in keys:
        if k in typed_keys:
            cols.append(leaf_type(parsed, k).alias(f"_t_{k}"))
        cols.append(text_field(parsed, k).alias(f"_s_{k}"))
        if k in integer_keys:
            cols.append(F.try_variant_get(parsed, _path(k), "bigint").alias(f"_n_{k}"))
    return cols


def _t(k: str) -> Column:
    return F.col(f"_t_{k}")


def _s(k: str) -> Column:
    return F.col(f"_s_{k}")


def string_of(k: str) -> Column:
    """The value of ``k`` when it is a JSON string, else NULL."""
    return F.when(_t(k) == "STRING", _s(k))


def nonempty_string_of(k: str) -> Column:
    return F.when((_t(k) == "STRING") & (F.length(_s(k)) > 0), _s(k))


def integer_of(k: str) -> Column:
    """The value of ``k`` when it is a JSON integer that fits 64 bits, else NULL."""
    return F.when(_t(k) == "BIGINT", F.col(f"_n_{k}"))


def text_of(k: str) -> Column:
    """Strings as given, numbers as decimal text; NULL when absent or JSON null."""
    return _s(k)


def account_of(k: str = "uid") -> Column:
    """A non-empty string, or a number as decimal text; otherwise NULL."""
    t = _t(k)
    is_number = (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE")
    return F.when(((t == "STRING") & (F.length(_s(k)) > 0)) | is_number, _s(k))


def digits_of(k: str) -> Column:
    """A JSON integer, or a string of ASCII digits, as decimal text without leading zeros."""
    t, s = _t(k), _s(k)
    return (F.when(t == "BIGINT", s)
            .when((t == "STRING") & s.rlike("^[0-9]+$"), F.regexp_replace(s, "^0+(?=[0-9])", "")))
