"""JSON decoding and encoding of topic records as column expressions.

Ping values are parsed once into variant fields, so each field's JSON type is
known: numbers (including the NaN and Infinity literals) are accepted, quoted
numbers, booleans and nulls are not. Malformed text gives null instead of
failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PING_VALUE_FIELDS = ("timestamp", "lat", "lon")
# Variant type names that hold a JSON number.
_NUMBER_TYPES = "^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"
# Quoted special numbers, which a typed parse would read as numbers.
_QUOTED_SPECIALS = ('"NaN"', '"Infinity"', '"-Infinity"', '"+Infinity"', '"+INF"', '"-INF"', '"INF"')


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole(text, value_type: str) -> Column:
    """The JSON value that a text consists of, or null when it is anything else.

    Spark's parser stops after the first value and ignores what follows. The
    text is therefore read as the only element of a list with a field behind
    it, which is reached only if nothing else stands in the text.
    """
    wrapped = F.concat(F.lit('{"only":['), _col(text), F.lit('],"whole":true}'))
    parsed = F.from_json(wrapped, f"only array<{value_type}>, whole boolean", {"allowSingleQuotes": "false"})
    return F.when(parsed["whole"] & (F.size(parsed["only"]) == 1), F.get(parsed["only"], F.lit(0)))


def parse_ping_value_fast(value_text) -> Column:
    """Struct of ``timestamp``, ``lat``, ``lon`` as doubles; exact for objects whose three fields are numbers."""
    return parse_whole(value_text, "struct<" + ", ".join(f"{f}: double" for f in PING_VALUE_FIELDS) + ">")


def needs_typed_parse(value_text, fast) -> Column:
    """True where the fast parse cannot tell the JSON types apart: a field is null, or may be a quoted number."""
    v, fast = _col(value_text), _col(fast)
    unclear = fast.isNull()
    for f in PING_VALUE_FIELDS:
        unclear = unclear | fast[f].isNull()
    for q in _QUOTED_SPECIALS:
        unclear = unclear | v.contains(q)
    return F.coalesce(unclear, F.lit(True))


def parse_ping_value(value_text) -> Column:
    """Struct of variant ``timestamp``, ``lat``, ``lon``; null when the text is not one JSON object."""
    return parse_whole(value_text, "struct<" + ", ".join(f"{f}: variant" for f in PING_VALUE_FIELDS) + ">")


def is_missing(field) -> Column:
    """Field absent from the object, or present as JSON null."""
    field = _col(field)
    return field.isNull() | F.is_variant_null(field)


def is_number(field) -> Column:
    return F.coalesce(F.schema_of_variant(_col(field)).rlike(_NUMBER_TYPES), F.lit(False))


def number_value(field) -> Column:
    """Double of a JSON number, parsed from its exact decimal text; null for anything else."""
    return _col(field).cast("string").try_cast("double")


def _string_content(text: Column) -> Column:
    """Content of a text that is one JSON string; null for any other text."""
    parsed = parse_whole(text, "variant")
    return F.when(F.schema_of_variant(parsed) == "STRING", F.try_variant_get(parsed, "$", "string"))


def decode_key(key_text) -> Column:
    """Client id of a topic key.

    A key starting with a double quote must be a JSON string and its content is
    used; any other text is used unchanged. Null means an unusable key. Plain
    quoted keys (no escapes, inner quotes or control characters) are unwrapped
    with string functions; only the rest go through the JSON parser.
    """
    k = _col(key_text)
    inner = F.substring(k, F.lit(2), F.length(k) - 2)
    plain = k.endswith('"') & (F.length(k) >= 2) & ~k.contains("\\") & (F.locate('"', inner) == 0) & ~k.rlike(r"[\x00-\x1F]")
    return F.when(~k.startswith('"'), k).when(plain, inner).otherwise(_string_content(k))


def unquote_if_json_string(text) -> Column:
    """Content of a text that starts with a quote and parses as a JSON string; else the text."""
    t = _col(text)
    return F.when(t.startswith('"'), F.coalesce(_string_content(t), t)).otherwise(t)


def json_string(text) -> Column:
    """Text as a JSON string literal, quotes and escapes included."""
    return F.to_json(_col(text).cast("variant"))


def json_object(*cols: Column) -> Column:
    """JSON object text of named columns, in order; null fields are left out."""
    return F.to_json(F.struct(*cols))
