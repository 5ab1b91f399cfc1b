"""Typing of raw JSON item bodies.

A body is parsed once into Spark's VARIANT type (``parse_body``), which keeps the JSON type of every
value. That tells ``"id": "42"`` (a string), ``"score": 1.5`` (a decimal) and ``"title": 5`` (a number)
apart from well-typed fields, all inside the JVM and without a Python round trip. The other helpers
take that VARIANT column.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from storylake.schemas import RAW_ARRAY_KEYS, RAW_INTEGER_KEYS, RAW_KEYS, RAW_STRING_KEYS

# Reasons a fetch record cannot become a story, in the order they are tested.
REJECT_REASONS = ["fetch_error", "empty", "not_json", "bad_type", "not_story"]

_TARGET_TYPES = {k: "bigint" for k in RAW_INTEGER_KEYS} | {k: "string" for k in RAW_STRING_KEYS}
_TARGET_TYPES |= {k: "array<bigint>" for k in RAW_ARRAY_KEYS}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Keys whose explicit null stays null in a story row, while an absent key takes a default.
NULLABLE_KEYS = ["url", "by", "score", "descendants"]
_END = "end"


def parse_body(body: Column | str) -> Column:
    """The body as VARIANT; null when the text is null or not exactly one JSON value.

    The parser stops at the end of the first value it finds. So the body is parsed as the first element of
    an array with an end mark: text after the body then leaves the array broken or with other elements.
    """
    def alone(framed: Column) -> Column:
        complete = (F.try_variant_get(framed, "$[1]", "string") == _END) & F.try_variant_get(framed, "$[2]", "variant").isNull()
        return F.when(complete, F.try_variant_get(framed, "$[0]", "variant"))

    framed = F.try_parse_json(F.concat(F.lit("["), _c(body), F.lit(f',"{_END}"]')))
    return F.get(F.transform(F.array(framed), alone), F.lit(0))  # the lambda reads one parse several times


def null_keys(v: Column) -> Column:
    """Which of ``NULLABLE_KEYS`` the body sets to null."""
    return F.array_compact(F.array(*(F.when(_json_type(v, k) == "VOID", F.lit(k)) for k in NULLABLE_KEYS)))


def _value(v: Column, key: str) -> Column:
    # The value under a top-level key as a VARIANT; SQL null when the key is absent.
    return F.try_variant_get(v, f"$['{key}']", "variant")


def _json_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(_value(v, key))


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object with at least one key."""
    shape = F.schema_of_variant(v)
    return F.coalesce(shape.startswith("OBJECT<") & (shape != "OBJECT<>"), F.lit(False))


def well_typed(v: Column) -> Column:
    """True when every known key is absent, null, or of its declared JSON type."""
    checks = []
    for k in RAW_INTEGER_KEYS:
        checks.append(F.coalesce(_json_type(v, k).isin("BIGINT", "VOID"), F.lit(True)))
    for k in RAW_STRING_KEYS:
        checks.append(F.coalesce(_json_type(v, k).isin("STRING", "VOID"), F.lit(True)))
    for k in RAW_ARRAY_KEYS:
        elements = F.try_variant_get(v, f"$['{k}']", "array<bigint>")
        ok = _json_type(v, k).isin("ARRAY<BIGINT>", "ARRAY<VOID>", "VOID") & ~F.coalesce(
            F.exists(elements, lambda x: x.isNull()), F.lit(False))
        checks.append(F.coalesce(ok, F.lit(True)))
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def body_kind(body: Column | str, v: Column) -> Column:
    """Classify a raw body given its text and its parsed VARIANT.

    One of ``fetch_error`` (no body), ``empty`` (JSON null or ``{}``), ``not_json`` (undecodable or
    cut-off text, arrays, scalars), ``bad_type`` (a known key has the wrong JSON type), ``not_story``
    (type absent, null or not exactly ``story``) or ``story``.
    """
    shape = F.schema_of_variant(v)
    item_type = F.try_variant_get(v, "$.type", "string")
    return (
        F.when(_c(body).isNull(), F.lit("fetch_error"))
        .when(shape.isin("VOID", "OBJECT<>"), F.lit("empty"))
        .when(shape.isNull() | ~shape.startswith("OBJECT<"), F.lit("not_json"))
        .when(~well_typed(v), F.lit("bad_type"))
        .when(F.coalesce(item_type == F.lit("story"), F.lit(False)), F.lit("story"))
        .otherwise(F.lit("not_story"))
    )


def item_fields(v: Column) -> list[Column]:
    """The ten typed item fields of a well-typed parsed body, aliased by key name."""
    return [F.try_variant_get(v, f"$['{k}']", _TARGET_TYPES[k]).alias(k) for k in RAW_KEYS]


def raw_type(v: Column) -> Column:
    """The value of the ``type`` key when it is a JSON string, exactly as written; else null."""
    t = _value(v, "type")
    return F.when(F.schema_of_variant(t) == "STRING", F.try_variant_get(t, "$", "string"))


def top_level_keys(v: Column) -> Column:
    """Array of the top-level key names of a JSON-object body (null for non-objects)."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
