"""Message values: strict JSON objects carried as UTF-8 bytes.

A value is accepted as JSON only when it is valid UTF-8 holding exactly one
standard JSON object (double quotes only, nothing but blanks after it). Spark's
variant parser is strict about quoting but stops after the first value, so the
text is parsed twice more inside arrays: ``[text]`` must hold one element and
``[text,0]`` two. Any trailing token breaks one of the two counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def message_text(value="value") -> Column:
    """The value bytes as text, or NULL when they are not valid UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.is_valid_utf8(v), v.cast("string"))


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once per row.

    The optimizer copies a projected expression into every filter or projection
    that refers to it; binding it as a lambda argument keeps one evaluation
    however often ``body`` uses it.
    """
    return F.transform(F.array(value), body)[0]


def strict_json_object(text) -> Column:
    """The text as a variant object, or NULL unless it is exactly one JSON object."""
    t = F.col(text) if isinstance(text, str) else text
    parses = F.struct(
        F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).alias("alone"),
        F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]"))).alias("paired"),
    )

    def judge(p: Column) -> Column:
        first = F.variant_get(p["alone"], "$[0]", "variant")
        single = (
            F.variant_get(p["alone"], "$[1]", "variant").isNull()
            & F.variant_get(p["paired"], "$[1]", "variant").isNotNull()
            & F.variant_get(p["paired"], "$[2]", "variant").isNull()
            & F.schema_of_variant(first).startswith("OBJECT")
        )
        return F.when(single, first)

    return let(parses, judge)


def has_key(obj, key: str) -> Column:
    """True when the variant object holds ``key`` (its value may be JSON null)."""
    return F.variant_get(obj, f"$.{key}", "variant").isNotNull()


def field_type(obj, key: str) -> Column:
    """Variant type name of a field: ``STRING``, ``BIGINT``, ``VOID`` for null, ..."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{key}", "variant"))


def field_text(obj, key: str) -> Column:
    """A JSON string as is, JSON null as NULL, any other value as its JSON text."""
    sub = F.variant_get(obj, f"$.{key}", "variant")
    kind = F.schema_of_variant(sub)
    return (
        F.when(kind == "STRING", F.variant_get(obj, f"$.{key}", "string"))
        .when(sub.isNull() | F.is_variant_null(sub), F.lit(None).cast("string"))
        .otherwise(F.to_json(sub))
    )


def field_int32(obj, key: str) -> Column:
    """A JSON integer within 32 bits as ``int``; NULL for text, fractions or overflow."""
    kind = field_type(obj, key)
    return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(obj, f"$.{key}", "int"))


def encode_json(*columns: str) -> Column:
    """UTF-8 JSON bytes of an object holding ``columns`` in order, nulls written as null."""
    body = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.encode(body, "UTF-8")
