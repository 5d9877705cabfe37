"""JSON encoding of records and strict decoding of typed messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_record(*cols: str) -> Column:
    """One JSON object holding ``cols``."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def from_json_record(text: Column, schema: str) -> Column:
    """Decode JSON text into a struct of ``schema`` (null when malformed)."""
    return F.from_json(text, schema)


# Variant type names of the JSON values a valid reading message holds.
_VARIANT_TYPE = {"string": "STRING", "bigint": "BIGINT", "int": "BIGINT"}


def strict_json_fields(text: Column, fields: Sequence[tuple[str, str]]) -> tuple[Column, list[Column]]:
    """Parse JSON ``text`` strictly.

    Returns ``(valid, values)``: ``valid`` is true when the text is a JSON
    object whose every field in ``fields`` (name, type) is present, non-null,
    of that JSON type (a quoted number is not a number) and fits the type;
    ``values`` are the typed fields.  Other fields, key order and spacing are
    free.
    """
    v = F.try_parse_json(text)
    valid = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    values = []
    for name, typ in fields:
        path = f"$.{name}"
        got = F.try_variant_get(v, path, typ)
        kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
        valid = valid & F.coalesce(kind == F.lit(_VARIANT_TYPE[typ]), F.lit(False)) & got.isNotNull()
        values.append(got.alias(name))
    return valid, values
