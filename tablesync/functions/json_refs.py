"""JSON text columns: references that are objects or bare strings, members, states.

Landed API records carry references such as ``driver`` or ``device`` as raw JSON
text: an object ``{"id": ...}``, a bare JSON string, ``{}`` or NULL. These
helpers parse the text once into a VARIANT and read it natively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions.util import as_col

# Reference id the telematics service uses for "no driver assigned".
UNKNOWN_DRIVER_ID = "UnknownDriverId"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _lead(c: Column) -> Column:
    return F.ltrim(c)


def is_json_object(text) -> Column:
    """True when the text is a JSON object; false otherwise (NULL included)."""
    c = as_col(text)
    return F.coalesce(_lead(c).startswith("{") & F.json_object_keys(c).isNotNull(), F.lit(False))


def ref_id(text) -> Column:
    """Reference id from raw JSON text.

    The text of the ``id`` member when the value is a JSON object (NULL when the
    member is absent or null), the string itself when the value is a JSON
    string, NULL for NULL or anything else. Uses the streaming JSON path
    reader, which is cheaper than building a VARIANT for every row of the
    largest tables; a bare string is read by wrapping it as a member.
    """
    c = as_col(text)
    lead = _lead(c)
    as_member = F.concat(F.lit('{"v":'), c, F.lit("}"))
    return F.when(lead.startswith("{"), F.get_json_object(c, "$.id")).when(
        lead.startswith('"'), F.get_json_object(as_member, "$.v")
    )


def is_known_reference(text, sentinel: str = UNKNOWN_DRIVER_ID) -> Column:
    """A reference that is a JSON object whose id is not the sentinel.

    An object without an id passes; bare strings and NULL fail. The object
    check (listing its keys) runs only when no id was found.
    """
    c = as_col(text)
    rid = F.get_json_object(c, "$.id")
    is_object = _lead(c).startswith("{") & (rid.isNotNull() | F.json_object_keys(c).isNotNull())
    return F.coalesce(is_object & ~F.coalesce(rid == F.lit(sentinel), F.lit(False)), F.lit(False))


def json_member(text, name: str, data_type: str = "string") -> Column:
    """Member ``name`` of a JSON object text, cast to ``data_type``.

    NULL for a NULL column, text that is not an object, a missing member or a
    JSON null.
    """
    v = F.try_parse_json(as_col(text))
    obj = _kind(v).startswith("OBJECT")
    return F.when(obj, F.try_variant_get(v, f"$.{name}", data_type))


def json_object_state(text, members: list[str]) -> Column:
    """Quality state of a JSON object column.

    'null' for NULL, 'invalid' when the text is not a JSON object, 'empty' for
    an object without members, 'missing' when a listed member is absent or JSON
    null, else 'ok'.
    """
    c = as_col(text)
    v = F.try_parse_json(c)
    kind = _kind(v)
    missing = F.lit(False)
    for m in members:
        member = F.try_variant_get(v, f"$.{m}", "variant")
        missing = missing | member.isNull() | F.is_variant_null(member)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(~F.coalesce(kind.startswith("OBJECT"), F.lit(False)), F.lit("invalid"))
        .when(kind == F.lit("OBJECT<>"), F.lit("empty"))
        .when(missing, F.lit("missing"))
        .otherwise(F.lit("ok"))
    )
