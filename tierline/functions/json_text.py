"""JSON text helpers.

All of them stay inside Spark's JSON support (``from_json``, variants and the
``json_*`` functions), so parsing runs in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse JSON object text into a struct with the given fields.

    Field names match exactly (case-sensitive). A JSON string is kept as is; a
    number, boolean, array or object in a string field gives its JSON text; a
    boolean field takes only JSON true or false. Null, empty, malformed and
    non-object text (arrays included) give a struct whose fields are all null,
    so a bad document never drops its row.
    """
    return only_element(text, schema)


def only_element(text: Column, kind: StructType | str) -> Column:
    """Read JSON text as one value of the given type, or null.

    The reader ignores what follows the first value. So the text is read as the only
    element of a list in an object, with another field behind it. A text that closes the
    list itself makes more fields or elements, and one that closes the object loses the
    field behind, whose name is a hash of the text that no text can hold.
    """
    name = kind if isinstance(kind, str) else kind.simpleString()
    behind = F.xxhash64(text).cast("string")
    found = F.from_json(F.concat(F.lit('{"value":['), text, F.lit('],"'), behind, F.lit('":[]}')),
                        f"map<string,array<{name}>>", {"allowSingleQuotes": "false"})
    # The lambda names the parsed object, so the text is parsed once for all uses.
    only = F.transform(F.array(found), lambda m: F.when(
        (F.size(m) == 2) & F.map_contains_key(m, behind) & (F.size(m["value"]) == 1), F.get(m["value"], F.lit(0))))
    return F.get(only, F.lit(0))


def json_kind(text: Column) -> Column:
    """Kind of a JSON document: 'object', 'array', 'string', 'number',
    'boolean', 'null', or null when the text is not valid JSON."""
    variant = F.try_parse_json(text)
    schema = F.schema_of_variant(variant)
    return (
        F.when(variant.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def is_json_object(text: Column) -> Column:
    """True when the text reads as a JSON object.

    Uses the same JSON reader as ``parse_json_object`` (a repeated key keeps
    its last value), so a document counts as an object exactly when its
    fields can be read.
    """
    return only_element(text, "map<string,string>").isNotNull()


def is_json_array_of_objects(text: Column) -> Column:
    """True when the text is a JSON array whose every element is an object.

    Any size of text is read, and an object may repeat a key.
    """
    elements = only_element(text, "array<map<string,string>>")
    return F.coalesce(F.forall(elements, lambda e: e.isNotNull()), F.lit(False))
