"""Column expressions built only from Spark's built-in functions."""

from tierline.functions.json_text import (is_json_array_of_objects, json_kind,
                                          parse_json_object)
from tierline.functions.text import email_domain, normalize_key_part, trim_spaces
from tierline.functions.timestamps import parse_iso_timestamp

__all__ = [
    "email_domain", "is_json_array_of_objects", "json_kind", "normalize_key_part",
    "parse_iso_timestamp", "parse_json_object", "trim_spaces",
]
