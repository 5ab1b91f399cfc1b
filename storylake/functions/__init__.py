"""Column expressions shared by the operators. All are built-in Spark expressions (no Python UDFs)."""

from storylake.functions.items import body_kind, is_object, item_fields, parse_body, raw_type, top_level_keys
from storylake.functions.text import date_parts, day_path, root_domain, strip_ws

__all__ = [
    "body_kind", "date_parts", "day_path", "is_object", "item_fields", "parse_body", "raw_type",
    "root_domain", "strip_ws", "top_level_keys",
]
