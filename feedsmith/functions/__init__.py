"""Column-level helpers built from Spark built-ins."""

from .columns import (contains_all, contains_any, contains_none, decimal_text, ends_with_any,
                      field, non_empty, split_fields, split_words, strict_int, tag_fields,
                      truncate_decimals, unit_hash)

__all__ = [
    "contains_all", "contains_any", "contains_none", "decimal_text", "ends_with_any", "field",
    "non_empty", "split_fields", "split_words", "strict_int", "tag_fields", "truncate_decimals",
    "unit_hash",
]
