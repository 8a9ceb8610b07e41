"""JSON values that must fill a whole text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(value: Column) -> Column:
    """The text as a variant if all of it is one JSON value, else null.

    Spark's parser stops behind the first value and ignores what follows. The
    text is therefore parsed as the first of two list items, the second being
    the text's own hash, which nothing inside the text can stand in for.
    """
    digest = F.md5(value.cast("binary"))
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit('\n,"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == digest, F.try_variant_get(both, "$[0]", "variant"))
