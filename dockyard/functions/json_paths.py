"""Values read from JSON text by path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_document(text: Column) -> Column:
    """``text`` as a VARIANT, or NULL unless the whole of it is one valid JSON value.

    The parser stops at the end of the first value and ignores what follows.
    The text is therefore parsed as the first element of a list that ends with
    a digest of it: if anything else follows, that element is out of place.
    """
    digest = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(wrapped, "$[1]", "string") == digest, F.try_variant_get(wrapped, "$[0]", "variant"))


def text_at(document: Column, path: str) -> Column:
    """The value at ``path`` (such as ``$.items[0].name``) as text; NULL if it is missing or null."""
    return F.try_variant_get(document, path, "string")
