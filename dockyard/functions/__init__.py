"""Column expressions: keys, hashes, parsing and date helpers.

Every function returns a native ``Column`` so it runs inside whole-stage code
generation; none of them is a Python UDF.
"""

from dockyard.functions.keys import concat_key_parts, row_change_hash, surrogate_key
from dockyard.functions.scalars import (
    add_hours, date_key, date_from_key, month_start, norm_text, null_default,
    parse_date, parse_decimal, parse_float, parse_int, strip_quotes,
)

__all__ = [
    "add_hours", "concat_key_parts", "date_from_key", "date_key", "month_start",
    "norm_text", "null_default", "parse_date", "parse_decimal", "parse_float",
    "parse_int", "row_change_hash", "strip_quotes", "surrogate_key",
]
