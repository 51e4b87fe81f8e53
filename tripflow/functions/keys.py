"""Zone lookup keys.

The lookup is read from CSV without type inference, so its key is text. A key matches a
trip's integer zone when the text, blanks ignored, is a base-10 integer: '007' is 7,
' 12 ' is 12, while 'NV' or '1.5' match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zone_key(text: str | Column) -> Column:
    """The integer a zone key text stands for, or NULL when it is not an integer."""
    c = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("bigint"))
