"""String splitting and categorical value cleanup."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, get, lit, split, when

from fitloom.functions import ColumnOrName, as_column

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; plain ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def split_and_strip(text: ColumnOrName, separators: str, n_parts: int) -> list[Column]:
    """Split a string on any of the separator characters into ``n_parts`` stripped parts.

    The last part contains the remainder of the string. Missing parts are null.
    """
    parts = split(text, f"[{re.escape(separators)}]", n_parts)
    return [strip(get(parts, index)) for index in range(n_parts)]


def collapse_categories(
    value: ColumnOrName, categories: Sequence[str], fallback: str = "other"
) -> Column:
    """Map values not in ``categories``, including null, to ``fallback``."""
    value = as_column(value)
    return when(value.isin(*categories), value).otherwise(fallback)
