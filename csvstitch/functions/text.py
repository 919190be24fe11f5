"""Column functions for comparing lines with a header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that Python's str.strip() removes, which the
# header comparison must strip: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000. U+FEFF and
# U+200B are not among them.
WS = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(col: Column | str) -> Column:
    """Remove WS characters from both ends; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WS))


def header_key(header: str | None) -> str:
    """The stripped header that lines are compared with; "" disables the filter."""
    return header.strip(WS) if header else ""


def is_header_copy(line: Column | str, key: Column | str) -> Column:
    """True when strip(line) equals a non-empty stripped header ``key``.

    ``key`` may be a column (one header per request) or a literal string.
    NULL lines and an empty or NULL key give false, so such lines are kept.
    """
    line_c = F.col(line) if isinstance(line, str) else line
    key_c = F.lit(key) if isinstance(key, str) else key
    return F.coalesce((key_c != F.lit("")) & (strip_whitespace(line_c) == key_c), F.lit(False))
