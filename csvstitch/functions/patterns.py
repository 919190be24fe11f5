"""Object-name patterns.

Two rules select files from a pattern:

* **Matches** applies the whole pattern to the whole name: ``**`` is any text,
  ``*`` any text without ``/``, ``?`` one character other than ``/``,
  ``[...]`` a character class and everything else literal.
* **Candidates** (for header discovery) use only the text before the first
  ``*`` as a prefix and the text after the last ``*`` as a suffix, defaulting
  to ``.csv.gz``, and list every deeper folder.

Patterns are translated to Java regular expressions once per request by a
small pandas UDF; the name tests themselves run as JVM expressions.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

DEFAULT_SUFFIX = ".csv.gz"


def glob_to_regex(pattern: str) -> str:
    """Translate a Matches pattern into an anchored Java regex."""
    out = ["(?s)^"]
    i = 0
    n = len(pattern)
    while i < n:
        c = pattern[i]
        if c == "*":
            if i + 1 < n and pattern[i + 1] == "*":
                out.append(".*")
                i += 2
                while i < n and pattern[i] == "*":
                    i += 1
                continue
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = i + 1
            if j < n and pattern[j] in "!^":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            while j < n and pattern[j] != "]":
                j += 1
            if j >= n:
                out.append(re.escape("["))
            else:
                body = pattern[i + 1 : j]
                negate = body[:1] in ("!", "^")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[").replace("&&", "\\&\\&")
                out.append("[" + ("^" if negate else "") + body + "]")
                i = j
        else:
            out.append(_quote(c))
        i += 1
    out.append("\\z")
    return "".join(out)


def name_matches(pattern: str, name: str) -> bool:
    """Whether ``name`` matches ``pattern`` (driver-side check of one name)."""
    body = glob_to_regex(pattern)[len("(?s)^") : -len("\\z")]
    return re.fullmatch(body, name, re.S) is not None


def _quote(c: str) -> str:
    return "\\" + c if c in ".^$|()[]{}+*?\\/-#&~ " else c


@pandas_udf(StringType())
def pattern_regex(patterns: pd.Series) -> pd.Series:
    """Column form of :func:`glob_to_regex`, one call per request row."""
    return patterns.map(lambda p: None if p is None else glob_to_regex(p))


def literal_dir(text: Column) -> Column:
    """Text up to and including the last ``/`` (``""`` if there is none)."""
    last = F.substring_index(text, "/", -1)
    return F.substr(text, F.lit(1), F.length(text) - F.length(last))


def match_anchor(pattern: Column) -> Column:
    """Deepest folder that every name matching ``pattern`` lies under."""
    lit_part = F.regexp_extract(pattern, r"^[^*?\[]*", 0)
    return literal_dir(lit_part)


def candidate_prefix(pattern: Column) -> Column:
    """Text before the first ``*``, or the whole pattern if it has none."""
    return F.substring_index(pattern, "*", 1)


def candidate_suffix(pattern: Column) -> Column:
    """Text after the last ``*``; ``.csv.gz`` when that is empty or there is no ``*``."""
    tail = F.substring_index(pattern, "*", -1)
    return F.when(F.instr(pattern, "*") == 0, F.lit(DEFAULT_SUFFIX)).when(tail == "", F.lit(DEFAULT_SUFFIX)).otherwise(tail)


def folder_anchors(name: Column) -> Column:
    """Every folder a name lies under, ``""`` (the bucket root) included.

    ``a/b/c.csv`` gives ``["", "a/", "a/b/"]``; the array length is the
    name's depth, so exploding it multiplies rows by a small constant.
    """
    segs = F.split(name, "/")
    idx = F.filter(F.sequence(F.lit(1), F.greatest(F.size(segs) - 1, F.lit(1))), lambda i: i < F.size(segs))
    dirs = F.transform(idx, lambda i: F.concat(F.array_join(F.slice(segs, 1, i), "/"), F.lit("/")))
    return F.concat(F.array(F.lit("")), dirs)
