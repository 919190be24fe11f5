"""CSV records of a text, for exports whose quoting must be taken exactly."""

from __future__ import annotations

import re
from collections.abc import Iterator

# A field, quoted or not, and what ends it. A lone CR is data.
FIELD = re.compile(r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",\n][^,\n]*|))(,|\r?\n|\Z)')


def records(text: str) -> Iterator[list[str]]:
    """Fields of each record as RFC 4180 has them; ``ValueError`` where a quote is not closed or text follows it."""
    at = 0
    while at < len(text):
        end = text.find("\n", at)
        line = text[at:] if end < 0 else text[at:end].removesuffix("\r")
        if '"' not in line:
            yield line.split(",")
            at = len(text) if end < 0 else end + 1
            continue
        fields, stop = [], ","
        while stop == ",":
            found = FIELD.match(text, at)
            if not found:
                raise ValueError(f"broken quoting at character {at}")
            quoted, plain, stop = found.groups()
            if quoted is not None:
                fields.append(quoted.replace('""', '"'))
            else:
                fields.append(plain.removesuffix("\r") if stop == "\n" else plain)
            at = found.end()
        yield fields


def well_formed(text: str) -> bool:
    """Whether all of the text can be read as records."""
    try:
        for _ in records(text) if '"' in text else ():
            pass
    except ValueError:
        return False
    return True


def by_column(text: str, columns: list[str]) -> Iterator[tuple[int, list[str], bool]]:
    """Position, fields and fit of each data record; fields that fit stand in the order of ``columns``.

    A record that names all columns, in any order and case, is a header. It orders
    the records after it. Records of one blank field do not count.
    """
    names = [c.strip().lower() for c in columns]
    wanted, order, position = sorted(names), None, 0
    for fields in records(text):
        if len(fields) == 1 and not fields[0].strip():
            continue
        position += 1
        if len(fields) != len(names):
            yield position, fields, False
            continue
        if fields[0].strip().lower() in names:
            given = [f.strip().lower() for f in fields]
            if sorted(given) == wanted:
                order = None if given == names else [given.index(n) for n in names]
                continue
        yield position, [fields[i] for i in order] if order else fields, True
