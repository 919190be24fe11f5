"""What the style sheets of a page hide.

Only ``display`` and ``visibility`` are read, from rules whose selectors are made of
tags, classes and ids, each alone, combined or one within another. Other selectors
match nothing, so that in doubt text is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict

COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
DECLARED = re.compile(r"(?:^|;)(display|visibility):([a-z-]+)(!important)?")
# One element of a selector: a tag or *, then ids and classes.
COMPOUND = re.compile(r"(?=.)(\*|[a-z][\w-]*)?((?:[.#][\w-]+)*)", re.I)


def declarations(text: str) -> list[tuple[str, str, bool]]:
    """Property, value and importance of what a style says about visibility."""
    return [(name, value, bool(important)) for name, value, important in DECLARED.findall("".join(text.split()).lower())]


def on_screen(media: str) -> bool:
    """Whether a media query holds for every screen."""
    return any(" ".join(query.split()).lower() in ("", "all", "screen", "only screen") for query in media.split(","))


def rules(sheet: str) -> list[tuple[str, list[tuple[str, str, bool]]]]:
    """Each selector of a sheet with its declarations about visibility."""
    found, around = [], []
    pieces = re.split(r"([{}])", COMMENT.sub(" ", sheet))
    for text, brace in zip(pieces[::2], pieces[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            # Blocks of other at-rules, such as key frames, hold no rules for elements.
            applies = on_screen(prelude[6:]) if prelude[:6].lower() == "@media" else not prelude.startswith("@")
            around.append((prelude, applies))
        elif around:
            selectors, _ = around[-1]
            if all(applies for _, applies in around) and not selectors.startswith("@") and (said := declarations(text)):
                found += [(selector, said) for selector in selectors.split(",")]
            around.pop()
    return found


class Styles:
    """The rules of all sheets, found by the id, class or tag that an element must have."""

    def __init__(self, sheets: list[str]):
        self.steps = defaultdict(list)
        self.reached: list[int] = []
        selectors = {}
        for order, (selector, said) in enumerate(rule for sheet in sheets for rule in rules(sheet)):
            for name, value, important in said:
                selectors.setdefault(" ".join(selector.split()), {})[name, important] = order, value
        for selector, said in selectors.items():
            parts = [COMPOUND.fullmatch(part) for part in selector.split(" ")]
            if not all(parts):
                continue
            tags = [(part[1] or "*").lower() for part in parts]
            marks = [re.findall(r"[.#][^.#]+", part[2]) for part in parts]
            every = [mark for some in marks for mark in some]
            weight = sum(mark[0] == "#" for mark in every), sum(mark[0] == "." for mark in every), sum(tag != "*" for tag in tags)
            rule = len(self.reached)
            self.reached.append(0)
            for step, (tag, some) in enumerate(zip(tags, marks)):
                last = [(name, (important, False, weight, order), value) for (name, important), (order, value) in said.items()] if step == len(parts) - 1 else None
                self.steps[max(some, default=tag)].append((rule, step, tag, set(some), last))

    def enter(self, tag: str, attributes: dict[str, str]) -> tuple[dict[str, tuple], list[int]]:
        """What the sheets say about an element within those entered before, and the rules to hand to :meth:`leave`."""
        marks = {f".{name}" for name in attributes.get("class", "").split()} | ({f"#{attributes['id']}"} if attributes.get("id") else set())
        said, further = {}, []
        for key in (*marks, tag, "*"):
            for rule, step, wanted, some, last in self.steps.get(key, ()):
                if self.reached[rule] < step or wanted not in ("*", tag) or not some <= marks:
                    continue
                if last:
                    for name, weight, value in last:
                        said[name] = max(said.get(name, (weight, value)), (weight, value))
                elif self.reached[rule] == step:
                    further.append(rule)
        # An element is one step of a rule only, so the rules move on after all have been looked at.
        for rule in further:
            self.reached[rule] += 1
        return said, further

    def leave(self, further: list[int]) -> None:
        for rule in further:
            self.reached[rule] -= 1
