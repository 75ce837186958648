"""Texts as pieces that byte-level tokenizers always code on their own.

The usual split pattern never matches across the edge between a character that
is not white space and a space after it. So a text's ids are those of its
pieces, one after another, and each distinct piece is coded once.
"""

from __future__ import annotations

import re

_EDGE = re.compile(r"(?<=\S)(?= )")
_RUN = re.compile(r"\s ")


def split_pieces(text: str) -> list[str]:
    """The pieces of a text; joined, they are the text."""
    if _RUN.search(text):
        return _EDGE.split(text)
    first, *rest = text.split(" ")
    return ([first] if first else []) + [" " + r for r in rest]
