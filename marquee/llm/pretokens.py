"""Fast exact splitting of texts for byte-level BPE tokenizers.

The split pattern of these tokenizers never joins a character other than white
space with a space behind it. A text can therefore be cut before every single
space that stands between two such characters, each part encoded on its own,
and the ids concatenated. Parts repeat often, so what they encode to is kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_DOUBLE_SPACE = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S)(?= \S)")


def split_parts(text: str) -> list[str]:
    """Parts that can be encoded separately; joined, they are the text."""
    if _DOUBLE_SPACE.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0") if "\0" not in text else _CUT.split(text)


class PartEncoder:
    """Encodes texts part by part, each distinct part once.

    ``encode`` takes a list of distinct parts and returns what shall be kept of
    each. Everything kept is dropped when more than ``limit`` parts have come.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 500_000):
        self.encode, self.limit, self.kept = encode, limit, {"": encode([""])[0]}

    def __call__(self, texts: list[str]) -> list[list]:
        """For each text, what its parts encode to, in order."""
        parts = list(map(split_parts, texts))
        if len(self.kept) > self.limit:
            self.kept = {"": self.kept[""]}
        if new := list(set().union(*parts).difference(self.kept)):
            self.kept.update(zip(new, self.encode(new)))
        return [list(map(self.kept.__getitem__, p)) for p in parts]
