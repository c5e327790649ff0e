"""Token lookups for whole texts through the distinct chunks they consist of.

Split patterns of byte-level tokenizers look at a character's class and never back. So a text
can be cut before a space, comma, stop or line feed that follows a letter or digit, and
each distinct chunk is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

_CUT = re.compile(r"(?<=\S)(?= )")
# Runs of white space or punctuation belong together; texts with them are cut at spaces only.
_RUN = re.compile(r"[\s\x00.,](?:(?<=\s\s)|(?<=\x00)|(?<=[\W_][.,]))")
# Chunks that one Python worker remembers, in about 300 MB, before it starts afresh.
REMEMBERED = 1_000_000


def chunks(text: str) -> list[str]:
    """``text`` in pieces that can be encoded one by one; some may be empty."""
    if _RUN.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\x00 ").replace(",", "\x00,").replace(".", "\x00.").replace("\n", "\x00\n\x00").split("\x00")


class ChunkTable:
    """Remembers what ``encode`` returned for each distinct chunk, of about ``remembered`` chunks at most."""

    def __init__(self, encode: Callable[[list[str]], Iterable], remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self.known: dict[str, object] = {}

    def __call__(self, texts: Iterable[str | None]) -> list[list]:
        """The encoded chunks of every text in order. Chunks new to the table are encoded together."""
        parts = [chunks(t or "") for t in texts]
        if len(self.known) > self.remembered:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        return [list(map(self.known.__getitem__, p)) for p in parts]
