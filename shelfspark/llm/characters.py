"""Texts as arrays of character codes."""

from __future__ import annotations

import functools
import re
import sys
from collections.abc import Iterator

import numpy as np

CHARACTERS = sys.maxunicode + 1
WHITE_SPACE = re.compile(rb"[ \t-\r]")


@functools.lru_cache(maxsize=2)
def lower_codes(digits: bool) -> np.ndarray:
    """By character code: the lower-case code of letters (and digits, if asked), and 0 for all others."""
    chars = map(chr, range(CHARACTERS))
    wanted = str.isalnum if digits else str.isalpha
    return np.fromiter((ord(c.lower()[0]) if wanted(c) else 0 for c in chars), np.uint32, CHARACTERS)


def text_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def pieces(text: str | None, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in UTF-8, in runs of about ``size`` bytes that end with white space, so that no word is cut."""
    data, start = (text or "").encode(), 0
    while start < len(data):
        end = found.end() if (found := WHITE_SPACE.search(data, start + size)) else len(data)
        yield data[start:end]
        start = end
