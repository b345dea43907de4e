"""Unicode classes of characters as lookup tables, built once in each Python process."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import regex

from panelcraft.llm.words import text_bytes

OTHER, LETTER, NUMBER, WHITE = range(4)


@cache
def _all_characters() -> str:
    return "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))


@cache
def classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    table = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, _all_characters()):
            table[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    table[0xD800:0xE000] = OTHER
    return table


@cache
def lower_case() -> np.ndarray:
    """The lower-case code point of every code point (itself where that is no single one)."""
    table = np.arange(0x110000, dtype=np.uint32)
    for c in _all_characters():
        low = c.lower()
        if low != c and len(low) == 1:
            table[ord(c)] = ord(low)
    return table


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(code points of all texts, first code point of each text and the end, bytes, byte position of each code point and the end)."""
    data, offsets = text_bytes(texts)
    at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.searchsorted(at, offsets), data, at
