"""Words of UTF-8 texts as bytes: runs of digits, letters and characters beyond ASCII.

Normalising keeps each byte's place: A-Z becomes lower case and every other ASCII
character a space, except the line feed, so that offsets and lines stay known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz\n"
NORMAL = bytes(b if b >= 128 or b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def normal(text: bytes | None) -> bytes:
    """The text with its words in lower case and all else blank; null is empty."""
    return (text or b"").translate(NORMAL)


def spaced(words: list[bytes]) -> bytes:
    """Words between single spaces, with one at either end, so that whole words are found."""
    return b" %b " % b" ".join(words)


def char_spans(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Start and end characters, in the original text, of runs of words given by their first and last word."""
    raw = np.frombuffer(text, dtype=np.uint8)
    inside = np.frombuffer(normal(text), dtype=np.uint8)
    inside = np.concatenate(([False], (inside != 32) & (inside != 10), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return [(int(chars[edges[2 * a]]), int(chars[edges[2 * b + 1]])) for a, b in runs]


def small_batches(batches: Iterator, rows: int = 500) -> Iterator:
    """The rows of Arrow batches in smaller ones, so that very long texts don't meet in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8(column) -> list[bytes | None]:
    """A text column's values as bytes."""
    import pyarrow as pa

    return column.cast(pa.binary() if column.type == pa.string() else pa.large_binary()).to_pylist()
