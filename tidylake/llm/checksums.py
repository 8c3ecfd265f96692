"""CRC-32C of many byte strings at once, with numpy.

The checksum is linear, so strings are cut into blocks of equal length, the blocks
are checksummed side by side, and the results are moved over the bytes that follow
them and added up.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_POLYNOMIAL = 0x82F63B78
_BLOCK_BITS = 8  # blocks of 2**8 words of 4 bytes
_MASK = 0xFFFFFFFF


@cache
def _moves() -> list[tuple[np.ndarray, np.ndarray]]:
    """For each k: tables that move a checksum's low and high half over 2**k zero words."""
    state = np.arange(1 << 16, dtype=np.uint32)
    halves = [state.copy(), state << np.uint32(16)]
    for half in halves:
        for _ in range(32):
            half[:] = (half >> np.uint32(1)) ^ np.where(half & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    moves = [tuple(halves)]
    for _ in range(30):
        moves.append(tuple(_move(half, moves[-1]) for half in moves[-1]))
    return moves


def _move(state: np.ndarray, tables) -> np.ndarray:
    return tables[0][state & np.uint32(0xFFFF)] ^ tables[1][state >> np.uint32(16)]


def crc32c(strings: list[bytes]) -> np.ndarray:
    """Checksums of byte strings whose lengths are multiples of 4."""
    moves, block = _moves(), 1 << _BLOCK_BITS
    words = np.array([len(s) // 4 for s in strings], dtype=np.int64)
    blocks = -(-words // block)
    ends = np.cumsum(blocks)
    lanes = np.zeros(int(blocks.sum()) * block, dtype="<u4")
    for s, n, end in zip(strings, words.tolist(), (ends * block).tolist()):
        lanes[end - n:end] = np.frombuffer(s, dtype="<u4")  # zeros in front change nothing
    each = np.zeros(int(blocks.sum()), dtype=np.uint32)
    for column in np.ascontiguousarray(lanes.reshape(-1, block).T):
        each = _move(each ^ column, moves[0])
    total = np.zeros(len(strings), dtype=np.uint32)
    for k in range(int(blocks.max(initial=0))):
        has = np.flatnonzero(blocks > k)
        total[has] = _move(total[has], moves[_BLOCK_BITS]) ^ each[(ends - blocks)[has] + k]
    start = np.full(len(strings), _MASK, dtype=np.uint32)
    for k in range(int(words.max(initial=0)).bit_length()):
        has = np.flatnonzero(words >> k & 1)
        start[has] = _move(start[has], moves[k])
    return total ^ start ^ np.uint32(_MASK)


def masked(crc: np.ndarray) -> np.ndarray:
    """Checksums turned and shifted, so that data which holds checksums can be checksummed."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
