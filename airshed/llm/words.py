"""Words of whole texts as numpy arrays of 64-bit hashes.

Everything works on UTF-8 bytes and gives the same values on every machine.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

# Bytes hashed at a time; a longer text is cut at white space.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    size = 0
    up = down = np.zeros(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if cls.size < n:
            cls.size = max(n, 2 * cls.size, 1 << 14)
            cls.up, cls.down = _powers(_BASE, cls.size), _powers(_INVERSE, cls.size)
        return cls.up, cls.down


def byte_table(values: bytes) -> np.ndarray:
    """A table that is True for the given bytes."""
    out = np.zeros(256, bool)
    out[list(values)] = True
    return out


_SPACE = byte_table(WHITE_SPACE)


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all their bits are usable."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _pieces(raw: bytes, gaps: np.ndarray = _SPACE):
    """Cuts at gaps near every PIECE bytes; a word is never cut."""
    at = 0
    while len(raw) - at > PIECE:
        end = at + PIECE
        while end < len(raw) and not gaps[raw[end]]:
            end += 1
        yield raw[at:end]
        at = end
    yield raw[at:]


def _hash_spans(raw: bytes, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    b = np.frombuffer(raw, np.uint8)
    edge = np.flatnonzero(np.diff(~gaps[b], prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    up, down = _Powers.upto(len(b) + 1)
    total = np.zeros(len(b) + 1, np.uint64)
    np.cumsum((b.astype(np.uint64) + np.uint64(1)) * up[: len(b)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts, ends


def hashed_spans(raw: bytes, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the runs of bytes that ``gaps`` doesn't mark."""
    found, at = [], 0
    for piece in _pieces(raw, gaps):
        hashes, starts, ends = _hash_spans(piece, gaps)
        found.append((hashes, starts + at, ends + at))
        at += len(piece)
    return found[0] if len(found) == 1 else tuple(np.concatenate(x) for x in zip(*found))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of ``text`` in order: runs without ASCII white space, A-Z read as a-z."""
    if not text:
        return np.zeros(0, np.uint64)
    raw = text.encode("utf-8", "surrogatepass").lower()
    return hashed_spans(raw)[0]


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words; empty if there are fewer."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:m].copy()
    for i in range(1, n):
        out *= _STEP
        out += hashes[i : i + m]
    return mix(out)
