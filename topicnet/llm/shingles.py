"""Word shingles of many texts at once, hashed with numpy.

Letters A to Z count as a to z. Words are runs of bytes other than ASCII white
space. A text's shingles are its runs of ``size`` words; a shorter text is one shingle as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK = 1 << 20  # bytes of text hashed at once
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    chunk, held = [], 0
    for text in texts:
        chunk.append((text or "").encode().lower())
        held += len(chunk[-1])
        if held >= CHUNK:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def shingle_sets(texts: list[str | None], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of texts: the distinct shingle hashes, text after text and ascending, and how many each text has."""
    powers = inverses = np.zeros(0, np.uint64)
    for chunk in _chunks(texts):
        letters = np.frombuffer(b" ".join([*chunk, b""]), np.uint8)
        if len(letters) > len(powers):
            powers, inverses = _powers(_BASE, len(letters)), _powers(_INVERSE, len(letters))
        white = (letters == 32) | ((letters >= 9) & (letters <= 13))
        edges = np.flatnonzero(np.diff(white, prepend=True))
        starts, ends = edges[::2], edges[1::2]  # the joined text ends in white space
        sums = np.append(np.uint64(0), np.cumsum((letters + np.uint64(1)) * powers[: len(letters)]))
        words = mixed((sums[ends] - sums[starts]) * inverses[starts])
        borders = np.append(0, np.cumsum([len(text) + 1 for text in chunk]))
        firsts = np.searchsorted(starts, borders)
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size):
            runs = runs * _STEP + words[k : k + len(runs)]
        runs = mixed(runs)
        sets = []
        for first, last in zip(firsts[:-1], firsts[1:]):
            if last - first >= size:
                found = np.sort(runs[first : last - size + 1])
                sets.append(found[np.append(True, found[1:] != found[:-1])])
            elif last > first:
                whole = np.uint64(last - first)
                for word in words[first:last]:
                    whole = whole * _STEP + word
                sets.append(mixed(np.array([whole], np.uint64)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield np.concatenate(sets), np.array([len(found) for found in sets])
