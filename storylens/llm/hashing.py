"""Vectorised word splitting and hashing of single texts.

Everything works on the UTF-8 bytes of a text, so one text costs a few array
passes whatever its length. Hashes are stable across processes and versions.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_set(keep) -> np.ndarray:
    return np.array([keep(code) for code in range(256)])


#: Words are runs of anything but ASCII white space.
SPACED = byte_set(lambda code: code != 0x20 and not 0x09 <= code <= 0x0D)
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_set(lambda code: code >= 0x80 or chr(code).isalnum())

_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < length:
        size = max(length, 1 << 16)
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        for name, base in (("up", _ODD), ("down", inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def lowered_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)


def hashed_words(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in the bytes of a text, in order."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None, word_bytes: np.ndarray = SPACED) -> np.ndarray:
    """One hash per word of the lower-cased text, in order; none for an empty text."""
    return hashed_words(lowered_bytes(text), word_bytes)[2]


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole sequence if it is shorter."""
    width = min(width, len(words))
    if not width:
        return words
    last = len(words) - width + 1
    rolled = words[:last].copy()
    for step in range(1, width):
        rolled = rolled * _WORD_STEP + words[step : last + step]
    return mix(rolled + np.uint64(width))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(shingle_hashes(word_hashes(text), width))
