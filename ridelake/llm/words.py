"""Word hashes for batches of texts, computed with numpy inside Spark tasks.

A word is a run of bytes other than space and 0x09-0x0D. Those bytes never occur
inside a multi-byte UTF-8 character, so texts are scanned as bytes. Hashes have 64
bits; two different words, shingles or windows share one with a chance of about
2^-64 per pair, which the operators built on them accept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_FACTORS = np.random.default_rng(20).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (multiply and shift, invertible)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Places:
    """Where the words of some texts stand: ``starts`` and ``sizes`` in bytes.

    The words of text ``i`` have the numbers ``first[i]`` to ``first[i + 1] - 1``; a null
    text has none. ``eight[p]`` holds the eight bytes from place ``p`` on as one number.
    ``lower`` folds A-Z to a-z first.
    """

    def __init__(self, texts: list[bytes | None], lower: bool = False):
        texts = [t or b"" for t in texts]
        data = np.frombuffer(b" ".join(texts) + b" " * 9, dtype=np.uint8)
        if lower:
            data = _LOWER[data]
        space = _SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate([[0], edges])
        self.starts, self.sizes = edges[0::2], edges[1::2] - edges[0::2]
        self.eight = np.ndarray(len(data) - 8, dtype="<u8", buffer=data, strides=(1,))
        self.begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(self.starts, self.begins)

    def heads(self, size: int) -> np.ndarray:
        """The first ``size`` bytes (8 at most) of every word as a number."""
        return self.eight[self.starts] & _KEEP[np.minimum(self.sizes, size)]

    def grams(self, size: int) -> np.ndarray:
        """The ``size`` bytes (8 at most) from every place on as a number."""
        return self.eight & _KEEP[size]


def scan(texts: list[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and the number of each text's first word."""
    at = Places(texts, lower)
    hashes = mix(at.sizes.astype(np.uint64) ^ at.heads(8) * _FACTORS[0])
    longer, done = np.flatnonzero(at.sizes > 8), 8
    while len(longer):
        part = at.eight[at.starts[longer] + done] & _KEEP[np.minimum(at.sizes[longer] - done, 8)]
        hashes[longer] = mix(hashes[longer] * _FACTORS[1] ^ part)
        done += 8
        longer = longer[at.sizes[longer] > done]
    return hashes, at.first


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last ``size - 1`` are cut off."""
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    total = np.zeros(count, dtype=np.uint64)
    for j in range(size):
        total += hashes[j:j + count] * _FACTORS[2 + j]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text; a text of fewer words is one shingle as a whole."""
    if 0 < len(hashes) < size:
        hashes = np.concatenate([hashes, np.zeros(size - len(hashes), dtype=np.uint64)])
    found = np.sort(shingles(hashes, size))
    fresh = np.ones(len(found), dtype=bool)
    fresh[1:] = found[1:] != found[:-1]
    return found[fresh]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 1 << 20
           ) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        texts = batch.column(text).cast(pa.binary()).to_pylist()
        begin = held = 0
        for i, t in enumerate(texts):
            size = len(t or b"")
            if held and held + size > limit:
                yield batch.slice(begin, i - begin), texts[begin:i]
                begin, held = i, 0
            held += size
        if begin < len(texts):
            yield batch.slice(begin), texts[begin:]
