"""Words and word hashes of Arrow text columns, computed with numpy.

Tasks receive texts as Arrow batches.  These helpers cut batches into slices of
bounded size and hash every word of a slice at once, without creating a Python
string per word.  A word is a run of characters other than space and the ASCII
controls 9 to 13; upper-case A-Z count as lower-case.  A null text is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_WORD_BYTES = np.array([x > 127 or chr(x).isalnum() for x in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of a slice of texts, in order of appearance."""

    code: np.ndarray    # uint64 hash of each word
    start: np.ndarray   # byte position of each word in the slice
    end: np.ndarray
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]
    data: np.ndarray    # the bytes of the slice

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one long text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(first, last - first)


def per_text(texts: pa.Array, measure: Callable[[pa.Array], np.ndarray],
             max_bytes: int = SLICE_BYTES) -> pa.Array:
    """Apply ``measure``, which gives a number per text, to slices of bounded size."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    found = [measure(part.column("text")) for part in slices([batch], max_bytes=max_bytes)]
    return pa.array(np.concatenate(found) if found else np.zeros(0))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes.astype(np.int64))])
    joined = b"".join(x.encode() for x in texts.to_pylist() if x)
    return np.frombuffer(joined, np.uint8), offsets


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (a bijection)."""
    codes = codes ^ (codes >> np.uint64(30))
    codes = codes * np.uint64(0xBF58476D1CE4E5B9)
    codes = codes ^ (codes >> np.uint64(27))
    codes = codes * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (by sorting, which beats numpy's hashing here)."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


@lru_cache(maxsize=2)
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_POWERS: dict[str, np.ndarray] = {}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if len(_POWERS.get("up", ())) < count:
        size = count + count // 4
        base = int(_BASE) | 1
        for name, factor in (("up", base), ("down", pow(base, -1, 1 << 64))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:count], _POWERS["down"][:count]


def run_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hash of each run of bytes, from ``start`` to ``end``."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes(lower)[data] * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts start and end.

    Without ``marks``, every ASCII character but letters and digits ends a word.
    """
    inside = np.ones(len(data) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    if marks:
        inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    else:
        inside[1:-1] = _WORD_BYTES[data]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # A word never runs from one text into the next.
    cuts = offsets[1:-1]
    cuts = distinct(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    return start, end


def words_of(texts: pa.Array, marks: bool = True) -> Words:
    """Hash every word of the texts (see ``word_bounds``)."""
    data, offsets = text_bytes(texts)
    start, end = word_bounds(data, offsets, marks)
    return Words(run_codes(data, start, end), start, end, np.searchsorted(start, offsets), data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the text it lies in."""
    count = len(words.code) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        code = code * _BASE + words.code[i:i + count]
    text = words.text
    within = text[:count] == text[size - 1:]
    return mix(code[within]), text[:count][within]
