"""Whole Arrow batches of text as byte arrays: documents, words and exact word codes.

The text operators work on the UTF-8 bytes of many documents at a time, so
that splitting, counting and hashing are array operations instead of loops
over words.  White space is ``[\\x20\\x09-\\x0D]`` throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes worked on at once: bounds the temporary arrays, whatever the batch size.
CHUNK_BYTES = 2 << 20
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass
class Texts:
    """Consecutive rows ``first:last`` of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's texts in runs of about ``limit`` bytes; a text is never cut."""
    data, at = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield Texts(first, last, data[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """``len(offsets) - 1`` byte strings that lie end to end in ``data``, without a copy."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


@dataclass
class Words:
    """The words of some texts, in order.

    ``codes[i]`` is word i's place in ``distinct``; ``first[d]:first[d + 1]``
    are the words of text d; ``starts`` and ``ends`` are byte positions.
    """

    codes: np.ndarray
    distinct: pa.Array
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words(t: Texts) -> Words:
    """Split texts into their runs of non-white characters."""
    solid = ~WHITE[t.data]
    edge = np.empty(len(solid) + 1, bool)
    edge[1:-1] = solid[1:] & ~solid[:-1]
    edge[-1] = False
    if len(solid):
        edge[0] = solid[0]
    begins = t.offsets[:-1][np.diff(t.offsets) > 0]
    edge[begins] = solid[begins]  # a word never runs on into the next text
    starts = np.flatnonzero(edge[:-1])
    kept = np.zeros(len(solid) + 1, np.int64)
    np.cumsum(solid, out=kept[1:])
    at = np.append(kept[starts], kept[-1])
    coded = binary_array(t.data[solid], at).dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, np.searchsorted(starts, t.offsets),
                 starts, starts + np.diff(at))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble, so that sums of the results behave like random numbers."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def odd_powers(n: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    out = np.full(n, base | 1, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def byte_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each byte string that depends on its bytes alone."""
    data, at = utf8(strings)
    if not len(strings):
        return np.zeros(0, np.uint64)
    length = np.diff(at)
    place = np.arange(len(data)) - np.repeat(at[:-1], length)
    terms = mixed(data.astype(np.uint64) + np.uint64(1)) * odd_powers(int(length.max(initial=0)) + 1)[place]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=total[1:])
    return mixed(total[at[1:]] - total[at[:-1]] + length.astype(np.uint64) * _M2)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values (uint64, already scrambled)."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, np.uint64)
    for p, k in zip(odd_powers(size), range(size)):
        out += values[k:k + n] * p
    return mixed(out)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the ranges ``starts[i] : starts[i] + lengths[i]``, end to end."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    return np.arange(total) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
