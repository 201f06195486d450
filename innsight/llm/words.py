"""Word splitting and phrase hashing shared by the operators that compare texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_ADD = np.uint64(0x7F4A7C15)


def prepared(shared, make: Callable):
    """What tasks make of a broadcast value, made once in each Python worker.

    ``shared`` is the broadcast of a list with one element. Python workers keep
    it between tasks, so what is made of it is added to that list.
    """
    if len(shared.value) == 1:
        shared.value.append(make(shared.value[0]))
    return shared.value[1]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what a task makes of
    one batch of texts stays small whatever Spark's own batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column, empty for NULL."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    x = (left * _ODD) ^ (right + _ADD)
    x ^= x >> np.uint64(29)
    x *= _MIX
    return x ^ (x >> np.uint64(32))


def phrase_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive items, by doubling the run length."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = mixed(hashes[:-step], hashes[step:])
        width += step
    return hashes


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value in every run of ``size`` consecutive items."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def covered(starts: np.ndarray, size: int | np.ndarray, length: int) -> np.ndarray:
    """Mask of the ``length`` positions that lie in a run of ``size`` from one of ``starts``.

    ``size`` is one for all, or has one for each of ``starts``."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + size, length), -1)
    return np.cumsum(edges[:-1]) > 0


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as the signed 64-bit integers that a Spark long holds."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))

