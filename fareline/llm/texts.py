"""Texts as flat byte arrays, and intermediate tables.

The operators of this package work on Arrow batches: a text column is one byte array plus the
start of each text, so numpy handles thousands of texts per call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from fareline.session import scratch_path

#: Bytes that separate words: blank, tab, newline, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
#: Bytes of text for which new columns are computed at a time.
COMPUTED_AT_ONCE = 4 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.arange(1, 257, dtype=np.uint64)
    if lower:
        codes[65:91] = codes[97:123]
    return mix(codes)


_CODES = {False: _byte_codes(False), True: _byte_codes(True)}
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))


@lru_cache(8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    return _powers(base, 1 << max(n, 1 << 16).bit_length())[:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, starts) of a text or binary column: row i holds bytes[starts[i]:starts[i + 1]];
    a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    starts = starts[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[starts[0]:starts[-1]], starts - starts[0]


def spans(starts: np.ndarray, limit: int):
    """Row ranges (first, end) that hold about ``limit`` bytes each; a longer row stands alone."""
    first, n = 0, len(starts) - 1
    while first < n:
        end = int(np.searchsorted(starts, starts[first] + limit, "right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end
        first = end


class RollingHash:
    """Hashes of any substring of a byte array from one pass of prefix sums."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        n = len(data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[lower][data] * powers(_MULTIPLIER, n), out=sums[1:])
        self._sums, self._undo = sums, powers(_INVERSE, n + 1)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[begin]) * self._undo[begin])

    def windows(self, width: int) -> np.ndarray:
        """Hash of each substring of ``width`` bytes, by its start."""
        n = max(len(self._sums) - width, 0)
        return mix((self._sums[width:width + n] - self._sums[:n]) * self._undo[:n])


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, firsts): a 64-bit hash of each word of each text, A-Z read as a-z, and where
    each text's words begin in it.  Words are runs of bytes other than :data:`SPACES`."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    word = ~_IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    heads = starts[:-1][starts[:-1] < n]
    begins[heads] = word[heads]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    tails = starts[1:][starts[1:] > 0] - 1
    ends[tails] = word[tails]
    begin = np.flatnonzero(begins)
    hashes = RollingHash(data, lower=True).of(begin, np.flatnonzero(ends) + 1)
    return hashes, np.searchsorted(begin, starts)


def shingle_sets(data: np.ndarray, starts: np.ndarray, width: int = 5
                 ) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, firsts): each text's distinct shingles of ``width`` words, sorted, and where
    each text's begin.  A text with fewer words has its whole word sequence as one shingle; a
    text without words has none."""
    hashes, offsets = [], [0]
    for first, end in spans(starts, 1 << 20):
        words, at = word_hashes(data[starts[first]:starts[end]], starts[first:end + 1] - starts[first])
        n = max(len(words) - width + 1, 0)
        rolled = np.zeros(n, np.uint64)
        for k in range(width):
            rolled = rolled * np.uint64(_MULTIPLIER) + words[k:k + n]
        rolled = mix(rolled)
        for i in range(end - first):
            a, b = int(at[i]), int(at[i + 1])
            if b - a >= width:
                own = np.sort(rolled[a:b - width + 1])
                keep = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                hashes.append(own[keep])
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = mix(np.array([short ^ w], np.uint64))[0]
                hashes.append(np.array([short], np.uint64))
            offsets.append(offsets[-1] + (len(hashes[-1]) if b > a else 0))
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), np.array(offsets, np.int64)


def appended(docs: DataFrame, columns: dict[str, str], text_col: str,
             compute: Callable[[np.ndarray, np.ndarray], Sequence[pa.Array]]) -> DataFrame:
    """``docs`` with new ``columns`` (name to type), computed from the texts of each batch by
    ``compute(bytes, starts)``.  A column of ``docs`` with such a name is replaced."""
    docs = docs.drop(*columns)

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(text_col))
            for first, end in spans(starts, COMPUTED_AT_ONCE):
                found = compute(data[starts[first]:starts[end]], starts[first:end + 1] - starts[first])
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, *found],
                                                 [*batch.schema.names, *columns])

    schema = StructType([*docs.schema, *(StructField(n, DataType.fromDDL(t)) for n, t in columns.items())])
    return docs.mapInArrow(computed, schema)


class Scratch:
    """Intermediate tables of one run, written to the shared folder so that a lost executor
    costs no recomputation of what lies behind them."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder = spark, scratch_path(spark, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` (new in this run) and read it back."""
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no longer reads."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
