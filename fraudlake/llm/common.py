"""Helpers shared by the corpus operators: reading tables, Arrow batches, word caches."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fraudlake.session import checkpoint_root, scratch_dir, use_utc

#: Rows of one Arrow batch.  Texts can be very long, so batches stay short.
BATCH_ROWS = 256


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the corpus operators: adaptive plans and short Arrow batches."""
    use_utc(spark)
    checkpoint_root(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") != str(BATCH_ROWS):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<name>.parquet``."""
    return prepare(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the files: they read only the columns they need and
    a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class WordCache(dict):
    """word -> value, emptied when it holds ``limit`` words.

    A cache only saves work: an emptied one is refilled by the next batch, so
    results never depend on the limit.  Memory stays bounded on any vocabulary.
    """

    def __init__(self, encode: Callable[[list], Iterable], limit: int = 400_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def values_of(self, texts: Iterable[list]) -> Iterator[list]:
        """Each text's words as their values, in order; new words are encoded many at a time."""
        portion, size = [], 0
        for words in texts:
            portion.append(words)
            size += len(words)
            if size > 300_000:
                yield from self._portion(portion)
                portion, size = [], 0
        yield from self._portion(portion)

    def _portion(self, texts: list[list]) -> Iterator[list]:
        self.add({w for words in texts for w in words})
        for words in texts:
            yield [*map(self.__getitem__, words)]

    def add(self, distinct: Collection) -> None:
        """Make sure that the cache holds all these words."""
        new = [w for w in distinct if w not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(distinct)
        self.update(zip(new, self.encode(new), strict=True))


class SplitTexts:
    """Texts as lists of words in which Python meets each distinct word once."""

    def __init__(self, words: pa.ListArray):
        coded = words.flatten().dictionary_encode()
        self.offsets, self.codes, self.distinct = words.offsets, coded.indices, coded.dictionary.to_pylist()

    def values(self, cache: WordCache) -> list:
        """The value of each distinct word."""
        cache.add(self.distinct)
        return [*map(cache.__getitem__, self.distinct)]

    def join(self, values: pa.Array) -> pa.Array:
        """Each text with the values of its words, one after the other, in their place."""
        empty = pa.scalar("" if pa.types.is_string(values.type) else b"", values.type)
        return pc.binary_join(pa.ListArray.from_arrays(self.offsets, values.take(self.codes)), empty)


def list_column(parts: list[bytes], item: pa.DataType, width: int) -> pa.ListArray:
    """One Arrow list per element of ``parts``, whose bytes are packed little-endian items."""
    offsets = [0]
    for part in parts:
        offsets.append(offsets[-1] + len(part) // width)
    values = pa.Array.from_buffers(item, offsets[-1], [None, pa.py_buffer(b"".join(parts))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def joined_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[list[pa.Array]]:
    """The columns of consecutive batches, put together until they reach ``size`` bytes."""
    held: list[pa.RecordBatch] = []

    def columns() -> list[pa.Array]:
        return [pa.concat_arrays([b.column(i) for b in held]) for i in range(held[0].num_columns)]

    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield columns()
            held = []
    if held:
        yield columns()


def texts_of(batch: pa.RecordBatch, column: str = "text") -> Iterator[str]:
    """The texts of a batch; a missing text counts as an empty one."""
    return (x or "" for x in batch.column(column).to_pylist())
