"""Helpers shared by the corpus operators: written intermediate tables, sampling and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkwise.session import scratch_path

#: Deletes A-Z differences only: other letters keep their case.
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: Size of the parts in which tasks work through their rows.
PART_BYTES = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return a plan that reads it back.

    Later steps start from the files, so a lost executor costs only its own tasks and nothing
    upstream is computed twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with(df: DataFrame, ids: DataFrame, key: str, most_shipped: int = 2_000_000) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among the distinct ``ids``.

    Up to ``most_shipped`` ids (eight bytes each) go to every task, so that wide rows stay where they
    are; more ids are joined by a shuffle.
    """
    few = ids.count() <= most_shipped
    return df.join(F.broadcast(ids) if few else ids, key, "left_semi")


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, key: Column, rows: int, total: int | None = None) -> DataFrame:
    """At most ``rows`` rows, the same ones however the table is partitioned (lowest key hashes).

    With the table's row count ``total``, partitions send only hashes low enough to be chosen, so what
    arrives does not grow with their number.
    """
    if total and total > 4 * rows:
        df = df.where(F.xxhash64(key) <= 2 * rows * 2**64 // total - 2**63)
    return df.orderBy(F.xxhash64(key), key).limit(rows)


def labelled(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """Rows of ``docs`` (with ``doc_id``) that may be learnt from, with ``label`` as an int column.

    A document labelled more than once counts once, with the larger label; rows of the held-out
    fold and rows without a label never appear.
    """
    known = (
        labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return docs.join(known, "doc_id")


def per_batch(df: DataFrame, schema: str | StructType, work: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply ``work`` to the Arrow batches of ``df``; it returns the columns of ``schema`` by name.

    Batches are cut into parts of about ``PART_BYTES``, so that long texts do not raise a task's memory.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    target = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = min(2000, max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, rows):
                columns = work(batch.slice(start, rows))
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for f in target for c in [columns[f.name]]]
                yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return df.mapInArrow(run, fields)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null gives no bytes."""
    return [b if b is not None else b"" for b in column.cast(pa.binary()).to_pylist()]
