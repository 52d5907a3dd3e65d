"""Streaming jobs over event and change tables read as file streams.

Both jobs keep their progress in a checkpoint below the cluster's shared checkpoint folder, so a
stopped job resumes where it stopped. Sinks are written per micro-batch with ``foreachBatch`` in a
way that makes a replayed batch overwrite its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.functions.text import strip_space
from sparkwise.operators import changes
from sparkwise.operators.recommend import with_test_totals
from sparkwise.session import scratch_path

CHANGE_FIELDS = ["title", "description", "is_public"]


def _stream(spark: SparkSession, path: str, batch_bytes: int = 1_000_000_000) -> DataFrame:
    """A file stream over a table: a folder of Parquet files, or one file (streamed from its folder).

    A micro-batch takes files of ``batch_bytes`` together: each has a fixed cost for every state partition.
    """
    import os

    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if path.endswith(".parquet") and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def ab_counts_stream(spark: SparkSession, events_path: str, out: str, checkpoint: str) -> None:
    """Run the A/B counter stream until all available events are processed.

    Redelivered events are dropped by event_id (the seen ids live in the state store and survive
    restarts through the checkpoint); counts per (test, variant) are kept as streaming state and the
    complete table is rewritten to ``out`` after every micro-batch.
    """
    _prefer_disk_state(spark)
    events = _stream(spark, events_path)
    counts = (
        events.dropDuplicates(["event_id"])
        .withColumn("variant", F.lower(strip_space("variant")))
        .groupBy("test_name", "variant")
        .agg(F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("success")).alias("successes"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (counts.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def ab_test_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A/B impressions and successes per test and variant, computed by the restartable stream."""
    base = out or scratch_path(spark, "ab-stream")
    ab_counts_stream(spark, f"{folder.rstrip('/')}/ab_events.parquet", f"{base}/counts", f"{base}/checkpoint")
    return with_test_totals(spark.read.parquet(f"{base}/counts"))


def change_feed_stream(spark: SparkSession, feed_path: str, state_dir: str, checkpoint: str) -> None:
    """Reduce the change feed, batch by batch, to per-item change state partitions.

    Each micro-batch writes the state of its own changes to ``state_dir/batch=<id>``; a replayed batch
    overwrites the same partition. Merging all partitions gives the same state however the feed was
    cut into batches.
    """
    feed = _stream(spark, feed_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        state = changes.change_state(batch.dropDuplicates(["update_id"]), "content_id", CHANGE_FIELDS)
        state.write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")

    q = (feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def content_change_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The catalogue with the change feed applied: latest change wins, deletes remove, new items insert."""
    base = out or scratch_path(spark, "content-merge")
    change_feed_stream(spark, f"{folder.rstrip('/')}/content_updates.parquet", f"{base}/state", f"{base}/checkpoint")
    state = changes.merge_states(spark.read.parquet(f"{base}/state").drop("batch"), "content_id", CHANGE_FIELDS)
    catalog = spark.read.parquet(f"{folder.rstrip('/')}/content_catalog.parquet")
    merged = changes.apply_state(catalog, state, "content_id", CHANGE_FIELDS)
    merged.write.mode("overwrite").parquet(f"{base}/catalog")
    return spark.read.parquet(f"{base}/catalog")
