"""Continuous cleaning of arriving invoice lines, with de-duplication against all earlier lines.

The stream keeps one state entry per distinct clean line in Spark's state
store, on the executors' disks: a streaming aggregation keyed by every line column (except
``row_order``) that tracks the first and last time at which a copy arrived. All
rows of a micro-batch arrive at that batch's time, so a key is new exactly when
both are equal; the sink keeps only those keys. Files may arrive in any order. Of
copies in one batch the smallest ``row_order`` is kept.

The per-row filters (customer present, not cancelled, positive quantity and
price) only read key columns, so they run before the state store and keep it
to clean lines.

The sink is idempotent per epoch: each micro-batch writes ``batch=<epoch>``
partitions with overwrite and records the epoch last. A restarted
query replays an unfinished epoch and rewrites the same partitions. Readers
only take epochs whose progress record exists.

Consumers (monthly revenue, customer RFM) receive each batch's new clean
lines and maintain their own versioned tables in the same epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning as C
from tillroll.schemas import SOURCE_COLUMNS

Consumer = Callable[[SparkSession, DataFrame, int], None]


#: All lines ever seen outgrow the executors' heaps, so their state is held in RocksDB, whose memory is bounded on each executor.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the entries would look up each line once more before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state on disk; the session's settings are put back afterwards.

    A query that continues from a checkpoint keeps the kind of store that it began with.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed_epochs(spark: SparkSession, folder: str) -> DataFrame | None:
    """Epochs whose progress record exists."""
    path = f"{folder}/_progress"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def commit_epoch(spark: SparkSession, folder: str, epoch: int) -> None:
    """Write the progress record that makes an epoch's partitions visible."""
    spark.createDataFrame([(epoch,)], "number long").coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/_progress/epoch={epoch}")


def read_committed(spark: SparkSession, folder: str, table: str,
                   before_epoch: int | None = None) -> DataFrame | None:
    """Rows of ``table`` written by committed epochs (before ``before_epoch`` if given)."""
    done = committed_epochs(spark, folder)
    if done is None or not path_exists(spark, f"{folder}/{table}"):
        return None
    if before_epoch is not None:
        done = done.where(F.col("epoch") < before_epoch)
    data = spark.read.parquet(f"{folder}/{table}")
    return data.join(done.select(F.col("epoch").alias("batch")), "batch", "left_semi").drop("batch")


def latest_version(spark: SparkSession, folder: str, table: str, before_epoch: int) -> DataFrame | None:
    """The newest committed version of a versioned table written before ``before_epoch``."""
    done = committed_epochs(spark, folder)
    if done is None or not path_exists(spark, f"{folder}/{table}"):
        return None
    epochs = [r[0] for r in done.where(F.col("epoch") < before_epoch).select("epoch").collect()]
    present = [e for e in sorted(epochs, reverse=True) if path_exists(spark, f"{folder}/{table}/batch={e}")]
    return spark.read.parquet(f"{folder}/{table}/batch={present[0]}") if present else None


def clean_line_keys(raw_stream: DataFrame, arrived: Column | None = None) -> DataFrame:
    """Streaming aggregate: one row per distinct clean line with ``_first`` and ``_last``, the times of its copies.

    ``arrived`` is a line's time of arrival, by default that of its micro-batch.
    """
    arrived = F.current_timestamp() if arrived is None else arrived
    rows = C.drop_non_positive(C.drop_cancelled(C.drop_anonymous(raw_stream)))
    return rows.withColumn("_arrived", arrived).groupBy(*SOURCE_COLUMNS).agg(
        F.min("row_order").alias("row_order"), F.min("_arrived").alias("_first"), F.max("_arrived").alias("_last"))


def clean_line_stream(raw_stream: DataFrame) -> DataFrame:
    """Clean lines with totals as a stream, without repeats of any earlier line, for queries that go on from there."""
    rows = C.drop_non_positive(C.drop_cancelled(C.drop_anonymous(raw_stream)))
    return C.derive_line_totals(rows.dropDuplicates(SOURCE_COLUMNS))


class CleanLineSink:
    """foreachBatch handler: new clean lines of each epoch, then the consumers, then progress."""

    def __init__(self, folder: str, consumers: list[Consumer] | None = None):
        self.folder = folder
        self.consumers = consumers or []

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        fresh = batch.where(F.col("_first") == F.col("_last")) if "_first" in batch.columns else batch
        new_lines = C.derive_line_totals(fresh.select("row_order", *SOURCE_COLUMNS))
        new_lines.write.mode("overwrite").parquet(f"{self.folder}/lines/batch={epoch}")
        written = spark.read.parquet(f"{self.folder}/lines/batch={epoch}")
        for consume in self.consumers:
            consume(spark, written, epoch)
        commit_epoch(spark, self.folder, epoch)


def run_clean_stream(raw_stream: DataFrame, folder: str, consumers: list[Consumer] | None = None,
                     available_now: bool = True, processing_time: str | None = None, any_copy: bool = False):
    """Start the cleaning stream; state and progress live in ``folder/_checkpoint``.

    With ``any_copy`` the ``row_order`` of a line may be that of any of its copies in a batch. The
    store then holds the lines alone and is written only for new ones, which suits totals over
    the lines. A stream keeps the choice that it began with.

    With ``available_now`` the query processes everything that has arrived
    and stops; otherwise it runs on a processing-time trigger.
    """
    lines = clean_line_stream(raw_stream) if any_copy else clean_line_keys(raw_stream)
    writer = (lines.writeStream.outputMode("append" if any_copy else "update")
              .option("checkpointLocation", f"{folder}/_checkpoint")
              .foreachBatch(CleanLineSink(folder, consumers)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    with state_on_disk(raw_stream.sparkSession):
        return writer.start()


def clean_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """All clean lines emitted by committed epochs."""
    lines = read_committed(spark, folder, "lines")
    if lines is None:
        from tillroll.schemas import INVOICE_LINES
        return spark.createDataFrame([], INVOICE_LINES).withColumn("TotalPrice", F.lit(None).cast("decimal(38,3)"))
    return lines
