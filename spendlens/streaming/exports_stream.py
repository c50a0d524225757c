"""Stream both exports into stored pulls, from which the facts are read.

Each micro-batch is validated like a batch ingest and written once, as a plain Parquet
folder named by its number.  No watermark drops anything: a pull that arrives weeks after
its report date still replaces the stored row, because ``export_ts`` decides, not arrival.
A batch that is replayed after a failure is written to another folder, and only one of
them is read, so stopping and restarting from the checkpoint neither loses nor repeats rows.
If the checkpoint is lost, all files are read again; facts stay right, since repeats count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.ingest import tag_export
from spendlens.operators.normalize import GOOGLE, META
from spendlens.sources.pulls import committed_folders, current_facts, new_folder
from spendlens.sources.schemas import GOOGLE_EXPORT, META_EXPORT
from spendlens.streaming.closing import BATCH


def stored_batches(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The rows of all batches; ``reason`` tells why a row is quarantined.  None before the first batch."""
    folders = committed_folders(spark, store_dir)
    return spark.read.parquet(*folders.values()) if folders else None


def stream_ad_exports(
    spark: SparkSession,
    meta_path: str,
    google_path: str,
    store_dir: str,
    checkpoint_dir: str,
    batch: int = BATCH,
    available_now: bool = True,
):
    """Run the union of both export streams into one store, about ``batch`` bytes of each at a time.

    With ``available_now`` the query consumes everything present, stops, and the current fact
    table is returned; otherwise the running query handle is returned.
    """

    def store(rows: DataFrame, batch_id: int) -> None:
        rows.write.parquet(new_folder(store_dir, f"batch-{batch_id:012d}"))

    reader = spark.readStream.option("maxBytesPerTrigger", batch)
    meta, google = reader.schema(META_EXPORT).parquet(meta_path), reader.schema(GOOGLE_EXPORT).parquet(google_path)
    rows = tag_export(meta, META).unionByName(tag_export(google, GOOGLE))
    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    writer.trigger(availableNow=True).start().awaitTermination()
    stored = stored_batches(spark, store_dir)
    if stored is None:  # nothing has arrived yet
        nothing = [spark.createDataFrame([], s) for s in (META_EXPORT, GOOGLE_EXPORT)]
        stored = tag_export(nothing[0], META).unionByName(tag_export(nothing[1], GOOGLE))
    return current_facts(stored)
