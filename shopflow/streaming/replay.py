"""Running streaming jobs over a finite set of files.

A live stream never ends, so its last event-time windows close only when
later data moves the watermark.  A finite replay gets the same effect from
an end-of-input marker: after every data file has been processed, one row
far ahead in event time (and passing the job's filters) lands in a separate
marker folder, the job restarts from its checkpoint, the watermark passes
every real window, and they are emitted.  The marker's own windows never
close, so they never reach the output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopflow.sources.tables import SCHEMAS, stream_table

END_OF_INPUT_SECONDS = 4102444800  # 2100-01-01 00:00:00 UTC
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spilled to local disk and
    checkpointed incrementally) unless the session already chose a provider.

    Sliding windows with hundreds of overlaps hold far more state than fits
    on an executor heap; the default in-memory provider would run out of
    memory long before the watermark evicts anything.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


class Replay:
    """One streaming job run over a folder of table files plus an end marker folder."""

    def __init__(self, spark: SparkSession, job_dir: str, table: str):
        use_rocksdb_state(spark)
        self.spark = spark
        self.job_dir = job_dir
        self.table = table
        self.marker_schema = SCHEMAS[table]
        self.marker_dir = f"{job_dir}/end-marker"
        self.checkpoint = f"{job_dir}/checkpoint"
        self.output = f"{job_dir}/output"

    def source(self, root: str, max_files_per_trigger: int | None = None,
               glob: str | None = None) -> DataFrame:
        """The table read as a stream, unioned with the (initially empty) marker folder."""
        data = stream_table(self.spark, root, self.table, max_files_per_trigger, glob)
        self.spark.createDataFrame([], SCHEMAS[self.table]).write.mode("ignore").parquet(
            self.marker_dir)
        marker = self.spark.readStream.schema(SCHEMAS[self.table]).parquet(self.marker_dir)
        return data.unionByName(marker)

    def run(self, start: Callable[[], StreamingQuery], *marker_rows: dict | None) -> None:
        """Process all available input, then (when given) land the markers and resume."""
        query = start()
        query.awaitTermination()
        markers = [row for row in marker_rows if row is not None]
        if markers:
            self.mark(*markers)
            query = start()
            query.awaitTermination()

    def mark(self, *rows: dict) -> None:
        """Land end-of-input rows for the next start."""
        self.spark.createDataFrame(list(rows), SCHEMAS[self.table]).write.mode("append").parquet(self.marker_dir)


def idempotent_batch_writer(path: str, fmt: str = "parquet"):
    """foreachBatch sink writing each micro-batch to its own ``batch_id=`` folder.

    A batch replayed after a failure overwrites its own folder, so the output
    never holds a batch twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def published(job: Replay, results: DataFrame, schema: str, markers: list[dict],
              finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
              aside: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Run ``results`` over all input that is there, and return everything published so far.

    ``results`` is an append-mode query, so each of its rows comes once, when it is final.  A
    micro-batch that is repeated after a failure replaces its own files.  ``finish`` is applied
    to the rows that close together; ``aside`` picks rows for the side output.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        done = finish(batch).persist()
        done.write.mode("overwrite").parquet(f"{job.output}/batch={batch_id}")
        if aside:
            aside(done).write.mode("overwrite").parquet(f"{job.output}-aside/batch={batch_id}")
        done.unpersist()

    job.run(lambda: results.writeStream.foreachBatch(publish).outputMode("append")
            .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start(), *markers)
    return job.spark.read.schema(schema).parquet(job.output).drop("batch")
