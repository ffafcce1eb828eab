"""Streaming sliding windows with pane state.

The stream keeps one partial aggregate per key and ``slide``-sized tumbling
pane, in append mode behind the event-time watermark, so its state is one
row per open pane instead of one per open overlapping window.  Closed panes
land in a pane store.  Spark closes panes in the order of their time, so with
each batch every window that ends before the newest closed pane is complete:
it is computed from the stored panes (see
:func:`shopflow.operators.timewindows.windows_from_panes`) and published while
the stream runs on, under ``upto=<start of that pane>``.  The highest ``upto``
whose write was completed is the restart point, so a window is neither
published twice nor lost when a write breaks off.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.timewindows import seconds, windows_from_panes
from shopflow.streaming.replay import Replay


def _completed(spark, path: str) -> list[int]:
    """The watermarks up to which ``path`` holds windows; folders of broken-off writes don't count."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(p)
            if s.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]


class SlidingWindowStream:
    """A sliding-window aggregate over a watermarked stream, published as windows close."""

    def __init__(self, job: Replay, stream: DataFrame, ts: str, size: str, slide: str,
                 keys: Sequence[str], measures: Mapping[str, tuple[Column, str]],
                 finish: Callable[[DataFrame], DataFrame] | None = None):
        self.job, self.ts, self.keys = job, ts, list(keys)
        self.size_s, self.slide_s = seconds(size), seconds(slide)
        self.merges = {n: m for n, (_, m) in measures.items()}
        self.finish = finish
        self.pane_store = f"{job.job_dir}/panes"
        panes = stream.groupBy(F.window(ts, slide).alias("_pw"), *self.keys).agg(
            *[agg.alias(n) for n, (agg, _) in measures.items()])
        self.panes = panes.select(*self.keys, F.unix_seconds("_pw.start").alias("_p"),
                                  *self.merges)

    def _keep(self, batch: DataFrame, batch_id: int) -> None:
        """Store the panes that this batch closed, and publish the windows that they complete."""
        path = f"{self.pane_store}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        newest = self.job.spark.read.schema(self.panes.schema).parquet(path).agg(F.max("_p")).first()[0]
        if newest is not None:
            self.publish(newest)

    def start(self) -> StreamingQuery:
        return (self.panes.writeStream.foreachBatch(self._keep).outputMode("append")
                .option("checkpointLocation", self.job.checkpoint)
                .trigger(availableNow=True).start())

    def publish(self, hi: int) -> None:
        """Append every window that ends after the last published one and not after ``hi``."""
        spark = self.job.spark
        done = _completed(spark, self.job.output)
        lo = max(done) if done else None
        if lo is not None and hi <= lo:
            return
        panes = spark.read.schema(self.panes.schema).parquet(self.pane_store).where(F.col("_p") < hi)
        if lo is not None:
            panes = panes.where(F.col("_p") >= lo - self.size_s)
        windows = windows_from_panes(panes, self.keys, self.size_s, self.slide_s, self.merges,
                                     (lo, hi))
        if self.finish is not None:
            windows = self.finish(windows)
        windows.write.mode("overwrite").parquet(f"{self.job.output}/upto={hi}")

    def run(self, marker_row: dict | None) -> DataFrame:
        """Process all input, land the end marker, which closes the last panes, and publish the last windows.

        Without a marker more input may follow, so windows that are still open are left for a later run.
        """
        spark = self.job.spark
        self.job.run(self.start, marker_row)
        if marker_row is not None:
            newest = spark.read.schema(self.panes.schema).parquet(self.pane_store).agg(F.max("_p")).first()[0]
            if newest is not None:
                self.publish(newest + self.size_s)
        if done := _completed(spark, self.job.output):
            return spark.read.parquet(*(f"{self.job.output}/upto={mark}" for mark in done))
        empty = spark.createDataFrame([], self.panes.schema)
        windows = windows_from_panes(empty, self.keys, self.size_s, self.slide_s, self.merges)
        return self.finish(windows) if self.finish is not None else windows

