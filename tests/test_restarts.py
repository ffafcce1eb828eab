"""Jobs that must lose no row when files are split, writes break off or users are busy."""

import math
import os

from pyspark.sql import functions as F

from shopflow.plans.behavior import hot_items, hot_items_batch, unique_visitors_approx
from shopflow.plans.ads import late_tolerant_count
from shopflow.streaming.jobs import early_window_results, resumable_behavior_count, stream_file_ingest

from tests.reference import rows_of


def test_early_results_count_every_view_of_a_split_log(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/sf0.001/behavior_log.parquet")
    log.repartition(8).write.parquet(str(tmp_path / "behavior_log.parquet"))
    found = early_window_results(spark, str(tmp_path))
    assert found.where("is_latest").agg(F.sum("view_count")).first()[0] == log.where("behavior = 'pv'").count()
    assert found.select("batch_id").distinct().count() > 1


def test_a_broken_off_write_loses_no_window(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    os.makedirs(tmp_path / "job" / "output" / "upto=9999999999" / "_temporary")
    found = hot_items(spark, root, job_dir=str(tmp_path / "job"))
    want = hot_items_batch(spark, root).select(found.columns)
    assert found.count() == want.count() > 0
    assert found.exceptAll(want).isEmpty()


def test_visitor_sketch_is_close_on_small_and_large_windows(spark, tables, tmp_path):
    rows = spark.range(200_000).select(
        F.col("id").alias("user_id"), F.lit(1).cast("long").alias("item_id"), F.lit(1).alias("category_id"),
        F.lit("pv").alias("behavior"), F.when(F.col("id") < 150, 0).otherwise(3600).cast("long").alias("timestamp"))
    rows.unionByName(rows).write.parquet(str(tmp_path / "behavior_log.parquet"))
    small, large = (r.visitor_estimate for r in unique_visitors_approx(spark, str(tmp_path)).orderBy("window_start").collect())
    assert small == 150 and abs(large / 199_850 - 1) < 0.02


def test_a_second_start_changes_nothing(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/sf0.001/behavior_log.parquet")
    log.repartition(8).write.parquet(str(tmp_path / "behavior_log.parquet"))
    for job in (resumable_behavior_count, stream_file_ingest, early_window_results):
        first, second = (rows_of(job(spark, str(tmp_path), job_dir=str(tmp_path / job.__name__))) for _ in range(2))
        assert first == second and first[1]
    assert rows_of(log) == rows_of(spark.read.parquet(str(tmp_path / "stream_file_ingest/output")))


def test_late_tolerant_count_holds_every_click_of_a_split_table(spark, data_dir, tmp_path):
    clicks = spark.read.parquet(f"{data_dir}/sf0.001/ad_clicks.parquet")
    clicks.repartition(8).write.parquet(str(tmp_path / "ad_clicks.parquet"))
    for _ in range(2):
        found = late_tolerant_count(spark, str(tmp_path), job_dir=str(tmp_path / "job"))
        assert found.agg(F.sum("click_count")).first()[0] == clicks.count()
