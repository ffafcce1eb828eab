"""Monitors against their SQL, with rows in any order, many files and a stop in between."""

import pytest
from pyspark.sql import functions as F

from shopflow.plans import orders
from shopflow.sources.tables import read_table
from shopflow.streaming import monitors

from tests.reference import rows_by_sql, rows_of

JOBS = [("marketing_events", monitors.promotion_conversions, monitors.PROMOTION_CONVERSIONS_SQL),
        ("request_log", monitors.page_traffic_monitor, monitors.PAGE_TRAFFIC_MONITOR_SQL),
        ("events", monitors.sensor_status_changes, monitors.SENSOR_STATUS_CHANGES_SQL),
        ("visit_actions", monitors.trending_searches, monitors.TRENDING_SEARCHES_SQL)]


@pytest.mark.parametrize("table,job,sql", JOBS, ids=[j[1].__name__ for j in JOBS])
def test_stop_and_shuffled_files_change_nothing(spark, data_dir, tmp_path, table, job, sql):
    rows = read_table(spark, f"{data_dir}/sf0.001", table)
    first = F.xxhash64(*rows.columns) % 2 == 0
    root, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    rows.where(first).repartition(4).write.parquet(f"{root}/{table}.parquet")
    job(spark, root, delay="40 days", last=False, job_dir=folder)
    rows.where(~first | first.isNull()).repartition(3).write.mode("append").parquet(f"{root}/{table}.parquet")
    done = rows_of(job(spark, root, delay="40 days", job_dir=folder))
    assert done == rows_by_sql(root, sql)
    assert len(done[1]) > 50
    # started once more without new input
    assert rows_of(job(spark, root, delay="40 days", job_dir=folder)) == done


def test_conversion_keeps_both_ends_of_the_day_and_expired_clicks_aside(spark, tables, tmp_path):
    day, start = 86_400_000, 1_772_323_200_000
    rows = [("on-time", "CLICK", "a", start), ("on-time", "INSTALL", "b", start + day), ("on-time", "INSTALL", "b", start + day),
            ("late", "CLICK", "a", start), ("late", "INSTALL", "a", start + day + 1), ("before", "INSTALL", "a", start - 1),
            ("before", "CLICK", "a", start), ("at-once", "CLICK", "a", start), ("at-once", "CLICK", "a", start),
            ("at-once", "INSTALL", "a", start), ("at-once", "INSTALL", "a", start + 5)]
    found = monitors.promotion_conversions(spark, tables(marketing_events=rows), job_dir=str(tmp_path / "job"))
    assert {r.user_id: r.converted for r in found.collect()} == {
        "on-time": True, "late": False, "before": False, "at-once": True}
    assert found.count() == 4
    expired = spark.read.parquet(str(tmp_path / "job/output-aside"))
    assert {r.user_id for r in expired.collect()} == {"late", "before"}


def test_reconciliation_waits_for_partners_that_come_after_a_stop(spark, data_dir, tmp_path):
    source, root, folder = f"{data_dir}/sf0.001", str(tmp_path / "tables"), str(tmp_path / "job")
    for i, last in enumerate((False, True)):
        for table in ("order_events", "receipts"):
            rows = read_table(spark, source, table)
            rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == i).repartition(3).write.mode("append").parquet(f"{root}/{table}.parquet")
        found = rows_of(orders.reconcile_payments(spark, root, delay="40 days", last=last, job_dir=folder))
    assert found == rows_by_sql(root, orders.RECONCILE_PAYMENTS_SQL)
    assert {r[1] for r in found[1]} == {"matched", "unmatched_pay", "unmatched_receipt"}


def test_only_the_earliest_payment_of_an_id_counts(spark, tables, tmp_path):
    rows = [(1, "pay", "a", 100), (2, "pay", "a", 90), (2, "pay", "a", 90), (3, "pay", "b", 50), (4, "pay", "", 50), (5, "create", "c", 50)]
    root = tables(order_events=rows, receipts=[("a", "card", 103), ("b", "card", 55), ("c", "card", 50)])
    found = orders.reconcile_payments(spark, root, job_dir=str(tmp_path / "job"))
    assert sorted((r.tx_id, r.status, r.order_id) for r in found.collect()) == sorted(
        [("a", "unmatched_pay", 2), ("a", "unmatched_receipt", None), ("b", "matched", 3), ("c", "unmatched_receipt", None)], key=str)


def test_new_city_logins_count_late_rows_and_survive_a_restart(spark, tables, tmp_path):
    # made-up logins, not in the order of their time
    rows = [(1, "10.0.1.1", "success", 90_000), (1, "10.0.0.1", "success", 100), (1, "10.0.1.2", "success", 8_000),
            (1, "10.0.2.1", "success", 100), (1, "10.0.3.1", "fail", 9_000), (1, "10.9.9.9", "success", 50),
            (2, "10.0.1.1", "success", 7_000), (2, "10.0.0.1", "success", 7_001), (2, "10.0.0.300", "success", 1)]
    first = 10 * 2 ** 24
    ranges = [(first + 256 * i, first + 256 * i + 255, c) for i, c in enumerate(["Oslo", "Rome", "Lima", "Baku"])]
    root = tables(login_events=rows + rows[:2], address_ranges=ranges)
    for _ in range(2):
        found = monitors.new_city_logins(spark, root, job_dir=str(tmp_path / "job"))
        got = sorted(tuple(r) for r in found.select("user_id", "city", F.unix_seconds("login_time")).collect())
        assert got == [(1, "Rome", 8_000), (2, "Oslo", 7_001)]
