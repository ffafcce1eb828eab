"""Declared schemas of the input tables and their batch and stream readers.

Tables are Parquet files named ``<table>.parquet`` under one root folder.
Schemas are declared, never inferred, so a stream and a batch read of the same
table agree and a drifted file fails fast instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "visit_actions": (
        "date string, user_id bigint, session_id string, page_id bigint, action_time string, "
        "search_keywords string, click_category_id bigint, click_product_id bigint, "
        "order_category_ids string, order_product_ids string, pay_category_ids string, "
        "pay_product_ids string, city_id bigint"),
    "user_profiles": (
        "user_id bigint, username string, name string, age int, professional string, "
        "city string, sex string"),
    "products": "product_id bigint, product_name string, extend_info string",
    "city_areas": "city_id bigint, city_name string, area string",
    "behavior_log": (
        "user_id bigint, item_id bigint, category_id int, behavior string, timestamp bigint"),
    "request_log": "line string",
    "traffic_log": "line string",
    "marketing_events": "user_id string, behavior string, channel string, timestamp bigint",
    "ad_clicks": "user_id bigint, ad_id bigint, province string, city string, timestamp bigint",
    "login_events": "user_id bigint, ip string, event_type string, event_time bigint",
    "order_events": "order_id bigint, event_type string, tx_id string, event_time bigint",
    "receipts": "tx_id string, pay_channel string, event_time bigint",
    "address_ranges": "range_start bigint, range_end bigint, city string",
    "events": (
        "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, "
        "props string"),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp, o_orderpriority string"),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None, glob: str | None = None
                 ) -> DataFrame:
    """Stream read of one table: Parquet files landing in ``root`` whose names
    match ``glob`` (by default ``<name>.parquet``), under the declared schema.  With a
    ``glob``, folders inside ``root`` are read too."""
    folder, pattern = root, glob or f"{name}.parquet"
    if glob is None and _is_dir(spark, table_path(root, name)):
        # a table stored as a folder of part files: stream the folder itself
        folder, pattern = table_path(root, name), "*.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", pattern)
    if glob:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
