"""File, database and message I/O around the jobs.

Readers take a declared schema wherever the layout is known; inference is
offered only for ad-hoc CSV and JSON.  Writers never coalesce to one file:
output stays as parallel as the job that produced it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Delimited text cast by position to a declared schema; surrounding spaces trimmed."""
    return (spark.read.schema(schema).option("sep", sep)
            .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
            .option("mode", "PERMISSIVE").csv(path))


def read_csv(spark: SparkSession, path: str, header: bool = True, infer: bool = False,
             schema: str | None = None) -> DataFrame:
    """Headered CSV from a path or glob, with a declared schema or optional inference."""
    reader = spark.read.option("header", str(header).lower())
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines, schema declared or inferred."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def parse_json_column(df: DataFrame, col: str, schema: str, alias: str = "parsed") -> DataFrame:
    """JSON held in a string column parsed to a struct (null where it does not parse)."""
    return df.withColumn(alias, F.from_json(F.col(col), schema, {"mode": "PERMISSIVE"}))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = ()) -> None:
    """Parquet with any save mode (append, overwrite, ignore, error), optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Partitioned Parquet with the partition columns typed by the declared schema.

    Declaring ``day string`` keeps a ``yyyyMMdd`` partition value as text
    instead of letting inference turn it into a number.
    """
    return spark.read.schema(schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions are left alone."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    df.write.mode("overwrite").option("sep", sep).option("header", str(header).lower()).csv(path)


def write_lines(df: DataFrame, path: str, line: Column) -> None:
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def land_in_chunks(df: DataFrame, folder: str, name: str, rows_per_file: int | None = None,
                   batches: int = 6) -> int:
    """Write ``df`` as Parquet files of at most ``rows_per_file`` rows each.

    Read back with ``maxFilesPerTrigger = 1``, each micro-batch then holds at
    most ``rows_per_file`` rows: a per-trigger row cap for file sources.
    Without an explicit cap, the cap spreads the rows over about ``batches``
    files.  Returns the cap used.
    """
    cap = rows_per_file or rows_for_batches(df, batches)
    df.write.mode("overwrite").option("maxRecordsPerFile", cap).parquet(folder)
    return cap


def land_once(df: DataFrame, folder: str, rows_per_file: int | None = None) -> None:
    """Write ``df`` to ``folder`` unless an earlier run of the job has done so to the end."""
    spark = df.sparkSession
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if not mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark):
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file or 0).parquet(folder)


def time_waves(df: DataFrame, ts: str, waves: int) -> list[DataFrame]:
    """Split ``df`` into at most ``waves`` parts of about equal size by ``ts``, earliest first; nulls come first."""
    bounds = df.agg(F.percentile_approx(ts, [i / waves for i in range(1, waves)])).first()[0] or []
    wave = sum((F.when(F.col(ts) > b, 1).otherwise(0) for b in bounds), F.lit(0))
    return [df.where(wave == i) for i in range(len(bounds) + 1)]


def rows_for_batches(df: DataFrame, batches: int) -> int:
    """A per-file row cap that spreads ``df`` over about ``batches`` files."""
    n = df.count()
    return max(1, -(-n // max(1, batches)))


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Literal rows as a table under a declared schema (columns renamed and retyped)."""
    return spark.createDataFrame(list(rows), schema)


def sql_over_views(spark: SparkSession, query: str, args: dict | None = None,
                   global_views: dict[str, DataFrame] | None = None, **views: DataFrame
                   ) -> DataFrame:
    """Run SQL over frames registered as session views (and cross-session global views).

    Parameters are bound with ``args`` (``:name`` markers), never interpolated
    into the text; global views are addressed as ``global_temp.<name>``.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, df in (global_views or {}).items():
        df.createOrReplaceGlobalTempView(name)
    return spark.sql(query, args=args or None)


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              bounds: tuple[int, int] | None = None, partitions: int | None = None) -> DataFrame:
    """Scan a database table, or push a whole query down to the database.

    With ``partition_column``, ``bounds`` and ``partitions`` the scan is split
    into parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column and bounds and partitions:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, task_id: str | None = None,
               properties: dict[str, str] | None = None, mode: str = "append") -> None:
    """Append a result to a database table, tagged with its run id when given."""
    out = df.select(F.lit(task_id).alias("task_id"), "*") if task_id is not None else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``label index:value ...`` lines as labelled sparse vectors."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def save_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet",
               path: str | None = None) -> None:
    """Save a result as a catalog table (external when ``path`` is given)."""
    writer = df.write.mode(mode).format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def export_documents(df: DataFrame, path: str, fields: Sequence[str]) -> None:
    """One compact JSON document per row, every field as a string, for a search-index bulk load."""
    doc = F.to_json(F.struct(*[F.col(f).cast("string").alias(f) for f in fields]))
    df.select(doc.alias("value")).write.mode("overwrite").text(path)


def decode_messages(records: DataFrame, value_schema: str, fmt: str = "json",
                    sep: str = ",") -> DataFrame:
    """Broker records (key, value, topic, partition, offset, timestamp) to typed rows.

    The value is parsed with ``from_json`` or ``from_csv`` under a declared
    schema; topic, partition and offset are kept so every row can be traced
    back to its message.  The same function serves a batch read of a topic and
    a ``readStream.format("kafka")`` source.
    """
    value = F.col("value").cast("string")
    parsed = (F.from_json(value, value_schema) if fmt == "json"
              else F.from_csv(value, value_schema, {"sep": sep}))
    return records.select(F.col("key").cast("string").alias("key"), "topic", "partition",
                          "offset", parsed.alias("v")).select("key", "topic", "partition",
                                                             "offset", "v.*")


def encode_messages(df: DataFrame, key: str | None, fields: Sequence[str], fmt: str = "json"
                    ) -> DataFrame:
    """Rows to (key, value) string messages for a topic sink."""
    s = F.struct(*[F.col(f) for f in fields])
    value = F.to_json(s) if fmt == "json" else F.to_csv(s)
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), value.alias("value"))
