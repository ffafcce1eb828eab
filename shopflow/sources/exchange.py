"""Tables handed over as text files and taken in again without any change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from shopflow.session import work_dir
from shopflow.sources.tables import SCHEMAS, read_table

#: What stands for null and for an empty text; no escaped text looks like either.
NULL, EMPTY = r"\N", r"\E"
#: Characters that would end a line or a field, and the letter after the backslash that stands for them.
ESCAPES = {"\n": "n", "\r": "r", "\t": "t", "\0": "0"}
EXACT = {"quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def escaped(text: Column) -> Column:
    """``text`` on one line, with null and empty told apart."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for character, letter in ESCAPES.items():
        out = F.replace(out, F.lit(character), F.lit("\\" + letter))
    return F.when(text.isNull(), NULL).when(text == "", EMPTY).otherwise(out)


def unescaped(field: Column) -> Column:
    """The text that :func:`escaped` was given."""
    def part(piece: Column) -> Column:
        for character, letter in ESCAPES.items():
            piece = F.replace(piece, F.lit("\\" + letter), F.lit(character))
        return piece

    # two backslashes are one of the text; between them, each backslash starts an escape
    whole = F.array_join(F.transform(F.split(field, r"\\\\", -1), part), "\\")
    return F.when(field == NULL, None).when(field == EMPTY, "").otherwise(whole)


def write_exact(df: DataFrame, path: str, sep: str, header: bool) -> None:
    """Write delimited text that :func:`read_exact` reads back as it was."""
    fields = [escaped(F.col(name)).alias(name) if kind == "string" else F.col(name) for name, kind in df.dtypes]
    df.select(fields).write.mode("overwrite").options(sep=sep, header=header, **EXACT).csv(path)


def read_exact(spark: SparkSession, path: str, schema: str, sep: str, header: bool) -> DataFrame:
    """Delimited text of :func:`write_exact`, under its declared schema."""
    rows = spark.read.schema(schema).options(sep=sep, header=header, mode="FAILFAST", **EXACT).csv(path)
    return rows.select([unescaped(F.col(name)).alias(name) if kind == "string" else F.col(name) for name, kind in rows.dtypes])


def catalogue_file_exchange(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The product catalogue written as CSV, tab-delimited text and JSON, and read back from each."""
    out = out or work_dir(spark, "catalogue-exchange")
    products, schema = read_table(spark, root, "products"), SCHEMAS["products"]
    write_exact(products, f"{out}/csv", ",", header=True)
    write_exact(products, f"{out}/delimited", "\t", header=False)
    products.write.mode("overwrite").json(f"{out}/json")
    formats = {"csv": read_exact(spark, f"{out}/csv", schema, ",", header=True),
               "delimited": read_exact(spark, f"{out}/delimited", schema, "\t", header=False),
               "json": spark.read.schema(schema).option("mode", "FAILFAST").json(f"{out}/json")}
    csv, delimited, json = (rows.select(F.lit(name).alias("file_format"), "*") for name, rows in formats.items())
    return csv.unionByName(delimited).unionByName(json)


def write_sparse_vectors(df: DataFrame, label: str, vector: str, path: str) -> None:
    """Write 'label index:value ...' lines, indexes from 1, without zeros.

    Rows with a null label, vector or element have no such line and are left out.
    """
    values = F.col(vector).cast("array<double>")
    entries = F.filter(F.transform(values, lambda v, i: F.struct((i + 1).alias("i"), v.alias("v"))), lambda e: e.v != 0)
    line = F.concat_ws(" ", F.col(label).cast("double").cast("string"),
                       F.transform(entries, lambda e: F.concat_ws(":", e.i.cast("string"), e.v.cast("string"))))
    df.where(F.col(label).isNotNull() & ~F.exists(F.coalesce(values, F.array(F.lit(None).cast("double"))), lambda v: v.isNull())
             ).select(line.alias("value")).write.mode("overwrite").text(path)


def read_sparse_vectors(spark: SparkSession, path: str, length: int) -> DataFrame:
    """(label, features) of 'label index:value ...' lines, with the zeros back in place up to ``length``."""
    rows = spark.read.format("libsvm").option("numFeatures", max(length, 1)).load(path)
    return rows.select("label", F.slice(vector_to_array("features"), 1, length).alias("features"))


def vector_file_exchange(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labelled embeddings written as sparse text vectors and read back, all as long as the longest."""
    out = out or work_dir(spark, "vector-exchange")
    vectors = read_table(spark, root, "embeddings")
    write_sparse_vectors(vectors, "label", "embedding", out)
    whole = F.col("label").isNotNull() & ~F.exists("embedding", lambda v: v.isNull())
    length = vectors.where(whole).agg(F.max(F.size("embedding"))).first()[0] or 0
    return read_sparse_vectors(spark, out, length)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CATALOGUE_FILE_EXCHANGE_SQL = """
SELECT f AS file_format, products.* FROM products, (VALUES ('csv'), ('delimited'), ('json')) t(f)
"""

VECTOR_FILE_EXCHANGE_SQL = """
WITH e AS (SELECT label, embedding::DOUBLE[] AS v FROM embeddings
           WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0)
SELECT label::DOUBLE AS label, list_resize(v, (SELECT max(len(v)) FROM e), 0.0::DOUBLE) AS features FROM e
"""
