"""SimHash fingerprints of texts and the search for fingerprints a few bits apart.

Every term (two words that follow each other in this order) votes on each bit of the
fingerprint, for or against as that bit of the term's hash is set; the majority is the bit.
A term weighs as much as its words are long and votes once however often it occurs, so
repeated lines don't drown the rest.  Texts that share most of their weight get fingerprints that
differ in few bits.  Everything here is a column expression or a join, so it runs
inside the engine.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.stored import stored
from shopflow.operators.sequences import with_neighbour

#: Bits of a fingerprint, kept in two longs.
BITS = 128
SPACES = r"[ \t\n\x0B\f\r]+"
#: Characters of scripts that put no spaces between words; each is a word of its own.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
#: Longest word length that still adds weight.
HEAVIEST = 16


def _votes() -> list[Column]:
    """Weights of the terms with each bit set, summed for two bits at a time in the halves of a long."""
    found = []
    for bit in range(0, BITS, 2):
        word, at = f"h{bit // 64}", bit % 64
        low = F.shiftrightunsigned(word, at).bitwiseAND(F.lit(1))
        high = F.shiftleft(F.shiftrightunsigned(word, at + 1).bitwiseAND(F.lit(1)), 32)
        found.append(F.sum(low.bitwiseOR(high) * F.col("weight")).alias(f"v{bit}"))
    return found


def _majority(word: int) -> Column:
    """One half of the fingerprint: a bit is set if more than half of the weight voted for it."""
    digits = []
    for nibble in range(15, -1, -1):
        value = F.lit(0)
        for i in range(4):
            bit = 64 * word + 4 * nibble + i
            votes = F.shiftrightunsigned(f"v{bit - bit % 2}", 32 * (bit % 2)).bitwiseAND(F.lit(0xFFFFFFFF))
            value = value + F.when(2 * votes > F.col("total"), F.lit(1 << i)).otherwise(F.lit(0))
        digits.append(F.substring(F.lit("0123456789abcdef"), value + 1, 1))
    return F.concat(*digits)


def _term(first: Column, second: Column) -> Column:
    """A hash of two words with their weight in its lowest six bits."""
    weight = sum((F.least(F.coalesce(F.length(w), F.lit(0)), F.lit(HEAVIEST)) for w in (first, second)), F.lit(0))
    return F.xxhash64(first, second).bitwiseAND(F.lit(-64)).bitwiseOR(weight.cast("long"))


def fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """A fingerprint of 32 hexadecimal digits for every distinct row of ``texts``.

    Returns the columns of ``texts`` but for ``text``, which they must tell apart (say, by an
    id or a hash of the text), and ``fingerprint``.  Equal texts have equal fingerprints;
    null counts as empty, and a text without words has only zeros.  Votes are exact up to
    50 million words a text.
    """
    keys = [c for c in texts.columns if c != text]
    words = F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 "), SPACES).alias("_words")
    terms = F.array_distinct(F.zip_with("_words", F.slice("_words", 2, F.size("_words")), _term))
    voted = texts.select(*keys, words).select(*keys, F.explode(terms).alias("_term")).select(
        *keys, F.xxhash64("_term").alias("h0"), F.col("_term").bitwiseAND(F.lit(63)).alias("weight")).withColumn(
        "h1", F.xxhash64("h0"))
    sums = voted.groupBy(*keys).agg(F.sum("weight").alias("total"), *_votes())
    return sums.select(*keys, F.concat(_majority(1), _majority(0)).alias("fingerprint"))


def likeness(left: str, right: str) -> Column:
    """Share of equal bits of two fingerprints."""
    half = [F.conv(F.substring(c, at, 8), 16, 10).cast("long") for at in range(1, 33, 8) for c in (left, right)]
    differ = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(half[::2], half[1::2])), F.lit(0))
    return 1 - differ / F.lit(float(BITS))


def near_fingerprints(prints: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``radius`` bits.

    Both tables have a ``fingerprint`` column; the result has (fingerprint, other, distance)
    with ``fingerprint`` from ``queries``, equal ones left out.  The bits are cut into ``blocks``
    runs; fingerprints within the radius agree on some ``blocks - radius`` of them, so there is
    one table for each such choice, keyed by the bits chosen, and no pair can be missed.
    """
    digits = BITS // 4
    cuts = [i * digits // blocks for i in range(blocks + 1)]
    part = [F.substring("fingerprint", at + 1, end - at) for at, end in zip(cuts, cuts[1:])]
    choices = combinations(range(blocks), blocks - radius)
    keys = [F.concat_ws("-", F.lit(str(n)), *(part[b] for b in kept)) for n, kept in enumerate(choices)]

    def table(df: DataFrame) -> DataFrame:
        return df.select("fingerprint").where("fingerprint is not null").distinct().withColumn(
            "key", F.explode(F.array(*keys)))
    found = table(queries).join(table(prints).withColumnRenamed("fingerprint", "other"), "key").where(
        "fingerprint <> other").withColumn("distance", F.round((1 - likeness("fingerprint", "other")) * BITS).cast("int"))
    return found.where(F.col("distance") <= radius).select("fingerprint", "other", "distance").distinct()


def _followers(docs: DataFrame) -> DataFrame:
    """Each doc_id with the next larger one (the last with the first) and the characters it replaces."""
    ids = stored(docs.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.floor(F.length("text") / 4)).cast("int").alias("need")), "ids")
    # 256 ranges of about equal size, so that no window holds all ids
    starts = sorted({int(x) for x in ids.approxQuantile("doc_id", [i / 256 for i in range(256)], 0.001)})
    bucket = F.size(F.filter(F.array(*map(F.lit, starts or [0])), lambda start: start <= F.col("doc_id")))
    smallest = ids.select(F.min("doc_id").alias("smallest"))
    return with_neighbour(ids, [], ["doc_id"], ["doc_id"], bucket).crossJoin(F.broadcast(smallest)).select(
        "doc_id", F.coalesce("next_doc_id", "smallest").alias("next_id"), "need")


def edit_stability(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents before and after an edit, and their likeness.

    The edit replaces the last quarter of a text's characters by the beginning of the text
    of the next document (by ascending doc_id; the first follows the last).  Per document of
    ``docs`` (doc_id, text) it returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  Null texts count as empty.  Repeated rows give one row; where texts
    differ under one doc_id, the smallest beginning stands for the id.  A row without doc_id has no next document: its edit only cuts, and near_next is null.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = stored(_followers(docs), "order")
    known = docs.where("doc_id is not null")
    heads = known.join(order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), "need"), "doc_id").select(
        F.col("before").alias("doc_id"), F.substring("text", F.lit(1), F.col("need")).alias("head")).groupBy("doc_id").agg(
        F.min("head").alias("head"))
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.coalesce(F.substring("head", F.lit(1), cut), F.lit("")))
    both = known.join(heads, "doc_id", "left").unionByName(
        docs.where("doc_id is null").withColumn("head", F.lit(None).cast("string"))).select(
        "doc_id", size.alias("n_chars"), F.xxhash64("text").alias("name"), "text", edited.alias("edited")).withColumn(
        "edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    versions = both.select("doc_id", "name", "n_chars", "edited_sha256", F.explode(F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("version")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("version")))).alias("v")).select(
        "doc_id", "name", "n_chars", "edited_sha256", "v.is_edited", "v.version")
    prints = stored(fingerprints(versions, "version"), "fingerprints")
    pairs = prints.groupBy("doc_id", "name", "n_chars", "edited_sha256").agg(
        F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
    following = prints.where("not is_edited").groupBy("doc_id").agg(F.min("fingerprint").alias("next_fingerprint")).join(
        order.select(F.col("doc_id").alias("before"), F.col("next_id").alias("doc_id")), "doc_id").select(
        F.col("before").alias("doc_id"), "next_fingerprint")
    return pairs.join(following, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how far an edit or another text moves it."""
    return edit_stability(spark.read.parquet(f"{root}/documents.parquet"))
