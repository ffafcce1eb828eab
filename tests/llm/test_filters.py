import datetime
import random

import pyarrow as pa
from pyspark.sql import functions as F

from shopflow.llm.pseudonyms import _luhn_sum, pseudonym, with_pseudonyms
from shopflow.llm.quality import _scores, fit_quality, of_good_quality, score_quality, shape_shares
from shopflow.llm.toxicity import fit_toxicity, score_toxicity, toxicity_scorer, without_toxic

#: Made-up personal data and credentials.
SECRETS = ["jane.doe7@mail.example.com", "4111111111111111", "4111-1111-1111-1111", "+1 (212) 555-0147", "192.0.2.44",
           "123-45-6789", "AKIA" + "Q7" * 8, "2024-02-29", "31/12/1999"]


def test_pseudonyms_keep_format_and_links(spark):
    rows = [f"Write to {s}, or {s}." for s in SECRETS] + ['token = "abcdef0123456789abcd"', "plain 4111111111111112, 2023-02-30 v1.2.3.4.5",
                                                            "", None]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(rows)], "id int, text string, found string")
    found = [r.text for r in with_pseudonyms(docs, "key").orderBy("id").collect()]
    for secret, text in zip(SECRETS, found):
        first, second = text.removeprefix("Write to ").removesuffix(".").split(", or ")
        assert first == second != secret and secret not in text
        if "." not in secret or "@" in secret:
            assert [c.isdigit() for c in first] == [c.isdigit() for c in secret]
    datetime.date.fromisoformat(found[7][9:19])
    assert found[9].startswith('token = "') and "abcdef01" not in found[9]
    assert found[10:] == rows[10:]


def test_pseudonyms_are_one_to_one_and_valid(spark):
    cards = spark.range(2000).select(F.concat(F.lit("4"), F.lpad((F.col("id") * 7919).cast("string"), 14, "0")).alias("c")).select(
        F.concat("c", F.pmod(10 - _luhn_sum(F.concat("c", F.lit("0"))) % 10, F.lit(10)).cast("string")).alias("v"))
    days = spark.range(2000).select(F.date_add(F.lit("1960-01-01").cast("date"), (F.col("id") * 9).cast("int")).cast("string").alias("v"))
    for values in (cards, days):
        out = values.select(pseudonym(F.col("v"), "k").alias("p"))
        assert out.distinct().count() == 2000
    assert cards.select(pseudonym(F.col("v"), "k").alias("p")).where(_luhn_sum(F.col("p")) % 10 != 0).count() == 0


def test_every_notation_has_one_pseudonym(spark):
    same = [["4111111111111111", "4111-1111-1111-1111", "4111 1111 1111 1111"],
            ["(212) 555-0147", "212-555-0147", "212.555.0147", "+1 212 555-0147"],
            ["Jane.Doe7@mail.example.com", "jane.doe7@mail.example.com", "JANE.doe7@mail.example.com"]]
    docs = spark.createDataFrame([(i, f"call {v} now") for i, group in enumerate(same) for v in group], "id int, text string")
    found = {}
    for row in with_pseudonyms(docs, "key").collect():
        value = row.text.removeprefix("call ").removesuffix(" now").removeprefix("+1 ")
        found.setdefault(row.id, set()).add("".join(c for c in value if c.isalnum()).lower())
    assert all(len(forms) == 1 for forms in found.values())
    assert not {"4111111111111111", "2125550147", "janedoe7mailexamplecom"} & set.union(*found.values())


def test_very_long_address_and_empty_table(spark):
    docs = spark.createDataFrame([("see x@" + "ab." * 100_000 + "com, ok",)] * 2 + [("1-" * 50_000,)], "text string")
    found = [r.text for r in with_pseudonyms(docs, "key").collect()]
    assert found[0] == found[1] and len(found[0]) == len("see x@, ok") + 300_003
    assert with_pseudonyms(docs.limit(0), "key").collect() == []


def made_up_prose(chance, n):
    return " ".join(chance.choice("river stone light garden seldom moves toward the and of a quiet window".split()) for _ in range(n)) + "."


def test_toxicity_on_held_out_rows(spark):
    chance, rows = random.Random(3), []
    for i in range(600):  # "grobnik" is an invented insult that only the labels tell
        words = made_up_prose(chance, 40).split()
        if i % 6 == 0:
            words[::9] = [chance.choice(["idiot", "grobnik", "grobnika", "scum"]) for _ in words[::9]]
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2 == 0 or i % 3 == 0][:300] + [(None, 1), (3, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert sum((score[i] >= 0.7) == bool(y) for i, _, y in rows) >= 590
    assert score[900] == score[901] < 0.7
    assert without_toxic(docs, labels).columns == ["doc_id", "text"]
    assert score_toxicity(docs, labels.limit(0)).where("score >= 0.7").count() == 0


def test_toxic_words_that_are_no_voters_count(spark):
    chance, rows = random.Random(9), []
    for i in range(400):  # both insults are invented
        insult = {0: " grobnik", 1: " grobnik", 2: " zwalk"}.get(i % 12, "")
        rows.append((i, made_up_prose(chance, 30) + insult, int(i % 12 < 3)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity_scorer(fit_toxicity(table.drop("toxic"), table.drop("text"), most_terms=2))
    prose = made_up_prose(chance, 30)
    assert score(prose) < 0.7 <= min(score(prose + " grobnik"), score(prose + " zwalk"))


def test_toxicity_learns_one_row_of_a_repeated_document(spark):
    chance = random.Random(8)
    rows = [(i, made_up_prose(chance, 30) + (" grobnik" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.drop("toxic"), table.drop("text")
    repeated = docs.unionByName(docs.where("doc_id = 4").crossJoin(spark.range(500)).drop("id"))
    once, again = fit_toxicity(docs, labels), fit_toxicity(repeated, labels)
    assert once == again
    assert score_toxicity(docs.limit(0), labels).collect() == []


def test_quality_without_labels(spark):
    chance, rows = random.Random(4), []
    for i in range(500):
        text = made_up_prose(chance, 60)
        poor = {0: text.upper().replace(" ", "!! "), 1: text.replace(" ", " | "), 2: "word " * 80, 3: text.replace(" ", "%%% ")}
        rows.append((i, poor.get(i % 20, text), i % 20 > 3))
    blank = [(900, None), (901, ""), (902, " \n ")]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + blank, "doc_id long, text string").withColumn("score", F.lit("own"))
    score = {r.doc_id: r.score for r in score_quality(docs).collect()}
    assert sum((score[i] >= 0.5) == good for i, _, good in rows) >= 490
    kept = of_good_quality(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in score if score[i] >= 0.5}
    assert max(score[i] for i, _ in blank) < 0.01
    assert of_good_quality(docs.limit(0)).collect() == []


def test_quality_learns_kinds_too_rare_for_a_plain_sample(spark):
    chance = random.Random(6)
    copied = made_up_prose(chance, 60)
    texts = [made_up_prose(chance, 60) for _ in range(2000)] + [copied] * 1000
    texts += [made_up_prose(chance, 60).replace(" ", " | ") for _ in range(4)]
    model = fit_quality(spark.createDataFrame([(t,) for t in texts], "text string"), most_rows=150)
    fresh = [made_up_prose(chance, 60) for _ in range(20)]
    assert (_scores(pa.array([*fresh, copied]), model, {}) >= 0.5).all()
    assert (_scores(pa.array([t.replace(" ", " | ") for t in fresh]), model, {}) < 0.5).all()


def test_word_shapes_count_to_their_end():
    first, second = (shape_shares("ab-ab-ab-ab-ab-ab" + end, {}) for end in (".", "!"))
    assert set(first) != set(second)
    assert shape_shares(" ", {}) == {}
