import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.bpe import ChunkEncoder, Encoder, decode_documents, default_tokenizer, encode_documents
from shopflow.llm.packing import pack_documents, packing_plan
from shopflow.llm.tokencounts import TokenRollup

ODD = ["", " ", "a  ", "a \n b", "x<|endoftext|> y <|endoftext|>", "a  b   c", "it's 'll  'd", "\x1c a \x85 b", "漢字 🎉 é",
       "a" * 3000, " " * 2000]


def made_up_texts():
    chance = random.Random(1)
    parts = ["a", " ", "  ", "\n", "é", "1", "'s", "!", "\t", "漢", " word", "<|endoftext|>"]
    passage = "".join(chance.choice(parts) for _ in range(3000))
    return ODD + ["".join(chance.choice(parts) for _ in range(chance.randrange(900))) + passage for _ in range(25)]


def test_encoding_equals_the_tokenizer_and_decodes(spark):
    whole, texts = Tokenizer.from_file(default_tokenizer()), made_up_texts()
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    for kind in (Encoder, ChunkEncoder):
        known = kind(default_tokenizer())
        assert [np.frombuffer(known.encode(t), "<u4").tolist() for t in texts] == want
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in decode_documents(encode_documents(docs)).collect()}
    assert [found[i].ids for i in range(len(texts))] == want
    assert [found[i].text for i in range(len(texts))] == [whole.decode(x, skip_special_tokens=False) for x in want]
    assert found[-1].ids == []


def test_very_long_white_space_is_encoded():
    whole = Tokenizer.from_file(default_tokenizer())
    for text in (" " * 1_500_000 + "x y", "a b" + "\n " * 600_000):
        want = whole.encode(text, add_special_tokens=False).ids
        for kind in (Encoder, ChunkEncoder):
            assert np.frombuffer(kind(default_tokenizer()).encode(text), "<u4").tolist() == want


def test_packed_pieces_hold_every_token_once(spark):
    whole = Tokenizer.from_file(default_tokenizer())
    texts = made_up_texts() + [None, "same", "same"]
    found = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 256, 2).collect()
    assert sorted({r.doc_id for r in found}) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids, at = whole.encode(text or "", add_special_tokens=False).ids + [2], 0
        for n, r in enumerate(sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (r.length == 256 or n == 0)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_plans_come_close_to_the_bound():
    chance = random.Random(2)
    for n in (1, 40, 20_000):
        lengths = [chance.choice([1024, chance.randint(1, 1024), chance.randint(1, 300)]) for _ in range(n)]
        plan = packing_plan({x: lengths.count(x) for x in set(lengths)} if n < 100 else dict(zip(*map(
            np.ndarray.tolist, np.unique(lengths, return_counts=True)))), 1024)
        used = sorted(x for pattern, times in plan for x in pattern * times)
        assert used == sorted(lengths) and all(sum(pattern) <= 1024 for pattern, _ in plan)
        assert sum(times for _, times in plan) <= 1.01 * -(-sum(lengths) // 1024) + 1


CHANGES = "doc_id long, source string, lang string, text string, removed boolean"


def test_rollup_equals_a_fresh_count_after_every_change(spark, tmp_path):
    chance, tokenizer = random.Random(5), Tokenizer.from_file(default_tokenizer())
    rollup, current, loose = TokenRollup(spark, str(tmp_path / "totals")), {}, []
    assert rollup.totals().collect() == []
    for batch in range(4):
        rows = []
        for doc in chance.sample(range(12), 7):
            copies = [(doc, chance.choice(["a", "b", None]), "en", chance.choice(["one two", "three", "", None, "漢字 🎉"]), False)
                      for _ in range(chance.choice([1, 1, 3]))]
            if chance.random() < 0.3:
                copies = [(doc, None, None, None, True)]
            rows += copies
            current[doc] = [(r[1], r[2], f"v{batch // 2}", r[3]) for r in copies if not r[4]]
        rows.append((None, "a", None, "no id", None))
        loose.append(("a", None, f"v{batch // 2}", "no id"))
        for _ in range(2):  # a retried batch counts once
            rollup.commit(str(batch), spark.createDataFrame(rows, CHANGES), f"v{batch // 2}")
        want = {}
        for source, lang, version, text in sum(current.values(), loose):
            n, tokens = want.get((source, lang, version), (0, 0))
            want[source, lang, version] = n + 1, tokens + len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert {tuple(r[:3]): tuple(r[3:]) for r in rollup.totals().collect()} == want


def test_an_attempt_that_breaks_off_changes_nothing(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    rows = spark.createDataFrame([(1, "a", "en", "one two", False)], CHANGES)
    rollup.commit("1", rows, "v1")
    broken = rows.withColumn("text", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        rollup.commit("2", broken, "v1")
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v1", 1, 2)]
    rollup.commit("2", rows.withColumn("text", F.lit("three")), "v1")
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v1", 1, 1)]
