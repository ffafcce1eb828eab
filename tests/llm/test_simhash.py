import hashlib
import random
import re

import regex
import xxhash

from shopflow.llm.simhash import BITS, HEAVIEST, edit_stability, fingerprints, near_fingerprints


def brute(text):
    text = regex.sub(r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])", r" \1 ", (text or "").lower())
    words = re.split(r"[ \t\n\x0B\f\r]+", text)
    votes, total = [0] * BITS, 0
    for first, second in set(zip(words, words[1:] + [None])):
        h = xxhash.xxh64_intdigest(first.encode(), 42)
        weight = min(len(first), HEAVIEST)
        if second is not None:
            h = xxhash.xxh64_intdigest(second.encode(), h)
            weight += min(len(second), HEAVIEST)
        h = xxhash.xxh64_intdigest((h & ~63 | weight).to_bytes(8, "little"), 42)
        h |= xxhash.xxh64_intdigest(h.to_bytes(8, "little"), 42) << 64
        total += weight
        for bit in range(BITS):
            votes[bit] += weight * (h >> bit & 1)
    return f"{sum(1 << bit for bit in range(BITS) if 2 * votes[bit] > total):032x}"


def test_fingerprints_and_edits_equal_plain_python(spark):
    chance = random.Random(2)
    texts = [" ".join(chance.choice("ab Öl 漢字 wort Zeile\n x1 x2 x3 x4 x5 x6".split(" ")) for _ in range(n))
             for n in (1, 2, 5, 40, 400, 5000)] + ["", " ", None, "same", "same", "🎉🎉🎉🎉 a"]
    rows = [(7 * i - 20, t) for i, t in enumerate(texts)]
    chance.shuffle(rows)
    found = {r.doc_id: r for r in edit_stability(spark.createDataFrame(
        [(i, t, "clash") for i, t in rows], "doc_id long, text string, fingerprint string")).collect()}
    assert len(found) == len(rows)
    rows.sort()
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following, r = text or "", following or "", found[i]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (brute(text), brute(edited))
        for other, near in ((edited, r.near_edited), (following, r.near_next)):
            assert near == 1 - (int(brute(text), 16) ^ int(brute(other), 16)).bit_count() / BITS


def test_rows_without_id_repeats_and_empty_table(spark):
    schema = "doc_id long, text string"
    found = edit_stability(spark.createDataFrame([(None, "a b c d e"), (1, "x y"), (1, "x y")], schema)).collect()
    assert sorted((r.doc_id or 0, r.near_next) for r in found) == [(0, None), (1, 1.0)]
    assert edit_stability(spark.createDataFrame([], schema)).collect() == []


def test_block_tables_find_every_near_fingerprint(spark):
    chance = random.Random(4)
    values = [chance.getrandbits(BITS) for _ in range(60)]
    for v in values[:40]:
        for _ in range(3):
            for bit in chance.sample(range(BITS), chance.randrange(7)):
                v ^= 1 << bit
            values.append(v)
    table = spark.createDataFrame([(f"{v:032x}",) for v in [*values, values[0]]] + [(None,)], "fingerprint string")
    for radius in (1, 3):
        found = near_fingerprints(table, table, radius).collect()
        want = {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in values for b in values
                if 0 < (a ^ b).bit_count() <= radius}
        assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_extra_keys_are_kept(spark):
    found = fingerprints(spark.createDataFrame([(1, "de", "eins zwei")], "id int, lang string, text string")).first()
    assert tuple(found) == (1, "de", brute("eins zwei"))


def test_order_counts_when_no_new_word_comes(spark):
    chance = random.Random(8)
    words = [f"w{i}" for i in range(50)]
    start = " ".join(words)
    texts = [" ".join([start, *(chance.choice(words) for _ in range(400))]) for _ in range(2)] + [start]
    found = [r.fingerprint for r in fingerprints(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()]
    assert len(set(found)) == 3


def test_texts_without_spaces_stay_alike_after_a_small_edit(spark):
    chance = random.Random(3)
    for first, last in ((0x4E00, 0x5800), (0x0E01, 0x0E2E)):  # Han and Thai
        text, other = ("".join(chr(chance.randint(first, last)) for _ in range(400)) for _ in range(2))
        rows = spark.createDataFrame([(0, text), (1, text[:-10] + other[:10]), (2, other)], "id int, text string")
        prints = [int(r.fingerprint, 16) for r in fingerprints(rows).orderBy("id").collect()]
        assert (prints[0] ^ prints[1]).bit_count() < 0.15 * BITS < 0.3 * BITS < (prints[0] ^ prints[2]).bit_count()
