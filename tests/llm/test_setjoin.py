import random
import re

import numpy as np

from corpus_pipeline import drop_near_duplicates
from shopflow.llm.setjoin import WIDE, allocation, bands, parity_sketch, signatures, similar_documents
from shopflow.llm.shingles import shingle_hashes


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute(rows, width, percent):
    """Components by comparing all pairs."""
    sets = [shingles(text, width) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(rows))


def made_up_texts(seed, n):
    """Families of texts with a few changed words, some sharing a long passage."""
    chance = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = [chance.choice(words) for _ in range(60)]
    rows = []
    while len(rows) < n:
        base = [chance.choice(words) for _ in range(chance.choice([1, 3, 4, 5, 8, 20, 60, 150, 400]))]
        if chance.random() < 0.3:
            base += shared
        for _ in range(chance.choice([1, 1, 2, 6, 15])):
            copy = list(base)
            for _ in range(chance.randrange(1 + len(base) // 30)):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_components_equal_all_pairs(spark):
    rows = made_up_texts(1, 350)
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "Über  EINS\x0bzwei"), (1004, "Über eins zwei"),
             (1005, "über eins zwei"), (1006, "a b"), (1006, "a b"), (1007, "x " * 5000)]
    chance = random.Random(5)
    for i in range(2000, 2030, 10):  # large sets, from clearly linked to clearly not
        base = [f"v{chance.randrange(5000)}" for _ in range(1500)]
        for j in range(10):
            edits = set(chance.sample(range(1500), 7 * j))
            rows.append((i + j, " ".join(f"e{i + j}" if k in edits else w for k, w in enumerate(base))))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, node string")
    for width, percent in ((4, 85), (5, 80)):
        found = sorted(tuple(r) for r in similar_documents(docs, width, percent).collect())
        assert found == brute(rows, width, percent)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_linked_sets_always_share_an_entry():
    chance = np.random.default_rng(3)
    for percent in (80, 85):
        for size in [1, 2, 5, 7, 9, 12, 13, 20, 33, 60, 100, 250, 700, 3000] * 12:
            base = chance.integers(0, 2**64, size, np.uint64)
            changed = int(size * (100 - percent) / (100 + percent))
            grown = int(size * (100 - percent) / percent)
            for other in (np.concatenate((base[changed:], chance.integers(0, 2**64, changed, np.uint64))),
                          np.concatenate((base, chance.integers(0, 2**64, grown, np.uint64)))):
                a, b = np.unique(base), np.unique(other)
                assert 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
                assert len(np.intersect1d(signatures(a, percent), signatures(b, percent)))
                for words in (8, WIDE):
                    bits = (parity_sketch(a, words) ^ parity_sketch(b, words)).view(np.uint64)
                    assert sum(int(x).bit_count() for x in bits) <= len(np.setxor1d(a, b))


def test_every_allocation_absorbs_all_differences():
    for percent in (80, 85, 95):
        for size in range(1, 3000, 7):
            for lo, hi in bands(size, percent):
                segments, deleting, spare = allocation(lo, hi, percent)
                assert segments + deleting - spare > (100 - percent) * 2 * hi // (100 + percent)
                assert deleting <= segments


def test_shingles_equal_words():
    for text in ("A b\tc d E", "ß ẞ ÀÉ àé", "\x00 \x1f x", "eins", ""):
        assert len(shingle_hashes(text, 4)) == len(shingles(text, 4))
    assert np.array_equal(shingle_hashes("A  B c D", 4), shingle_hashes("a b\nC d ", 4))


def test_rows_without_id_or_with_a_repeated_one(spark):
    words = [f"w{i}" for i in range(100)]
    near = [" ".join([*words[:100 - n], *(f"x{i}" for i in range(n))]) for n in (0, 6, 12)]
    other = " ".join(f"y{i}" for i in range(40))
    schema = "doc_id long, text string"
    chain = spark.createDataFrame([(1, near[0]), (None, near[1]), (2, near[2])], schema)
    assert {r.component_id for r in similar_documents(chain).collect()} == {1}
    rows = [(1, near[0]), (1, near[0]), (2, near[1]), (2, other), (None, near[0]), (None, near[1]), (3, ""), (3, "")]
    found = drop_near_duplicates(spark, spark.createDataFrame(rows, schema), "").collect()
    assert sorted(tuple(r) for r in found) == [(1, near[0]), (2, other), (3, ""), (3, "")]
