"""Files handed over and taken in again; the odd texts are made up for the tests."""

import itertools

from shopflow.sources.exchange import catalogue_file_exchange, vector_file_exchange


def test_catalogue_survives_every_format(spark, tables):
    bits = ["", "\\", "n", "\n", "\r", "\t", '"', ",", " ", "N", "E", "é\U0001F600", "\0"]
    texts = ["".join(p) for p in itertools.product(bits, repeat=3)] + [None, '{"a": "b"}', "# x", "null", "x" * 100_000]
    rows = [(i, t or "", u) for i, (t, u) in enumerate(zip(texts, reversed(texts)))]
    found = catalogue_file_exchange(spark, tables(products=rows)).collect()
    for name in ("csv", "delimited", "json"):
        assert sorted(tuple(r)[1:] for r in found if r.file_format == name) == rows


def test_vectors_come_back_at_one_length(spark, tables):
    rows = [(1, [0.0, 0.1, -2.5e-8], 3), (1, [0.0, 0.1, -2.5e-8], 3), (2, [7.0], 0), (3, [0.0, 0.0], 1), (4, [], 2),
            (5, None, 1), (6, [1.0, None], 1), (7, [1.0] * 9, None)]
    found = sorted((r.label, r.features) for r in vector_file_exchange(spark, tables(embeddings=rows)).collect())
    tenth, small = 0.10000000149011612, -2.500000033378001e-08
    assert [f[0] for f in found] == [0, 1, 2, 3, 3]
    assert found[0][1] == [7, 0, 0] and found[1][1] == found[2][1] == [0, 0, 0]
    assert found[3] == found[4] and abs(found[3][1][1] - tenth) == 0 and abs(found[3][1][2] - small) < 1e-15
    assert vector_file_exchange(spark, tables(embeddings=[])).count() == 0
