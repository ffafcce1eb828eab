import numpy as np

from shopflow.llm import vectors


def brute(rows, threshold):
    """Links of all pairs, one by one."""
    def unit(v):
        if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)
    units = [unit(v) for _, v, _ in rows]
    links = {i: {j for j in range(len(rows)) if j != i and units[i] is not None and units[j] is not None
                 and rows[i][2] == rows[j][2] is not None and len(units[i]) == len(units[j]) and units[i] @ units[j] >= threshold} for i in range(len(rows))}
    found = []
    for i, (name, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        least = min(rows[j][0] for j in seen)
        found.append((name, len(links[i]), least, least == name))
    return sorted(found)


def test_links_equal_all_pairs(spark, monkeypatch):
    chance = np.random.default_rng(1)
    centres = chance.normal(size=(12, 8))
    points = np.concatenate([centres[i % 12] + chance.normal(size=8) * 0.22 for i in range(260)]).reshape(-1, 8)
    rows = [(i, [float(np.float32(x)) for x in p], int(chance.integers(3))) for i, p in enumerate(points)]
    rows += [(900 + i, rows[5][1], rows[5][2]) for i in range(9)]  # exact copies
    rows += [(950, None, 1), (951, [0.0] * 8, 1), (952, [float("nan")] * 8, 1), (953, [None] * 8, 1), (954, [], 1),
             (955, rows[5][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    want = brute(rows, 0.93)
    assert sum(r[1] for r in want) > 500
    for cell, block in ((20_000, 4000), (40, 15)):
        monkeypatch.setattr(vectors, "CELL", cell)
        monkeypatch.setattr(vectors, "BLOCK", block)
        assert sorted(tuple(r) for r in vectors.similar_vectors(table).collect()) == want


def test_empty_table(spark):
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_vectors_of_each_length_link_among_themselves(spark, monkeypatch):
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(4, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] + chance.normal(size=8) * 0.2][:8 if i % 3 else 5], 1) for i in range(60)]
    monkeypatch.setattr(vectors, "CELL", 15)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(tuple(r) for r in vectors.similar_vectors(table).collect()) == brute(rows, 0.93)
