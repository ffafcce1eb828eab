"""The whole corpus pipeline on a small table, and on an empty one."""

import shutil

import corpus_pipeline


def test_run_keeps_documents_and_packs_them_without_gaps(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    pieces = corpus_pipeline.run(spark, root).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect()}
    packed = {p.doc_id for p in pieces}
    assert packed <= ids and len(packed) > len(ids) / 2
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024


def test_run_on_an_empty_table(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(f"{data_dir}/sf0.001/labels.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
