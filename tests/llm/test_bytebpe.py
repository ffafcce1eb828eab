"""Splitting, encoding and decoding by ranks against the tokenizer library."""

import base64
import os
import random

import pytest
import tiktoken

from shopflow.llm import bytebpe
from shopflow.llm.bytebpe import decode_by_ranks, encode_by_ranks, matches_of, split_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts(n, length=30):
    rng = random.Random(9)
    letters = list("'''stmdrevl  \t\n\r 　\x1c\0aZé漢٣7½.,!?-🙂́") + ["'ll", "'re", " '", "  ", "\U00013faa", "\r\n"]
    return ["".join(rng.choices(letters, k=rng.randrange(length))) for _ in range(n)]


def test_split_equals_the_pattern():
    import regex
    texts = [t.replace("\U00013faa", "").replace("\x1c", "") for t in odd_texts(20000)]
    assert split_texts(texts) == [regex.findall(PATTERN, t) for t in texts]
    assert split_texts([]) == []


def test_long_text_is_split_in_windows(monkeypatch):
    text = "".join(odd_texts(300)) + "x" * 500 + "".join(odd_texts(50)) + " " * 300 + "y"
    whole = split_texts([text])[0]
    for window in (5, 16, 61):
        monkeypatch.setattr(bytebpe, "WINDOW", window)
        assert [m for part in matches_of(text) for m in part] == whole


def test_tokens_equal_the_library_and_decode_to_the_text(spark, library):
    texts = [None, "", *odd_texts(3000), "a" * 50_000, " " * 50_000 + "b", "It's we'll 'twas x'revel " * 3000]
    rows = [(i, t, "no tokens") for i, t in enumerate(texts)] + [(1, "", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = decode_by_ranks(encode_by_ranks(docs)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.offsets == [len(library.decode_bytes(row.ids[:i])) for i in range(len(row.ids))] if len(text) < 50 else True
    assert encode_by_ranks(docs.limit(0)).count() == 0
