"""Byte-pair encoding and decoding of a corpus, with the work on repeated passages shared.

A tokenizer splits a text before it merges bytes, and it always splits before a blank that
other characters follow.  The stretches between such places can therefore be encoded alone;
their tokens, joined, are those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A text can be cut before each match without changing its tokens.
CUT, LAST_CUT = re.compile(r" (?=\S)"), re.compile(r".* (?=\S)", re.DOTALL)
#: The faster library fails on white space of about a million characters; the other one takes it from here.
LONG_SPACE = 100_000
VERY_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")
#: Chunk bytes that a task remembers before it starts anew.
MOST_CHUNK_BYTES = 48 << 20
#: A chunk ends where the hash of the last 16 bytes has these bits clear: every 512 bytes on average.
CHUNK_MASK = np.uint32(511 << 16)
_GEAR = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: How a byte-level tokenizer splits a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranked(path: str):
    """The same vocabulary for the faster library, or None if its ids don't follow the merges' order."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, added = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    merged = (m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"])
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or any(
            vocabulary.get(m.replace(" ", "", 1)) != 256 + i for i, m in enumerate(merged)):
        return None
    # bytes that print stand for themselves, the others for the characters from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in set(plain))}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in added}
    return tiktoken.Encoding("ranked", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)


class Encoder:
    """Encodes texts as the tokenizer in a file does.

    Token ids come as little-endian unsigned 32-bit numbers, without special tokens added,
    truncation or padding.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ranked = _ranked(path)

    def encode(self, text: str) -> bytes:
        if self.ranked is None or any(s in text for s in self.special) or (
                len(text) >= LONG_SPACE and VERY_LONG_SPACE.search(text)):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.ranked.encode_ordinary(text)).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for, special tokens included."""
        if self.ranked is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return self.ranked.decode_bytes(ids.tolist()).decode("utf-8", "replace")


def chunk_ends(data: bytes) -> np.ndarray:
    """Ends of the content-defined chunks of UTF-8 ``data``; each lies between characters.

    The rolling hash covers 16 bytes, so equal passages are cut at equal places in all texts.
    """
    values = np.frombuffer(data, np.uint8)
    h = _GEAR[values]
    for width, factor in ((1, 0x85EBCA6B), (2, 0xC2B2AE35), (4, 0x27D4EB2F), (8, 0x165667B1)):
        if len(h) > width:
            h = np.concatenate((h[:width], h[width:] + h[:-width] * np.uint32(factor)))
    starts = np.concatenate(((values & 0xC0) != 0x80, [True]))
    ends = np.flatnonzero((h & CHUNK_MASK == 0) & starts[1:]) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


class ChunkEncoder(Encoder):
    """Encodes each distinct chunk once, however many texts share it.

    A join of two chunks may lie within a token, so the text between the last safe cut before
    it and the first one after it is encoded again: beyond these the tokens agree for certain.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.chunks: dict[bytes, tuple[str, bytes, str] | str] = {}
        self.held = 0

    def chunk(self, data: bytes) -> tuple[str, bytes, str] | str:
        """(text before the first cut, tokens between the cuts, text after the last), or a text without cuts."""
        found = self.chunks.get(data)
        if found is None:
            text = data.decode("utf-8")
            if first := CUT.search(text):
                start, end = first.start(), LAST_CUT.match(text).end() - 1
                found = text[:start], super().encode(text[start:end]), text[end:]
            else:
                found = text
            self.held += 3 * len(data) + 200
            if self.held > MOST_CHUNK_BYTES:
                self.chunks.clear()
                self.held = 3 * len(data)
            self.chunks[data] = found
        return found

    def encode(self, text: str) -> bytes:
        data, at, open_text, tokens = text.encode("utf-8"), 0, [], []
        for end in chunk_ends(data).tolist():
            found = self.chunk(data[at:end])
            at = end
            if isinstance(found, str):
                open_text.append(found)
            else:
                tokens += [super().encode("".join([*open_text, found[0]])), found[1]]
                open_text = [found[2]]
        return b"".join([*tokens, super().encode("".join(open_text))])


@lru_cache(maxsize=1)
def encoder(path: str | None, kind: type[Encoder] = Encoder) -> Encoder:
    """The encoder of this process, which keeps what it knows from task to task."""
    return kind(path or default_tokenizer())


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest chunk hash of each text, which texts that share most chunks have in common."""
    for batch in batches:
        found = []
        for text in batch.column(1):
            data = text.as_py().encode("utf-8")
            cuts = [0, *chunk_ends(data).tolist()]
            found.append(min(hash_of(data[a:b]) for a, b in zip(cuts, cuts[1:])))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], ["doc_id", "text", "anchor"])


def hash_of(data: bytes) -> int:
    """The same number for equal bytes in every process."""
    import xxhash

    return xxhash.xxh64_intdigest(data) >> 1


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every text: (doc_id, ids array<int>).

    ``ids`` equals what the tokenizer gives for the whole text; a null text counts as empty
    and has no tokens.  Texts that share passages are brought together first.  They are dealt
    out by ranges of (shared passage, doc_id), so however many texts share one, no task gets
    more than its part.  Repeated rows stay; extra columns are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer, ChunkEncoder)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(known.encode(t.as_py()), "<u4").astype(np.int32) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    near = texts.mapInArrow(_anchors, "doc_id long, text string, anchor long").repartitionByRange("anchor", "doc_id")
    return near.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add the ``text`` that the token ids of each row stand for, special tokens included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer, ChunkEncoder)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [known.decode(ids.values.to_numpy()) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{root}/documents.parquet")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
