"""Byte-level encoding and decoding with a table of merge ranks, the texts split without a regex.

The split pattern of these tokenizers is::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Whether a match starts at a character depends on the character, the two after it, and one of
eight states.  So each character is a function from the state before it to the state after
it.  Functions are composed for all stretches of a text at once; composition is associative, so
the states at the stretches' starts follow, and from them all matches.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What a character is: letter, digit, other; an apostrophe with one or two letters of a contraction after it;
# white space before more of it or the end; the last white space before something else, a blank or not; end of a text.
LETTER, DIGIT, OTHER, SHORT, LONG, SPACE, BLANK, LAST_SPACE, STOP = range(9)
# What it may follow: a finished match; a run of letters, digits, others or white space; a blank that the next run
# takes in; a contraction with two letters or one to come.
DONE, IN_LETTERS, IN_DIGITS, IN_OTHERS, IN_SPACE, AFTER_BLANK, TWO_LEFT, ONE_LEFT = range(8)
RUNS = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS, OTHER: IN_OTHERS, SPACE: IN_SPACE}
#: Characters that are split at a time, and stretches that are scanned side by side.
WINDOW, STRETCHES = 1 << 20, 4096
#: Characters of remembered matches, after which a task starts anew, and the longest match remembered.
MOST_HELD, LONGEST_HELD = 16 << 20, 64


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of ``kind``, and whether a match starts at it."""
    if kind == STOP:
        return DONE, True
    if state in (TWO_LEFT, ONE_LEFT):
        return (ONE_LEFT if state == TWO_LEFT else DONE), False
    if kind in (SHORT, LONG):
        if state in (IN_OTHERS, AFTER_BLANK):
            return IN_OTHERS, False
        return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
    if kind in (BLANK, LAST_SPACE):
        return (AFTER_BLANK if kind == BLANK else DONE), True
    joins = state == RUNS[kind] or (state == AFTER_BLANK and kind != SPACE)
    return RUNS[kind], not joins


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(next state, whether a match starts, composition of functions, first state's image under each).

    Functions are numbered: first the one of each kind of character, then all their compositions.
    """
    steps = [[_step(s, k) for s in range(8)] for k in range(9)]
    functions = [tuple(s for s, _ in row) for row in steps] + [tuple(range(8))]
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    at = 0
    while at < len(functions):
        for g in functions[:9]:
            both = tuple(g[s] for s in functions[at])
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
        at += 1
    composed = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.int16)
    after, starts = (np.array([[x[i] for x in row] for row in steps]) for i in (0, 1))
    return after.astype(np.int8), starts, composed, np.array([f[DONE] for f in functions], np.int8)


def match_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a match starts at each character, by an associative scan over stretches."""
    after, starts, composed, first = _tables()
    width = -(-len(kinds) // STRETCHES)
    grid = np.full(width * STRETCHES, STOP, np.int8)
    grid[:len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(STRETCHES, width).T)
    whole = np.full(STRETCHES, 9, np.int16)  # the function that changes nothing
    for column in grid:
        whole = composed[whole, column]
    reach = 1
    while reach < STRETCHES:
        whole[reach:] = composed[whole[:-reach], whole[reach:]]
        reach *= 2
    state = np.append(np.int8(DONE), first[whole[:-1]])
    found = np.empty(grid.shape, bool)
    for i, column in enumerate(grid):
        found[i] = starts[column, state]
        state = after[column, state]
    return found.T.ravel()[:len(kinds)]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """LETTER, DIGIT, SPACE or OTHER for every code point, as the tokenizer library classifies them.

    Editions of Unicode differ by thousands of letters, so the library is asked, once a process.
    """
    import tiktoken

    known = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    classes = np.full(0x110000, OTHER, np.int8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        single = tiktoken.Encoding("bytes", pat_str=pattern, special_tokens={},
                                   mergeable_ranks={bytes([b]): b for b in range(256)})
        members = bytes(single.encode_ordinary(known)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    return classes


def character_kinds(text: str, stops: np.ndarray) -> np.ndarray:
    """The kind of each character; ``stops`` are places of characters that end a text."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = character_classes()[points]
    kinds[stops] = STOP
    space = kinds == SPACE
    last = space[:-1] & ~space[1:] & (kinds[1:] != STOP)
    kinds[:-1][last] = np.where(points[:-1][last] == ord(" "), BLANK, LAST_SPACE)
    quotes = np.flatnonzero(points[:-1] == ord("'"))
    one = points[quotes + 1]
    two = points[np.minimum(quotes + 2, len(points) - 1)] * (quotes + 2 < len(points))
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    kinds[quotes[(np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))]] = LONG
    kinds[stops] = STOP
    return kinds


def split_texts(texts: list[str]) -> list[list[str]]:
    """The matches of the split pattern in each text."""
    joined = "\0".join([*texts, ""])
    if not joined:
        return []
    stops = np.cumsum([len(t) + 1 for t in texts]) - 1
    at = np.flatnonzero(match_starts(character_kinds(joined, stops)))
    places = at.tolist()
    matches = [joined[a:b] for a, b in zip(places, places[1:])]
    ends = np.searchsorted(at, stops).tolist()
    return [matches[a:b] for a, b in zip([0, *[e + 1 for e in ends]], ends)]


def matches_of(text: str) -> Iterator[list[str]]:
    """The matches in a text of any length, some at a time.

    A window ends at the last match start that the characters beyond the window can't change.
    """
    at, size = 0, WINDOW
    while len(text) - at > size:
        found = split_texts([text[at:at + size]])[0]
        rest = 0
        while found and rest < 3:
            rest += len(found.pop())
        if found:
            yield found
            at, size = at + size - rest, WINDOW
        else:
            size *= 2
    yield split_texts([text[at:]])[0]


class RankEncoder:
    """Token ids of texts by the merge ranks in a file; merged matches are remembered."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        # one match takes in whatever it is given, so this only merges
        self.merge = tiktoken.Encoding("merges", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.held, self.size = {}, 0
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.places = np.cumsum(self.lengths) - self.lengths

    def merged(self, match: str) -> bytes:
        """Ids of one match as 32-bit numbers."""
        ids = self.held.get(match)
        if ids is None:
            ids = np.array(self.merge(match), np.int32).tobytes()
            if len(match) <= LONGEST_HELD:
                self.size += len(match) + 100
                if self.size > MOST_HELD:
                    self.held.clear()
                    self.size = 0
                self.held[match] = ids
        return ids

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        short = iter(split_texts([t for t in texts if len(t) <= WINDOW]))
        for text in texts:
            parts = [next(short)] if len(text) <= WINDOW else matches_of(text)
            yield np.frombuffer(b"".join(b"".join(map(self.merged, part)) for part in parts), np.int32)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where the bytes of each token start in the text."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths) - lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of all tokens, each put at its offset."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        source = np.repeat(self.places[ids] - offsets, lengths)
        return self.bytes[source + np.arange(len(source))].tobytes()


@lru_cache(maxsize=1)
def rank_encoder(path: str | None) -> RankEncoder:
    """The encoder of this process; by default with the multilingual ranks in the folder ``TOKENIZER_DIR``."""
    return RankEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _in_parts(batch: pa.RecordBatch, most: int = WINDOW) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``most`` bytes of column 1, or of one row."""
    at, size = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column(1)).to_pylist()):
        if i > at and size + length > most:
            yield batch.slice(at, i - at)
            at, size = i, 0
        size += length
    if batch.num_rows:
        yield batch.slice(at)


def encode_by_ranks(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token ids of every text and the byte offset of each token: (doc_id, ids, offsets).

    A null text counts as empty and has no tokens.  Repeated rows stay, other columns are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = rank_encoder(ranks)
        for batch in batches:
            for part in _in_parts(batch):
                ids = list(known.encode(part.column(1).to_pylist()))
                numbers = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, numbers), pa.array([known.offsets(i).astype(np.int32) for i in ids], numbers)],
                    ["doc_id", "ids", "offsets"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, offsets array<int>")


def decode_by_ranks(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add the ``decoded`` bytes of each row's tokens, put together by their offsets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = rank_encoder(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [known.decode(i.values.to_numpy(), o.values.to_numpy()) for i, o in zip(part.column(1), part.column(2))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 ["doc_id", "ids", "offsets", "decoded"])

    return encoded.select("doc_id", "ids", "offsets").mapInArrow(
        run, "doc_id long, ids array<int>, offsets array<int>, decoded binary")


def multilingual_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    decoded = decode_by_ranks(encode_by_ranks(spark.read.parquet(f"{root}/documents.parquet")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
