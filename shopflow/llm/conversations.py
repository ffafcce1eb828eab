"""Repair of damaged conversations at least cost, with an audit of every edit.

A training conversation opens with an optional system turn, and then user and assistant
alternate, with the assistant last.  Turns are kept, given another role, deleted or inserted
until that holds.  Among all cheapest repairs the one with the least audit string is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.stored import stored
from shopflow.operators.ranking import global_ordinal

#: What an edit costs; a truncated turn that stays adds ``TRUNCATED``.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: White space that makes no turn: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}
#: A turn is coded by one letter: 4 * (place of its role's initial in here, or 3) + its fault.
INITIALS = "sua"
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)
FIRST_CODE = ord("A")
END = 16
#: Turns of one conversation that are put in order at a time, and turns whose paths are followed at a time.
PART, BLOCK = 10_000, 1 << 16

# What a conversation may hold so far: nothing, a system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ADDS = {NOTHING: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
FAR = 1000


class Arcs:
    """The cheapest next edits before each turn, by what may follow it.

    Costs to the end differ between the four states by little, so few vectors of these
    differences exist.  Each (vector after a turn, code of the turn) is worked out once and
    gets a number; ``letter``, ``state`` and ``step`` say what the cheapest edit with the least
    initial is, where it leads and whether it uses up the turn.
    """

    def __init__(self) -> None:
        self.vectors: dict[tuple[int, ...], int] = {}
        self.moves: list[list[int | None]] = []
        self.after: list[int] = []
        self.rise: list[int] = []
        self.letter: list[list[int]] = []
        self.state: list[list[int]] = []
        self.step: list[list[int]] = []
        self.costs: list[tuple[int, ...]] = []
        self.vector((0, FAR, FAR, 0))

    def vector(self, costs: tuple[int, ...]) -> int:
        if costs not in self.vectors:
            self.vectors[costs] = len(self.vectors)
            self.costs.append(costs)
            self.moves.append([None] * (END + 1))
        return self.vectors[costs]

    def move(self, later: int, code: int) -> int:
        """Number of the move over a turn (or the end) with ``code`` when ``later`` are the costs after it."""
        costs = self.costs[later]
        edits: list[list[tuple[int, str, int, int]]] = [[] for _ in range(4)]
        for state, found in enumerate(edits):
            if code == END:
                found.append((0 if state in (NOTHING, ASSISTANT) else FAR, "", state, 0))
                continue
            initial, fault = INITIALS[code // 4:code // 4 + 1], code % 4
            found.append((DELETE + costs[state], "D", state, 1))
            if fault in (SOUND, CUT_OFF):
                extra = TRUNCATED if fault == CUT_OFF else 0
                role, then = ADDS[state]
                found.append((REROLE + extra + costs[then], "R", then, 1))
                if initial == "s" and state == NOTHING:
                    role, then = "s", SYSTEM
                if initial == role:
                    found.append((KEEP + extra + costs[then], "K", then, 1))
        least = [min(found)[0] for found in edits]
        for _ in range(2):  # at most two turns are inserted in a row
            least = [min(cost, INSERT + least[ADDS[state][1]]) for state, cost in enumerate(least)]
        chosen = []
        for state, found in enumerate(edits):
            found.append((INSERT + least[ADDS[state][1]], "I", ADDS[state][1], 0))
            chosen.append(min((e for e in found if e[0] == least[state]), key=lambda e: e[1]))
        self.letter.append([ord(e[1]) if e[1] else 0 for e in chosen])
        self.state.append([e[2] for e in chosen])
        self.step.append([e[3] for e in chosen])
        self.rise.append(min(least))
        self.after.append(self.vector(tuple(c - min(least) for c in least)))
        self.moves[later][code] = len(self.after) - 1
        return len(self.after) - 1


def least_audits(conversations: list[bytes]) -> list[tuple[bytes, int]]:
    """(audit, cost) of the cheapest repair of each conversation, given the codes of its turns.

    Costs are worked out from the last turn to the first.  Then a node stands for a turn and
    what came before it, and points to the node after its cheapest edit.  Pointers are doubled,
    and nodes are ranked by their next 1, 2, 4, ... edits, so nodes of equal rank have the same
    audit ahead.  It is read off once per rank, through the doubled pointers.
    """
    arcs = Arcs()
    codes = bytearray()
    starts = []
    for turns in conversations:
        starts.append(len(codes))
        codes += bytes(c - FIRST_CODE for c in turns)
        codes.append(END)
    moves = np.empty(len(codes), np.int32)
    vector, table, after = 0, arcs.moves, arcs.after
    for i in range(len(codes) - 1, -1, -1):
        code = codes[i]
        move = table[vector][code]
        if move is None:
            move = arcs.move(vector, code)
        moves[i] = move
        vector = after[move]
    letters, states, steps = (np.array(x, np.int64).reshape(-1, 4) for x in (arcs.letter, arcs.state, arcs.step))
    rises = np.add.reduceat(np.array(arcs.rise, np.int64)[moves], starts) if starts else []
    costs = [int(r) + arcs.costs[after[moves[s]]][NOTHING] for r, s in zip(rises, starts)]

    audits: list[list[bytes]] = [[] for _ in starts]
    first, carried = 0, None  # conversation that the block before left unfinished, and its state
    for at in range(0, len(codes), BLOCK):
        here = moves[at:at + BLOCK]
        last = int(np.searchsorted(starts, at + len(here)))
        heads = ([carried[0]] if carried else []) + list(range(first, last))
        nodes = np.array(([carried[1]] if carried else []) + [4 * (starts[c] - at) for c in range(first, last)], np.int64)
        first = last
        letter = np.append(letters[here].ravel(), [0] * 4)
        to = np.append((4 * (np.arange(len(here))[:, None] + steps[here]) + states[here]).ravel(),
                       4 * len(here) + np.arange(4))
        found, ends = _read(letter, to, nodes)
        for conversation, audit in zip(heads, found):
            audits[conversation].append(audit)
        carried = (heads[-1], int(ends[-1]) - 4 * len(here)) if len(heads) and ends[-1] >= 4 * len(here) else None
    return [(b"".join(parts), cost) for parts, cost in zip(audits, costs)]


def _read(letter: np.ndarray, to: np.ndarray, nodes: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The letters on the way from each of ``nodes`` to where its pointers end, and that end."""
    rank, length, pointers = letter, (letter > 0).astype(np.int64), [to]
    while True:
        to = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[to], return_inverse=True)[1]
        length = length + length[to]
        if np.array_equal(to[to], to):
            break
        pointers.append(to[to])
    _, one, which = np.unique(rank[nodes], return_index=True, return_inverse=True)
    sizes = length[nodes[one]]
    way = np.repeat(nodes[one], sizes)
    steps = np.arange(len(way)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for bit, jump in enumerate(pointers):
        far = (steps >> bit) & 1 == 1
        way[far] = jump[way[far]]
    text, ends = letter[way].astype(np.uint8).tobytes(), np.cumsum(sizes).tolist()
    parts = [text[a:b] for a, b in zip([0, *ends], ends)]
    return [parts[i] for i in which.tolist()], pointers[-1][nodes]


def ordered_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``code`` of what is wrong with each turn, and the turns, both by their ``place`` in the order of turns.

    A turn is blank without any visible character, a duplicate if its conversation has the same
    role and text before, and cut off if its last visible character doesn't end a sentence.
    Turns are put in order by range, not by conversation, so that a very long one fills no task.
    """
    text, role = F.col("text"), F.col("role")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text")).select(
        "*", F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("_said"),
        F.monotonically_increasing_id().alias("_row"))
    # long texts would fill the samples that the ranges are taken from, so the digest decides after 64 characters
    rows = global_ordinal(rows, [F.col("conv_id"), F.col("turn"), role, F.left(text, F.lit(64)), F.col("_said"),
                                 F.col("_row")], "place", 0)
    first = rows.groupBy("conv_id", "_said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("_first"))
    visible = F.rtrim(text, F.lit(SPACE))
    marks = rows.select("place", "conv_id", F.left(role, F.lit(1)).alias("initial"), F.right(visible, F.lit(1)).alias("end"))
    fault = (F.when(F.col("end") == "", BLANK).when(F.col("_first").isNull(), DUPLICATE)
             .when(~F.col("end").isin(".", "!", "?"), CUT_OFF).otherwise(SOUND))
    known = F.instr(F.lit(INITIALS), F.col("initial"))
    kind = F.when((F.col("initial") == "") | (known == 0), len(INITIALS)).otherwise(known - 1)
    codes = marks.join(first, "place", "left").select("place", "conv_id", F.char(FIRST_CODE + 4 * kind + fault).alias("code"))
    return codes, rows.select("place", "conv_id", "turn", "role", "text")


def _joined(part: str, value: str):
    """The strings ``value`` of a group in the order of ``part``, as one."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(part, value))), lambda x: x[value]), "")


def cheapest_repairs(codes: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost and audit of its cheapest repair.

    What meets in one task of a conversation is one letter per turn, as in the audit itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [c.encode() for c in part.column(2).to_pylist()]
                audits = least_audits(found)
                faults = [[sum(c.count(FIRST_CODE + 4 * i + f) for i in range(4)) for c in found]
                          for f in (BLANK, DUPLICATE, CUT_OFF)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *[pa.array(f, pa.int64()) for f in faults],
                     pa.array([_misplaced(c) for c in found], pa.int64()), pa.array([c for _, c in audits], pa.int64()),
                     pa.array([_opens_with_system(c, a) for c, (a, _) in zip(found, audits)], pa.int64()),
                     pa.array([a.decode() for a, _ in audits], pa.string())], names)

    names = ["conv_id", "place", "blank", "duplicate", "truncated", "illegal", "cost", "system", "audit"]
    parts = codes.groupBy("conv_id", F.floor(F.col("place") / PART).alias("part")).agg(
        F.min("place").alias("place"), _joined("place", "code").alias("codes"))
    whole = parts.groupBy("conv_id").agg(F.min("place").alias("place"), _joined("part", "codes").alias("codes"))
    return whole.mapInArrow(run, ", ".join(f"{n} long" for n in names[:-1]) + ", audit string")


def _misplaced(codes: bytes) -> int:
    """Neighbours whose roles may not follow each other."""
    initials = (np.frombuffer(codes, np.uint8) - FIRST_CODE) // 4
    before, after = initials[:-1], initials[1:]
    allowed = ((before == 0) & (after == 1)) | ((before == 1) & (after == 2)) | ((before == 2) & (after == 1))
    return int((~allowed).sum())


def _opens_with_system(codes: bytes, audit: bytes) -> int:
    """1 if the first turn that stays is a system turn, else 0."""
    at = len(audit) - len(audit.lstrip(b"D"))
    return int(audit[at:at + 1] == b"K" and (codes[at] - FIRST_CODE) // 4 == 0)


def repaired_turns(repairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The turns that the repairs leave: (conv_id, position, edit, role, text), from position 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conversation, place, system, audit in zip(*(column.to_pylist() for column in batch.columns)):
                position = 0
                for at in range(0, len(audit), BLOCK):
                    edits = np.frombuffer(audit[at:at + BLOCK].encode(), np.uint8)
                    of_row, stays = edits != ord("I"), edits != ord("D")
                    places = (place + np.cumsum(of_row) - of_row)[stays]
                    positions = position + np.arange(len(places))
                    roles = np.array(["user", "assistant"])[(positions - system) % 2]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([conversation] * len(places), pa.int64()), pa.array(positions, pa.int64()),
                        pa.array(list(edits[stays].tobytes().decode()), pa.string()),
                        pa.array(roles, pa.string(), mask=edits[stays] == ord("K")),
                        pa.array(places, pa.int64(), mask=~of_row[stays])],
                        ["conv_id", "position", "edit", "new_role", "place"])
                    place, position = place + int(of_row.sum()), position + len(places)

    edits = repairs.select("conv_id", "place", "system", "audit").mapInArrow(
        run, "conv_id long, position long, edit string, new_role string, place long")
    kept = edits.where("edit <> 'I'").join(rows.select("place", "role", "text"), "place").select(
        "conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"), "text")
    return kept.unionByName(edits.where("edit = 'I'").select(
        "conv_id", "position", "edit", F.col("new_role").alias("role"), F.lit("").alias("text")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each run of rows of one conversation, one line per turn, without holding them."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])],
                                          ["conv_id", "repaired_sha256"])

    now, digest = None, None
    for batch in batches:
        for conversation, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if position == 0:
                if digest:
                    yield row()
                now, digest = conversation, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
    if digest:
        yield row()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong in each conversation and how it is repaired.

    ``turns`` has conv_id, turn, role and text; other columns are ignored, and nulls in role and
    text count as one blank.  Turns of equal number are taken in the order of role and text, and
    turns without a number first; rows without a conv_id form one conversation.
    Returns per conversation: the numbers missing between its first and last ``turn`` (gaps), its
    blank, duplicate and truncated turns, neighbours in an illegal order, the cost and audit of
    the cheapest repair (K keep, R new role, D delete, I insert), and a digest of the repaired
    turns.  Ids in ``conversations`` that have no turns get zeros and an empty audit.

    A digest is made from the first turn to the last, so the texts of one conversation pass
    through one task, which holds a batch of them at a time.
    """
    codes, rows = ordered_turns(turns)
    repairs = stored(cheapest_repairs(codes), "repairs")
    digests = repaired_turns(repairs, rows).select("conv_id", "position", "role", "text").repartition(
        "conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    gaps = rows.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    ids = (rows if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("id")).distinct()
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    for table in (gaps, repairs.select("conv_id", *counts, "audit"), digests):
        ids = ids.join(table, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    return ids.select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["gaps", *counts]],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
