"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation has a system turn at most, then user and assistant in turns, or nothing at all.
Rows can be kept, get another role or be deleted, and empty turns can be inserted.  Blank and repeated
rows have to go; a row whose text breaks off costs extra unless it goes.

The cheapest way through a conversation is a shortest path: four states (nothing yet, after system,
after user, after assistant) and for each kind of row a matrix of costs between them.  Equal
neighbouring rows form a run, which is crossed by powers of its matrix; afterwards the choices of every
row are unrolled from the same powers.

Rows arrive sorted, each conversation twice: first without texts, to find the edits, then with them, to
apply the edits.  So texts only pass through a task, whatever a conversation's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
BROKEN_OFF = 3      # more for a row that stays though its text breaks off

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}     # turn that can always follow
NAMES = {USER: "user", ASSISTANT: "assistant"}
FINE_PAIRS = ("su", "ua", "au")
GONE = ("", False)  # kind of a row that must be deleted; others: initial of the role, broken off or not

SPACE = " \t\n\x0b\f\r"

Vector = tuple[float, ...]      # cost from each state to the end
Matrix = tuple[Vector, ...]
Kind = tuple[str, bool]


def _ways(kind: Kind, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that settle a row in a state: letter, cost and next state."""
    yield DELETE, COSTS[DELETE], state
    if kind != GONE:
        initial, broken_off = kind
        more = BROKEN_OFF * broken_off
        if initial == "s" and state == START:
            yield KEEP, COSTS[KEEP] + more, SYSTEM
        elif initial == NAMES[DUE[state]][0]:
            yield KEEP, COSTS[KEEP] + more, DUE[state]
        yield REROLE, COSTS[REROLE] + more, DUE[state]


def _times(left: Matrix, right: Matrix) -> Matrix:
    return tuple(tuple(min(a + right[k][j] for k, a in enumerate(row)) for j in STATES) for row in left)


def _cost(matrix: Matrix, after: Vector) -> Vector:
    return tuple(min(a + b for a, b in zip(row, after)) for row in matrix)


@lru_cache(maxsize=None)
def _power(kind: Kind, k: int) -> Matrix:
    """Costs between the states over 2 ** k rows of a kind, with insertions before each."""
    if k:
        return _times(_power(kind, k - 1), _power(kind, k - 1))
    insert = [[0 if i == j else COSTS[INSERT] if DUE[i] == j else inf for j in STATES] for i in STATES]
    settle = [[inf] * 4 for _ in STATES]
    for state in STATES:
        for _, cost, then in _ways(kind, state):
            settle[state][then] = min(settle[state][then], cost)
    return _times(_times(insert, insert), settle)


# From each state to a complete conversation by insertions alone.
AT_END: Vector = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


@lru_cache(maxsize=1 << 14)
def _unroll(kind: Kind, k: int, state: int, after: Vector) -> tuple[str, int]:
    """First in alphabetical order of the cheapest edits for 2 ** k rows of a kind, and the state they lead to."""
    if k:
        first, state = _unroll(kind, k - 1, state, _relative(_cost(_power(kind, k - 1), after)))
        second, state = _unroll(kind, k - 1, state, after)
        return first + second, state
    before, edits = _cost(_power(kind, 0), after), ""
    while True:
        ways = [(letter, cost, then, after[then]) for letter, cost, then in _ways(kind, state)]
        ways.append((INSERT, COSTS[INSERT], DUE[state], before[DUE[state]]))
        letter, _, state = min(w[:3] for w in ways if w[1] + w[3] == before[state])
        edits += letter
        if letter != INSERT:
            return edits, state


def _relative(costs: Vector) -> Vector:
    least = min(costs)
    return tuple(c - least for c in costs)


def cheapest_edits(runs: Iterable[tuple[Kind, int]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones the first in alphabetical order.

    ``runs`` are the kinds of the rows in order, each with the number of equal neighbours.
    """
    blocks = [(kind, k) for kind, n in runs for k in range(n.bit_length()) if n >> k & 1]
    ahead, total = [AT_END], 0
    for kind, k in reversed(blocks):
        costs = _cost(_power(kind, k), ahead[-1])
        total += min(costs)
        ahead.append(_relative(costs))
    cost, state, edits = int(total + ahead[-1][START]), START, []
    for (kind, k), after in zip(blocks, reversed(ahead[:-1])):
        letters, state = _unroll(kind, k, state, after)
        edits.append(letters)
    edits.append(INSERT * (AT_END[state] // COSTS[INSERT]))
    return cost, "".join(edits)


class _Repair:
    """One conversation: what its rows look like, then its edits."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.seen: set[tuple[str, bytes]] = set()
        self.runs: list[list] = []
        self.first = self.last = self.role = self.edits = None
        self.turns, self.cost, self.state, self.at, self.position = 0, 0, START, 0, 0

    def look(self, turn: int | None, role: str, digest: bytes, end: str) -> None:
        """Note a row: ``end`` is the last character of its text that is no white space."""
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.role is not None and self.role[:1] + role[:1] not in FINE_PAIRS:
            self.counts["illegal"] += 1
        self.role = role
        fault = ("blank" if not end else "duplicate" if (role, digest) in self.seen
                 else "truncated" if end not in ".!?" else None)
        self.seen.add((role, digest))
        if fault:
            self.counts[fault] += 1
        kind = GONE if fault in ("blank", "duplicate") else (role[:1], fault == "truncated")
        if self.runs and self.runs[-1][0] == kind:
            self.runs[-1][1] += 1
        else:
            self.runs.append([kind, 1])

    def plan(self) -> None:
        self.cost, self.edits = cheapest_edits(self.runs)
        self.seen, self.runs = set(), []

    def repaired(self, role: str | None = None, text: str | None = None) -> Iterator[tuple[int, str, str, str]]:
        """Turns that the next row gives (position, role, text, edit); without a row, those at the end."""
        while self.at < len(self.edits):
            edit = self.edits[self.at]
            self.at += 1
            if edit != DELETE:
                self.state = SYSTEM if edit == KEEP and role[:1] == "s" else DUE[self.state]
                new = role if edit == KEEP else NAMES[self.state]
                yield self.position, new, "" if edit == INSERT else text, edit
                self.position += 1
            if edit != INSERT:
                return

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.turns


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[_Repair, Iterator[tuple[str, str]]]]:
    """Each conversation with its edits planned, and its rows (role, text) to come."""
    rows = (row for batch in batches for row in zip(*[batch[c].to_pylist() for c in (
        "conv_id", "has_text", "turn", "role", "digest", "end", "text")]))
    repair = None
    for (conv_id, has_text), own in groupby(rows, key=lambda r: r[:2]):
        if not has_text:
            repair = _Repair(conv_id)
            for _, _, turn, role, digest, end, _ in own:
                repair.look(turn, role, digest, end)
            repair.plan()
        else:
            yield repair, ((r[3], r[6]) for r in own)


def _turns(repair: _Repair, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[int, str, str, str]]:
    for role, text in rows:
        yield from repair.repaired(role, text)
    yield from repair.repaired()


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    ready = []
    for row in rows:
        ready.append(row)
        if len(ready) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*ready), schema.types)], schema=schema)
            ready = []
    if ready:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*ready), schema.types)], schema=schema)


_TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                    ("edit", pa.string())])
_REPORT = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                     ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                     ("repaired_sha256", pa.string())])


def _repaired_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for repair, rows in _conversations(batches):
        for turn in _turns(repair, rows):
            yield repair.conv_id, *turn


def _report_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for repair, rows in _conversations(batches):
        digest = sha256()
        for position, role, text, _ in _turns(repair, rows):
            digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
        yield repair.conv_id, repair.gaps, *repair.counts.values(), repair.cost, repair.edits, digest.hexdigest()


def _sorted_rows(rows: DataFrame) -> DataFrame:
    """Every row twice, without and with its text, those of a conversation together and in order."""
    def text_or_blank(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(" "))

    texts = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        text_or_blank("role").alias("role"), text_or_blank("text").alias("text"))
    described = texts.select("*", F.unhex(F.sha2("text", 256)).alias("digest"),
                             F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("end"))
    twice = described.withColumn("has_text", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "text", F.when(F.col("has_text"), F.col("text")))
    return twice.repartition("conv_id").sortWithinPartitions("conv_id", "has_text", "turn", "role", "digest")


def _mapped(rows: DataFrame, work: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], schema: pa.Schema,
            returns: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(work(batches), schema)
    return _sorted_rows(rows).mapInArrow(run, returns)


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest repair: conv_id, turn (from 0), role, text and edit.

    ``rows`` has conv_id, turn, role and text; other columns are not read.  Rows come in order of turn, a
    null turn first, and those with equal turns by role and digest of the text.  A null role or text
    counts as one space, so such a text is blank; a null conv_id is a conversation.  Of repeated rows the
    first stays.  A conversation of which nothing can stay has no turns; an empty table gives no rows.
    """
    return _mapped(rows, _repaired_rows, _TURNS, "conv_id long, turn long, role string, text string, edit string")


def repair_report(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and what its cheapest repair costs and gives.

    Takes rows like ``repaired_conversations``.  Returns conv_id; gaps (missing turn numbers between the
    least and the greatest); blank, duplicate and truncated rows, each under its first fault; illegal
    pairs of neighbouring roles; cost; audit (initials of the edits in order: Keep, Rerole, Delete,
    Insert) and repaired_sha256 (of the repaired turns as role:text, joined by line breaks).
    """
    return _mapped(rows, _report_rows, _REPORT,
                   "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                   "audit string, repaired_sha256 string")
