"""Format conversations as training tokens with a loss mask.

The text of every turn is encoded on its own, so the same text always has the same tokens.  Control
tokens get reserved ids behind the vocabulary and are spliced in between:

    <s> [SYS] ... [/SYS] [INST] ... [/INST] answer </s> [INST] ...

A turn of any other role reads [ROLE] name [/ROLE] text </s>.  A control string within a text is escaped
by a backslash behind its first character, so a rendered conversation can be read back as well.  The
loss mask covers the texts of the assistant.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.byte_level import Vocabulary

CONTROLS = ("<s>", "</s>", "[SYS]", "[/SYS]", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
BEGIN, END, SYS, END_SYS, INST, END_INST, ROLE, END_ROLE = range(len(CONTROLS))
AROUND = {"system": (SYS, END_SYS), "user": (INST, END_INST), "assistant": (None, END)}
LEARNED = "assistant"
PART_TOKENS = 1 << 20

_INSIDE = "|".join(regex.escape(c[1:]) for c in CONTROLS)
_PLAIN = regex.compile(rf"([<\[])(\\*)(?={_INSIDE})")
_ESCAPED = regex.compile(rf"([<\[])\\(\\*)(?={_INSIDE})")


def escape(text: str) -> str:
    """``text`` without control strings: each gets one backslash more than it had."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    learned: str   # what of the text the loss mask covers
    n_chars: int   # of the turn as rendered


@dataclass(frozen=True)
class ChatFormat:
    vocabulary: Vocabulary
    first_reserved: int = field(init=False)

    def __post_init__(self):
        taken = [*self.vocabulary.ranks.values(), *self.vocabulary.special.values()]
        object.__setattr__(self, "first_reserved", max(taken) + 1)

    def _encode(self, text: str) -> list[int]:
        return self.vocabulary.encode(escape(text))

    def segment(self, role: str, text: str) -> tuple[list[int], int, int]:
        """Ids of one turn, and where in them its text begins and ends."""
        opening, closing = AROUND.get(role, (ROLE, END))
        head = [] if opening is None else [self.first_reserved + opening]
        if role not in AROUND:
            head += [*self._encode(role), self.first_reserved + END_ROLE]
        body = self._encode(text)
        return [*head, *body, self.first_reserved + closing], len(head), len(head) + len(body)

    def _decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.vocabulary.token_bytes.__getitem__, ids.tolist())).decode()

    def turns(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[Turn]:
        """The turns that formatted tokens hold, read back from the ids alone."""
        role, opened, begin, extra = LEARNED, None, 0, 0
        for at in np.flatnonzero(ids >= self.first_reserved).tolist():
            control, piece = int(ids[at]) - self.first_reserved, slice(begin, at)
            begin = at + 1
            if control in (BEGIN, SYS, INST, ROLE):
                role = {SYS: "system", INST: "user"}.get(control, LEARNED)
                extra += len(CONTROLS[control])
                continue
            text = self._decode(ids[piece])
            extra += len(text) + len(CONTROLS[control])
            if control == END_ROLE:
                opened = unescape(text)
                continue
            learned = self._decode(ids[piece][mask[piece]])
            yield Turn(role if opened is None else opened, unescape(text), unescape(learned), extra)
            role, opened, extra = LEARNED, None, 0

    def render(self, ids: np.ndarray) -> str:
        """Formatted tokens as text."""
        names = dict(enumerate(CONTROLS, self.first_reserved))
        known = self.vocabulary.token_bytes
        return b"".join(known[i] if i in known else names[i].encode() for i in ids.tolist()).decode()


def _loss_mask(length: int, begins: list[int], ends: list[int]) -> np.ndarray:
    """True between each begin and its end: the running sum of what opens less what closes."""
    steps = np.zeros(length + 1, dtype=np.int32)
    np.add.at(steps, begins, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


_FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("n_turns", pa.int64()),
                        ("ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_()))])


def _assemble(batches: Iterable[pa.RecordBatch], begin_id: int) -> Iterator[pa.RecordBatch]:
    """Join the segments of each conversation; they arrive in order."""
    conv, part, length, pieces, begins, ends = object(), 0, 0, [], [], []

    def row() -> pa.RecordBatch:
        ids = np.concatenate(pieces)
        mask = _loss_mask(length, begins, ends)
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, length], pa.int32()), pa.array(values))
        n_turns = len(pieces) - (part == 0)
        return pa.record_batch([pa.array([conv], pa.int64()), pa.array([part], pa.int32()), pa.array([n_turns]),
                                whole(ids), whole(mask)], schema=_FORMATTED)

    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("conv_id", "ids", "text_begin", "text_end", "learned")]
        for own, data, text_begin, text_end, learned in zip(*columns):
            new = own != conv
            if pieces and (new or length > PART_TOKENS):
                yield row()
                part, length, pieces, begins, ends = part + 1, 0, [], [], []
            if new:
                conv, part, length, pieces = own, 0, 1, [np.array([begin_id], dtype="<i4")]
            if learned:
                begins.append(length + text_begin)
                ends.append(length + text_end)
            pieces.append(np.frombuffer(data, dtype="<i4"))
            length += len(pieces[-1])
    if pieces:
        yield row()


def format_conversations(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokens and loss mask of every conversation of ``rows`` (conv_id, turn, role, text).

    Returns conv_id, part, n_turns, ids and loss_mask.  A conversation is one row; one of over a million
    tokens goes on in further parts, split between turns, so no task holds more.  Rows come in order of
    turn, a null turn first, and those with equal turns by role and tokens; repeated rows all count.  A
    null text or role counts as empty, a null conv_id as a conversation.  An empty table gives no rows;
    other columns are not read.  Parts of a conversation follow each other in the result; order by
    conv_id and part to read a stored one.
    """
    shared = rows.sparkSession.sparkContext.broadcast(ChatFormat(vocabulary))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = (batch[c].to_pylist() for c in ("role", "text"))
            segments = [shared.value.segment(r, t) for r, t in zip(roles, texts)]
            ids = [np.array(s[0], dtype="<i4").tobytes() for s in segments]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], batch["role"], pa.array(ids, pa.binary()),
                 pa.array([s[1] for s in segments], pa.int32()), pa.array([s[2] for s in segments], pa.int32()),
                 pa.array([r == LEARNED for r in roles], pa.bool_())],
                ["conv_id", "turn", "role", "ids", "text_begin", "text_end", "learned"])

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assemble(batches, shared.value.first_reserved + BEGIN)

    texts = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    segments = texts.mapInArrow(encode, "conv_id long, turn long, role string, ids binary, text_begin int, "
                                        "text_end int, learned boolean")
    return (segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids")
            .mapInArrow(assemble, "conv_id long, part int, n_turns long, ids array<int>, loss_mask array<boolean>"))


def read_back(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """What formatted conversations hold, read from their tokens and masks, one row per conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line break of each turn),
    loss_chars and loss_sha256 (of all text under the mask) and formatted_chars (of the rendered
    conversation).  Texts are unescaped.  The parts of a conversation must follow each other in order.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(ChatFormat(vocabulary))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = None
        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                if batch["part"][i].as_py() == 0:
                    done += [] if conv is None else [conv]
                    conv = [batch["conv_id"][i].as_py(), 0, sha256(), 0, sha256(), 0]
                ids, mask = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("ids", "loss_mask"))
                for turn in shared.value.turns(ids, mask):
                    conv[1] += 1
                    conv[2].update(f"{turn.role}\n{turn.text}\n".encode())
                    conv[3] += len(turn.learned)
                    conv[4].update(turn.learned.encode())
                    conv[5] += turn.n_chars
            yield _summaries(done)
        yield _summaries([] if conv is None else [conv])

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")


def _summaries(read: list[list]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    columns = list(zip(*[[v if isinstance(v, int | None) else v.hexdigest() for v in r] for r in read])) or [[]] * 6
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
