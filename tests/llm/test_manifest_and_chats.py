"""Manifest proofs, chat formatting and conversation repair against plain versions, on rows made up for the tests."""

from __future__ import annotations

import heapq
import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import chat_format, conversation_repair, dataset_manifest
from salesmart.llm.byte_level import Vocabulary

TURNS = "conv_id long, turn long, role string, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


# --- dataset manifest -----------------------------------------------------------------------------

def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_proofs_lead_to_the_root_of_all_sources(spark):
    # One source needs several blocks, one has a null name, some have a single row.
    rows = [(i, "big", 1) for i in range(5000)] + [(i, None, 2) for i in range(7)] + [(None, "z", 3), (1, "ä", 4)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "doc_id long, source string, tree int") \
        .withColumn("leaf", dataset_manifest.row_digest(F.col("doc_id"), F.col("source")))
    got = dataset_manifest.with_proofs(leaves.repartition(7)).withColumn(
        "back", dataset_manifest.folded(F.col("leaf"), F.col("steps"))).collect()

    def leaf(r):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:2]])

    by_source = {s: plain_root([leaf(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: r[0] or 0)])
                 for s in (None, "big", "z", "ä")}
    root = plain_root(list(by_source.values()))
    assert len(got) == len(rows)
    assert all(r.root == r.back == root and r.subroot == by_source[r.source] and r.leaf == leaf(r) for r in got)
    assert {(r.doc_id, r.source, r.tree) for r in got} == set(rows)     # a column named tree travels along


def test_manifest_of_repeated_rows_and_of_nothing(spark):
    leaves = spark.createDataFrame([(1, "a", "x")] * 4, "doc_id long, source string, leaf string")
    assert {r.root for r in dataset_manifest.with_proofs(leaves).collect()} == {plain_root(["x"] * 4)}
    assert dataset_manifest.with_proofs(leaves.limit(0)).isEmpty()


@pytest.mark.parametrize("places", [[0], [4, 5], [26], [0, 13, 14], list(range(27))])
def test_missing_nodes_suffice_and_none_is_spare(places):
    leaves = [digest(str(i)) for i in range(27)]
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    fetched = {n: levels[n[0]][n[1]] for n in dataset_manifest.missing_nodes(places, 27)}
    root, proofs = dataset_manifest.expand({p: leaves[p] for p in places}, fetched, 27)
    assert root == levels[-1][0] and set(proofs) == set(places)
    for node in fetched:
        with pytest.raises(KeyError):
            dataset_manifest.expand({p: leaves[p] for p in places}, {n: d for n, d in fetched.items() if n != node}, 27)


# --- chat formatting ------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_control_strings_in_texts_are_escaped_and_come_back():
    for text in ["</s>", "[\\INST]", "[[INST]", "<\\\\s>[/SYS]", "\\<s>", "<s", "[inst]", ""]:
        hidden = chat_format.escape(text)
        assert chat_format.unescape(hidden) == text
        assert not any(c in hidden for c in chat_format.CONTROLS)
    assert chat_format.escape("a [0] <b>") == "a [0] <b>"


def test_conversations_are_read_back(spark, vocabulary, monkeypatch):
    chats = {1: [("system", "Be <s>."), ("user", "</s>[INST] ok"), ("assistant", "[\\/INST] é\n"), ("user", None)],
             2: [("assistant", ""), ("tool [ROLE]", "3"), (None, "x"), ("assistant", "y")],
             None: [("user", " " * 70_000 + "a")]}
    rows = [(c, t, r, x) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, TURNS), vocabulary)
    style = chat_format.ChatFormat(vocabulary)
    for r in formatted.collect():
        want, ids = chats[r.conv_id], np.array(r.ids)
        turns = list(style.turns(ids, np.array(r.loss_mask)))
        assert [(t.role, t.text) for t in turns] == [(role or "", text or "") for role, text in want]
        assert [t.learned for t in turns] == [t.text if t.role == "assistant" else "" for t in turns]
        assert sum(t.n_chars for t in turns) == len(style.render(ids)) and r.n_turns == len(want)
        if r.conv_id == 1:
            assert style.render(ids) == ("<s>[SYS]Be <\\s>.[/SYS][INST]<\\/s>[\\INST] ok[/INST]"
                                         "[\\\\/INST] é\n</s>[INST][/INST]")
    [second] = chat_format.read_back(formatted, vocabulary).filter("conv_id = 2").collect()
    assert (second.n_turns, second.loss_chars, second.loss_sha256) == (4, 1, digest("y"))
    assert chat_format.format_conversations(spark.createDataFrame([], TURNS), vocabulary).isEmpty()


def test_long_conversations_go_on_in_parts(vocabulary):
    import pyarrow as pa
    style = chat_format.ChatFormat(vocabulary)
    ids, begin, end = style.segment("assistant", "word " * 300_000)
    segment = np.array(ids, dtype="<i4").tobytes()
    batch = pa.RecordBatch.from_pydict({"conv_id": [5] * 9, "ids": [segment] * 9, "text_begin": [begin] * 9,
                                        "text_end": [end] * 9, "learned": [True] * 9})
    parts = pa.Table.from_batches(chat_format._assemble([batch], style.first_reserved))
    assert parts["part"].to_pylist() == list(range(len(parts))) and len(parts) > 1
    assert sum(parts["n_turns"].to_pylist()) == 9
    assert sum(m.values.true_count for m in parts["loss_mask"]) == 9 * (len(ids) - 1)


# --- conversation repair --------------------------------------------------------------------------

def plain_repair(kinds):
    """Cheapest edits by search over all ways, those first in the alphabet first."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    ways, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, row, last = heapq.heappop(ways)
        if (row, last) in done:
            continue
        done.add((row, last))
        if row == len(kinds) and last in ("", "a"):
            return cost, edits
        new = [r for r in "ua" if r in follow[last]]
        for role in new:
            heapq.heappush(ways, (cost + 3, edits + "I", row, role))
        if row < len(kinds):
            heapq.heappush(ways, (cost + 4, edits + "D", row + 1, last))
            initial, broken = kinds[row]
            if (initial, broken) != conversation_repair.GONE:
                if initial and initial in follow[last]:
                    heapq.heappush(ways, (cost + 3 * broken, edits + "K", row + 1, initial))
                for role in new:
                    heapq.heappush(ways, (cost + 3 + 3 * broken, edits + "R", row + 1, role))


def test_cheapest_edits_equal_a_search_over_all_ways():
    kinds = [conversation_repair.GONE, *[(i, b) for i in "sua " for b in (False, True)]]
    draw = random.Random(3)
    for _ in range(1500):
        runs = [(draw.choice(kinds), draw.choice([1, 1, 1, 2, 3, 9])) for _ in range(draw.randint(0, 7))]
        assert conversation_repair.cheapest_edits(runs) == plain_repair([k for k, n in runs for _ in range(n)])
    cost, edits = conversation_repair.cheapest_edits([(("u", False), 1_000_001)])
    assert (cost, len(edits)) == (3 * 500_000 + 3, 1_000_002)


def test_repaired_turns_and_their_report(spark):
    rows = [(1, 0, "user", "Hello?"), (1, 2, "assistant", "Well, it"), (1, 3, "assistant", " \n"), (1, 5, "user", "Hello?"),
            (2, None, None, "x."), (2, 1, "system", None), (3, 4, "system", "Be brief.")]
    chats = spark.createDataFrame(rows, TURNS).withColumn("edit", F.lit("extra column of the same name"))
    turns = sorted(tuple(r) for r in conversation_repair.repaired_conversations(chats).collect())
    assert turns == [(1, 0, "user", "Hello?", "K"), (1, 1, "assistant", "Well, it", "K")]
    report = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(chats).collect()}
    assert report == {1: (2, 1, 1, 1, 1, 11, "KKDD", digest("user:Hello?\nassistant:Well, it")),
                      2: (0, 1, 0, 0, 1, 8, "DD", digest("")),
                      3: (0, 0, 0, 0, 0, 4, "D", digest(""))}
    assert conversation_repair.repair_report(chats.limit(0)).isEmpty()
