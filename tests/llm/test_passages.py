"""Removal of repeated passages against a search through all earlier strings."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import repeated_passages
from salesmart.llm.repeated_passages import LENGTH, maximal_repeats, without_repeated_passages
from salesmart.llm.workspace import Workspace


def removed(rows):
    """Remaining bytes and number of removed runs per document, by looking up every string."""
    first, left = {}, {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - LENGTH + 1):
            first[raw[i:i + LENGTH]] = min(doc_id, first.get(raw[i:i + LENGTH], doc_id))
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - LENGTH + 1):
            if first[raw[i:i + LENGTH]] < doc_id:
                gone[i:i + LENGTH] = [True] * LENGTH
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        left[doc_id] = (bytes(b for b, g in zip(raw, gone) if not g), runs)
    return left


@pytest.mark.parametrize("crowd", [5_000, 2])
def test_passages_of_earlier_texts_go(spark, crowd):
    draw = random.Random(5)
    words = ["the", "é", "stone", "river", "of", "a", "\0", "\n"]
    passage = [" ".join(draw.choices(words, k=30)) for _ in range(6)]
    rows = [(i, " ".join(draw.choice(passage) if draw.random() < 0.3 else draw.choice(words) for _ in range(40)))
            for i in range(60)]
    rows += [(60, None), (61, ""), (62, rows[3][1]), (63, "a" * 500), (64, "a" * 49), (65, "a" * 120),
             (66, (passage[0] + " ") * 20), (67, "x" + (passage[0] + " ") * 9)]
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), crowd).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in got} == removed(rows)


def test_a_passage_of_all_texts_is_dealt_to_many_tasks(spark):
    passage = "All of these texts hold this one passage, which is longer than any segment can be. " * 2
    rows = [(i, f"{i} {passage}") for i in range(2000)]
    busy = repeated_passages._busy_keys(spark.createDataFrame(rows, "doc_id long, text string"), 500)
    texts = pa.record_batch({"doc_id": [i for i, _ in rows], "text": [text for _, text in rows]})
    pieces = pa.record_batch({"doc_id": texts["doc_id"], "begin": [0] * len(rows), "segment": [passage.encode()] * len(rows)})
    for dealt, key in [(repeated_passages._cut(busy)(iter([texts])), "key"), (repeated_passages._strings(iter([pieces])), "high")]:
        keys = np.concatenate([batch.column(key) for batch in dealt])
        assert np.unique(keys, return_counts=True)[1].max() < 500


def test_a_saved_table_leaves_no_shuffle_files(spark):
    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffles()
    saved = Workspace(spark, "test").save(spark.range(1000).repartition(3), "rows")
    until = time.monotonic() + 20
    while (left := shuffles() - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left and saved.count() == 1000


def test_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_maximal_repeats_hold_all_occurrences():
    long, short = bytes(range(60, 120)), bytes(range(65, 117))
    pieces = [b"1" + long + b"2", b"3" + long + b"4", b"5" + short + b"6", b"7" * 55]
    found = {(n, tuple(sorted(zip(piece.tolist(), place.tolist())))) for piece, place, n in maximal_repeats(pieces)}
    assert {(60, ((0, 1), (1, 1))), (52, ((0, 6), (1, 6), (2, 1)))} <= found
    assert all(n >= LENGTH and len(places) > 1 for n, places in found)
    assert {n for n, places in found if places[0][0] < 3} == {60, 52}
