"""Join texts whose sets of word shingles have a high Jaccard similarity.

A size-aware join.  Shingles are ordered with the most common ones last.  Two similar sets must share
the first few shingles of that order: a small set is filed under every pair of them, a large one under
each of them, as an inverted list.  The size where one becomes cheaper than the other sets the
boundary.  The sets filed together are compared by compact sketches, which never rule out a similar
pair, then pairs by finer ones, and what is left is checked on the full sets.  Links are first sought as spanning trees, then
between the components these leave, so a large group of copies isn't expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.shingles import mix, shingle_sets
from salesmart.llm.workers import few, releasing
from salesmart.llm.workspace import Workspace

COMMON = 100_000  # most common shingles that go last in the order; it affects speed, never results
COMMON_SEEN = 3
BUFFER = 2_000_000
TREE_TURNS = 3  # searches for spanning trees, the last one through all lists; they affect speed only
CELL = 1024  # longer lists are split into pairs of cells
LEAST_BINS, MOST_BINS = 2048, 65536  # of the sketches in lists; they affect speed only
SLOTS = 1 << 21  # that wanted rows fall into; other texts mostly stay where they are, and no more slots than these are sent
AT_ONCE = 1024  # texts whose sets a task holds
FINE = 8  # bins per shingle of the sketches that pairs are compared by


@dataclass(frozen=True)
class Similarity:
    """Words per shingle and the least Jaccard similarity of a link, in percent."""
    words: int = 5
    percent: int = 80

    def loss(self, n: int) -> int:
        """Shingles that a set of size ``n`` can lack in a similar one."""
        return n + (-self.percent * n // 100)

    def may_differ_by(self, apart: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether similar sets with ``sizes`` shingles in all can have ``apart`` that only one of them holds."""
        return apart * (100 + self.percent) <= sizes * (100 - self.percent)

    def small_up_to(self, companions: float) -> int:
        """Largest size for which filing pairs costs no more than scanning and checking lists, where a
        shingle is met again in ``companions`` other sets."""
        n = 1
        while math.comb(self.loss(n + 1) + 2, 2) <= (self.loss(n + 1) + 1) * (1 + companions * (n + 1)):
            n += 1
            if n == 200:
                break
        return n


def _repeats(words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            shingle = np.concatenate(held)
            held.clear()
            shingle.sort()
            begins = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
            n, shingle = np.diff(begins, append=len(shingle)), shingle[begins]
            often = n >= COMMON_SEEN
            rows = {"shingle": np.append(shingle[often].view(np.int64), 0), "n": np.append(n[often], 0),
                    "seen": np.append(np.zeros(often.sum(), np.int64), n.sum()),
                    "again": np.append(np.zeros(often.sum(), np.int64), (n - 1).sum())}
            return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in rows.items()})

        held, size = [], 0
        for batch in batches:
            for _, shingles in shingle_sets(batch.column(0), words):
                held.append(shingles)
                size += len(shingles)
                if size >= BUFFER:
                    yield counted(held)
                    size = 0
        if size:
            yield counted(held)
    return count


def _sketch(shingles: np.ndarray, bits_each: int, most: int | None = None) -> bytes:
    """Whether an odd number of shingles falls into each bin, with a power of two as the number of bins.

    Two sets differ by at least as many shingles as their sketches have different bits.
    """
    bins = max(LEAST_BINS, 1 << (bits_each * len(shingles) - 1).bit_length()) if len(shingles) else LEAST_BINS
    bins = min(bins, most or bins)
    odd = np.bincount(((shingles >> np.uint64(20)) & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch that the same set has with fewer bins, ``words`` * 64."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def filing_keys(shingles: np.ndarray, similar: Similarity, small: int, common: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Keys under which a set is filed; similar but different sets share at least one.

    ``common`` holds the common shingles in order of value, ``rank`` their places, rarest first.
    """
    n = len(shingles)
    loss = similar.loss(n)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        place = np.where(common[at] == shingles, rank[at] + 1, 0)
        shingles = shingles[np.argsort(place, kind="stable")]
    keys = []
    if n <= small and n > 1:
        first = shingles[:loss + 2]
        i, j = np.triu_indices(len(first), 1)
        keys.append(mix(first[i] * np.uint64(3) + mix(first[j])))
    if n > small or n * 100 // similar.percent > small:
        keys.append(shingles[:loss + 1])
    return np.concatenate(keys) if keys else shingles[:0]


def _node(shingles: np.ndarray) -> int:
    """Hash of a whole set."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _entries(similar: Similarity, small: int, common: np.ndarray, rank: np.ndarray):
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few(batches, AT_ONCE):
            sizes, nodes, keys, sketches = [], [], [], []
            for _, shingles in shingle_sets(batch.column(1), similar.words):
                sizes.append(len(shingles))
                nodes.append(_node(shingles) if len(shingles) else None)
                keys.append(filing_keys(shingles, similar, small, common, rank).view(np.int64))
                sketches.append(_sketch(shingles, 1, MOST_BINS))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "text_hash": batch.column(2), "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64()),
                "keys": pa.array(keys, pa.list_(pa.int64())), "sketch": pa.array(sketches, pa.binary())})
    return enter


class _Filed:
    """Sets filed together in a list, with their sketches folded to each number of bins."""

    def __init__(self, number: int, members, similar: Similarity):
        self.node = np.array([m["node"] for m in members], dtype=np.int64)
        self.size = np.array([m["n_shingles"] for m in members], dtype=np.int64)
        self.component = np.array([m["component"] for m in members], dtype=np.int64)
        self.earlier = [{other for other in m["lists"].tolist() if other < number} for m in members]
        sketches = [np.frombuffer(m["sketch"], dtype=np.uint64) for m in members]
        self.words = np.array([len(s) for s in sketches])
        self.folded = {}
        for words in np.unique(self.words):
            wide = np.flatnonzero(self.words >= words)
            place = np.zeros(len(members), dtype=np.int64)
            place[wide] = np.arange(len(wide))
            self.folded[words] = place, np.array([_folded(sketches[i], words) for i in wide])
        self.similar = similar

    def close(self, i: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that can be similar to ``i``: sizes and sketches differ by no more than
        similar sets may differ."""
        others = others[self.similar.may_differ_by(np.abs(self.size[others] - self.size[i]), self.size[others] + self.size[i])]
        near = np.zeros(len(others), dtype=bool)
        shared = np.minimum(self.words[others], self.words[i])
        for words in np.unique(shared):
            at = np.flatnonzero(shared == words)
            place, sketches = self.folded[words]
            apart = np.bitwise_count(sketches[place[others[at]]] ^ sketches[place[i]]).sum(1, dtype=np.int64)
            near[at] = self.similar.may_differ_by(apart, self.size[others[at]] + self.size[i])
        return others[near]

    def tree(self) -> Iterator[tuple[int, int]]:
        """Pairs that can be similar and join the components to a spanning forest."""
        rest = np.argsort(self.node)
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                i = reached.pop()
                joined = self.component[rest] == self.component[i]
                reached.extend(rest[joined])
                rest = rest[~joined]
                found = self.close(i, rest)
                rest = np.setdiff1d(rest, found, assume_unique=True)
                reached.extend(found)
                yield from ((i, j) for j in found)

    def across(self) -> Iterator[tuple[int, int]]:
        """All pairs that can be similar and lie in different components."""
        for i in range(len(self.node) - 1):
            others = np.arange(i + 1, len(self.node))
            others = others[self.component[others] != self.component[i]]
            yield from ((i, j) for j in self.close(i, others))

    def first_met(self, pairs: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        """Those pairs that share no earlier list, so each pair comes from one list only.

        Trees stay whole: where a link is left out, the earlier list joins both ends in its own tree.
        """
        return ((i, j) for i, j in pairs if self.earlier[i].isdisjoint(self.earlier[j]))


def _lists(filed: DataFrame, cell: int = CELL) -> DataFrame:
    """The nodes filed (node, key) under each key that several share, long lists as pairs of cells.

    Only keys with over ``cell`` nodes are sent to all tasks, so no key's nodes meet before they are split.
    """
    long = filed.groupBy("key").count().filter(F.col("count") > cell).select(
        "key", F.ceil(F.col("count") / cell).cast("int").alias("cells"))
    split = filed.join(F.broadcast(long), "key", "left").withColumn("cells", F.coalesce("cells", F.lit(1)))
    split = (split.withColumn("cell", F.pmod(F.xxhash64("node"), F.col("cells")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, cells - 1)"))))
    return (split.groupBy("key", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"))
            .agg(F.sort_array(F.collect_set("node")).alias("nodes")).filter(F.size("nodes") > 1)
            .select("nodes").distinct())


def _candidates(lists: DataFrame, nodes: DataFrame, similar: Similarity, mode: str) -> DataFrame:
    """Different pairs (a, b) of sets that share a list and can be similar."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, members in zip(batch["list"], batch["members"]):
                filed = _Filed(number, members, similar)
                pairs = np.array(list(filed.first_met(getattr(filed, mode)())), dtype=np.int64).reshape(-1, 2)
                if len(pairs):
                    a, b = filed.node[pairs[:, 0]], filed.node[pairs[:, 1]]
                    yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    member = F.struct("node", "n_shingles", "sketch", "component", "lists")
    filed = (lists.select("list", F.explode("nodes").alias("node")).groupBy("node").agg(F.collect_list("list").alias("lists"))
             .join(nodes, "node").select(F.explode("lists").alias("list"), member.alias("member"))
             .groupBy("list").agg(F.collect_list("member").alias("members"), F.min("member.component").alias("low"),
                                  F.max("member.component").alias("high"))
             .filter("low < high").select("list", "members"))
    return filed.mapInPandas(releasing(compare), "a long, b long")


def _mixed(lists: DataFrame, parts: DataFrame) -> DataFrame:
    """Lists that hold sets of several components."""
    several = (lists.select("list", F.explode("nodes").alias("node")).join(parts, "node").groupBy("list")
               .agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high"))
    return lists.join(several.select("list"), "list", "left_semi")


def _with_hubs(lists: DataFrame, turn: int) -> DataFrame:
    """Each set in one of its lists only, and with them one set of each such list that others reach too.

    Sets that share most lists tend to pick the same one, so large groups are joined by few pairs.
    """
    order = F.xxhash64("list", F.lit(turn))
    picked = (lists.select("list", F.explode("nodes").alias("node"))
              .groupBy("node").agg(F.min_by("list", order).alias("list")).select("list", "node"))
    hubs = lists.join(picked.select("list").distinct(), "list", "left_semi").select(
        "list", F.get("nodes", F.pmod(order, F.size("nodes")).cast("int")).alias("node"))
    return picked.union(hubs).groupBy("list").agg(F.collect_set("node").alias("nodes"))


def _linked(pairs: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """Pairs whose full sets are similar enough; only those that fine sketches leave are sent with their sets."""
    @F.pandas_udf("boolean")
    def may_be_alike(left: pd.Series, right: pd.Series, sizes: pd.Series) -> pd.Series:
        def apart(x: bytes, y: bytes) -> int:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            words = min(len(x), len(y))
            return int(np.bitwise_count(_folded(x, words) ^ _folded(y, words)).sum(dtype=np.int64))
        differences = np.array([apart(x, y) for x, y in zip(left, right)], dtype=np.int64)
        return pd.Series(similar.may_differ_by(differences, sizes.to_numpy()))

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * common >= similar.percent * (len(x) + len(y) - common)
        return pd.Series([test(x, y) for x, y in zip(left, right)], dtype=bool)

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        left = sets.select(F.col("node").alias("a"), F.col(column).alias("left"), F.col("n").alias("n_left"))
        right = sets.select(F.col("node").alias("b"), F.col(column).alias("right"), F.col("n").alias("n_right"))
        return pairs.join(left, "a").join(right, "b")

    near = with_both(pairs, "fine").filter(may_be_alike("left", "right", F.col("n_left") + F.col("n_right")))
    return with_both(near.select("a", "b"), "shingles").filter(alike("left", "right")).select("a", "b")


def near_duplicate_groups(docs: DataFrame, similar: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that a chain of links reaches, the row's own included.  Equal
    sets are linked; a null text and one without words have no shingles and no links, and rows repeating
    a text are linked like any others.  An empty table gives no rows.  Other columns are not read.
    component_id is null only where no row of a group has a doc_id.
    """
    return _groups(docs, similar).select("doc_id", "n_shingles", "component_id")


def _groups(docs: DataFrame, similar: Similarity) -> DataFrame:
    """As above, with text_hash and part, which is the same for all rows of a group and null without shingles."""
    spark = docs.sparkSession
    work = Workspace(spark, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    repeats = work.save(docs.select("text").mapInArrow(
        releasing(_repeats(similar.words)), "shingle long, n long, seen long, again long"), "repeats")
    common_rows = (repeats.filter("n > 0").groupBy("shingle").agg(F.sum("n").alias("n"))
                   .orderBy(F.desc("n"), "shingle").limit(COMMON).collect())
    common = np.array([r.shingle for r in common_rows], dtype=np.int64).view(np.uint64)
    rank = np.arange(len(common), 0, -1)
    order = np.argsort(common)
    seen, again = repeats.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.coalesce(F.sum("again"), F.lit(0))).first()
    small = similar.small_up_to(again / max(seen, 1))

    entries = work.save(texts.mapInArrow(
        releasing(_entries(similar, small, common[order], rank[order])),
        "doc_id long, text_hash long, n_shingles long, node long, keys array<long>, sketch binary"), "entries")
    nodes = (entries.filter("node is not null").groupBy("node")
             .agg(F.first("keys").alias("keys")))
    lists = _lists(nodes.select("node", F.explode("keys").alias("key")))
    lists = work.save(lists.withColumn("list", F.monotonically_increasing_id()), "lists")
    known = (entries.filter("node is not null").groupBy("node")
             .agg(F.max(F.struct("doc_id", "text_hash")).alias("held_by"), F.first("n_shingles").alias("n_shingles"),
                  F.first("sketch").alias("sketch")))
    known = work.save(known.join(lists.select(F.explode("nodes").alias("node")).distinct(), "node"), "nodes")
    rows = work.save(entries.select("doc_id", "text_hash", "n_shingles", "node"), "rows")
    work.drop("entries")
    work.drop("repeats")

    parts, links = known.select("node", F.col("node").alias("component")), None
    for turn in range(TREE_TURNS + 1):
        mixed = work.save(_mixed(lists, parts), f"mixed-{turn}")
        if mixed.isEmpty():
            break
        compared = known.drop("held_by").join(parts, "node")
        if turn < TREE_TURNS:
            held = mixed if turn == TREE_TURNS - 1 else _with_hubs(mixed, turn)
            pairs = _candidates(held, compared, similar, "tree")
        else:
            pairs = _candidates(mixed, compared, similar, "across")
        pairs = work.save(pairs, f"pairs-{turn}")
        wanted = known.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
        wanted = work.save(wanted.select("node", "held_by.*"), f"wanted-{turn}")
        sets = work.save(_shingles_of(texts, wanted, similar), f"sets-{turn}")
        found = work.save(_linked(pairs, sets, similar), f"links-{turn}")
        for name in ("mixed", "pairs", "wanted", "sets"):
            work.drop(f"{name}-{turn}")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            parts = known.select("node").join(connected_components(links, work, f"parts-{turn}"), "node", "left").select(
                "node", F.coalesce("component", "node").alias("component"))
    grouped = rows.join(parts, "node", "left").withColumn(
        "part", F.coalesce("component", "node"))
    smallest = grouped.filter("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "part", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "part")


def _shingles_of(texts: DataFrame, wanted: DataFrame, similar: Similarity) -> DataFrame:
    """node, its full shingle set, their number and a fine sketch, for the wanted nodes, read again from a text of each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few(batches, AT_ONCE):
            sets = [(node, shingles) for node, (_, shingles) in zip(
                batch.column(0).to_pylist(), shingle_sets(batch.column(1), similar.words)) if _node(shingles) == node]
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in sets], pa.int64()),
                                              "n": pa.array([len(s) for _, s in sets], pa.int64()),
                                              "shingles": pa.array([s.tobytes() for _, s in sets], pa.binary()),
                                              "fine": pa.array([_sketch(s, FINE) for _, s in sets], pa.binary())})

    slot = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SLOTS))
    texts = texts.withColumn("slot", slot).join(F.broadcast(wanted.select(slot.alias("slot")).distinct()), "slot", "left_semi")
    same_row = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_hash"] == wanted["text_hash"])
    return (texts.join(wanted, same_row).select("node", "text")
            .mapInArrow(releasing(read), "node long, n long, shingles binary, fine binary").dropDuplicates(["node"]))


def one_of_each_group(docs: DataFrame, similar: Similarity = Similarity()) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of near duplicates only.

    A group without any doc_id keeps one row; rows without doc_id and shingles all stay.
    """
    groups = _groups(docs, similar)
    kept = docs.join(groups.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")
    unnamed = docs.filter("doc_id is null")
    if unnamed.isEmpty():
        return kept
    alone = groups.filter("doc_id is null and component_id is null")

    def of(hashes: DataFrame) -> DataFrame:
        return unnamed.join(hashes, F.xxhash64(unnamed["text"]) == hashes["kept_hash"], "left_semi")

    one = alone.filter("part is not null").groupBy("part").agg(F.min("text_hash").alias("kept_hash"))
    wordless = alone.filter("part is null").select(F.col("text_hash").alias("kept_hash"))
    return kept.unionByName(of(one).dropDuplicates(["text"])).unionByName(of(wordless))
