"""Merkle manifest of a corpus: one root digest, and for every row a proof that it belongs to it.

The rows of a source are the leaves of its tree, in order of doc_id; the roots of these trees are the
leaves of one tree over all sources.  A node is the digest of up to three neighbours below it.

Leaves are hashed in blocks that form whole subtrees, so a task never holds more than one block.  To
prove its leaves, a block lacks only few nodes of the rest: it names the least set of coordinates that
all its leaves need together (an octopus proof), one join fetches them for all blocks, and the block
derives what lies between and expands it into one proof for each leaf.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.workspace import Workspace

FANOUT = 3
BLOCK_LEVELS = 7
BLOCK = FANOUT ** BLOCK_LEVELS
SOURCES = -1  # number of the tree over all sources

ROW_VALUES = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_NODES = pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("width", pa.int64()),
                    ("digest", pa.string())])
_WANTED = pa.list_(pa.struct([("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64())]))
_BLOCKS = _NODES.append(pa.field("block", pa.int64())).append(pa.field("wanted", _WANTED))


def row_digest(*values: Column) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and its text, or '-' for null."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """Root that a leaf digest leads to by its proof."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


# --- one block -----------------------------------------------------------------------------------

def _above(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(digests), FANOUT)]


def subtree(digests: list[str], place: int, width: int) -> Iterator[tuple[int, int, int, list[str]]]:
    """Levels of the subtree over neighbouring nodes, themselves first, up to a block's height or the root.

    Each comes as its height, the place of its first node, the number of nodes that the whole tree
    has on that level, and its digests.
    """
    yield 0, place, width, digests
    for height in range(1, BLOCK_LEVELS + 1):
        if width == 1:
            return
        digests, place, width = _above(digests), place // FANOUT, -(-width // FANOUT)
        yield height, place, width, digests


def missing_nodes(places: Iterable[int], width: int) -> list[tuple[int, int]]:
    """Least set of nodes (level, place) that, with the leaves at ``places``, gives the root and all
    their proofs."""
    known, level, missing = set(places), 0, []
    while width > 1:
        runs = {p // FANOUT for p in known}
        missing += sorted((level, p) for r in runs for p in range(r * FANOUT, min(r * FANOUT + FANOUT, width))
                          if p not in known)
        known, level, width = runs, level + 1, -(-width // FANOUT)
    return missing


def expand(leaves: dict[int, str], fetched: dict[tuple[int, int], str], width: int) -> tuple[str, dict[int, list[dict]]]:
    """Root over ``leaves`` and the fetched nodes, and the proof of each leaf from the bottom up."""
    levels, own, level = [], dict(leaves), 0
    while width > 1:
        nodes = own | {p: d for (at, p), d in fetched.items() if at == level}
        levels.append((own, nodes))
        runs = {p // FANOUT: range(p // FANOUT * FANOUT, min(p // FANOUT * FANOUT + FANOUT, width)) for p in own}
        own = {r: sha256("".join(nodes[p] for p in run).encode()).hexdigest() for r, run in runs.items()}
        level, width = level + 1, -(-width // FANOUT)
    [root] = own.values()
    proofs: dict[int, list[dict]] = {0: []}
    for own, nodes in reversed(levels):
        proofs = {p: [{"before": "".join(nodes[q] for q in range(p // FANOUT * FANOUT, p)),
                       "after": "".join(nodes[q] for q in range(p + 1, p // FANOUT * FANOUT + FANOUT) if q in nodes)},
                      *proofs[p // FANOUT]] for p in own}
    return root, proofs


# --- all blocks ----------------------------------------------------------------------------------

def _before(order: str, *within: str) -> Column:
    """Sum of n over the earlier rows."""
    rows = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(rows), F.lit(0))


def _placed(leaves: DataFrame, work: Workspace) -> DataFrame:
    """Rows with the number of their tree, its width, their place in it, and the number of trees.

    Rows are sorted over all tasks; then only the number of rows that each task holds of each source
    is summed up, so no source has to fit a task.
    """
    order = ["row.source", "row.doc_id", "row.leaf"]
    ordered = work.save(leaves.select(F.struct("*").alias("row")).repartitionByRange(*order)
                        .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33)
    runs = ordered.groupBy(F.col("row.source").alias("source"), part.alias("part")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    runs = runs.select("source", "part", "first", "n", _before("part", "source").alias("earlier"))
    sources = (runs.groupBy("source").agg(F.min("first").alias("begin"), F.sum("n").alias("width"))
               .withColumn("begins_in", F.shiftright("begin", 33)))
    parts = sources.groupBy("begins_in").agg(F.count(F.lit(1)).alias("n")).select(
        "begins_in", _before("begins_in").alias("trees_before"), F.sum("n").over(Window.partitionBy()).alias("trees"))
    nth = F.row_number().over(Window.partitionBy("begins_in").orderBy("begin")) - 1
    sources = sources.join(parts, "begins_in").select(
        F.col("source").alias("of"), "width", "trees", (F.col("trees_before") + nth).alias("tree"))
    runs = work.save(runs.join(sources, F.col("source").eqNullSafe(F.col("of"))), "runs")
    return (ordered.join(runs.drop("n", "of"), (part == F.col("part")) & F.col("row.source").eqNullSafe(F.col("source")))
            .select("row", "tree", "width", "trees", (F.col("earlier") + F.col("at") - F.col("first")).alias("place"))
            .withColumn("block", F.floor(F.col("place") / BLOCK)))


def _hash_block(block: pa.Table) -> pa.Table:
    """Top node of a block of leaves, and what the block lacks to prove them."""
    block = block.sort_by("place")
    tree, width, trees, first = (block[c][0].as_py() for c in ("tree", "width", "trees", "place"))
    *_, (level, place, wide, [top]) = subtree(block["leaf"].to_pylist(), first, width)
    wanted = [(tree, *n) for n in missing_nodes(block["place"].to_pylist(), width)]
    wanted += [(SOURCES, *n) for n in missing_nodes([tree], trees)]
    row = {"tree": tree, "level": level, "place": place, "width": wide, "digest": top, "block": first // BLOCK,
           "wanted": [dict(zip(("tree", "level", "place"), w)) for w in wanted]}
    return pa.Table.from_pylist([row], _BLOCKS)


def _hash_nodes(nodes: pa.Table) -> pa.Table:
    """All nodes above up to a block of neighbouring ones."""
    nodes = nodes.sort_by("place")
    tree, level, width, first = (nodes[c][0].as_py() for c in ("tree", "level", "width", "place"))
    above = list(subtree(nodes["digest"].to_pylist(), first, width))[1:]
    return pa.Table.from_pylist([{"tree": tree, "level": level + height, "place": place + i, "width": wide, "digest": d}
                                 for height, place, wide, digests in above for i, d in enumerate(digests)], _NODES)


_NODE_TYPE = "tree long, level int, place long, width long, digest string"


def _with_upper_nodes(nodes: DataFrame, level: int, work: Workspace, name: str) -> DataFrame:
    """``nodes`` of one level with everything above them, a block's height at a time."""
    below, most, tiers = nodes, nodes.agg(F.max("width")).first()[0] or 1, [nodes]
    while most > 1:
        below = below.filter((F.col("level") == level) & (F.col("width") > 1))
        tiers.append(work.save(below.groupBy("tree", F.floor(F.col("place") / BLOCK)).applyInArrow(
            _hash_nodes, _NODE_TYPE), f"{name}-{len(tiers)}"))
        below, level, most = tiers[-1], level + BLOCK_LEVELS, -(-most // BLOCK)
    while len(tiers) > 1:
        tiers.append(tiers.pop().unionByName(tiers.pop()))
    return tiers[0]


def _prove_block(block: pa.Table, fetched: pa.Table) -> pa.Table:
    tree, width, trees = (block[c][0].as_py() for c in ("tree", "width", "trees"))
    got: dict[bool, dict[tuple[int, int], str]] = {False: {}, True: {}}
    for n in fetched.select(["tree", "level", "place", "digest"]).to_pylist():
        got[n["tree"] == SOURCES][n["level"], n["place"]] = n["digest"]
    places = block["place"].to_pylist()
    subroot, proofs = expand(dict(zip(places, block["leaf"].to_pylist())), got[False], width)
    root, above = expand({tree: subroot}, got[True], trees)
    steps = pa.array([proofs[p] + above[tree] for p in places], _STEPS)
    return pa.table({"row": block["row"], "subroot": pa.array([subroot] * len(places)),
                     "root": pa.array([root] * len(places)), "steps": steps})


def with_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` with subroot (root of the row's source), root and steps (the proof).

    ``leaves`` has source, doc_id and leaf, the row's digest.  A null source is a source of its own and
    comes first, as does a null doc_id within its source; rows that repeat a doc_id follow each other by
    digest.  Steps hold the neighbours' digests before and after the node on each level, from the leaf
    up.  All other columns travel along, so keep them small; columns named subroot, root or steps are
    replaced.  An empty table gives no rows.
    """
    work = Workspace(leaves.sparkSession, "dataset_manifest")
    carried = leaves.drop("subroot", "root", "steps")
    rows = _placed(carried, work)
    thin = rows.select("tree", "block", "width", "trees", "place", F.col("row.leaf").alias("leaf"))
    blocks = work.save(thin.groupBy("tree", "block").applyInArrow(
        _hash_block, _NODE_TYPE + ", block long, wanted array<struct<tree:long,level:int,place:long>>"), "blocks")
    nodes = _with_upper_nodes(blocks.select(*_NODES.names), BLOCK_LEVELS, work, "nodes")
    trees = thin.select("trees").first()
    subroots = nodes.filter("width = 1").select(
        F.lit(SOURCES).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
        F.lit(trees[0] if trees else 0).cast("long").alias("width"), "digest")
    known = nodes.unionByName(_with_upper_nodes(subroots, 0, work, "sources"))
    wanted = blocks.select(F.col("tree").alias("for_tree"), F.col("block").alias("for_block"), F.inline("wanted"))
    fetched = wanted.join(known.drop("width"), ["tree", "level", "place"])
    proved = rows.select("tree", "block", "width", "trees", "place", F.col("row.leaf").alias("leaf"), "row") \
        .groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "for_block")).applyInArrow(
            _prove_block, f"row {carried.select(F.struct('*').alias('row')).schema['row'].dataType.simpleString()}, "
                          f"subroot string, root string, steps {STEPS}")
    return proved.select("row.*", "subroot", "root", "steps")
