"""Exact search for the highest inner products by histogram selection.

All scores of a query are counted into a coarse histogram that is summed over the whole table.  The
bin that holds the k-th highest score becomes the range of the next, finer histogram, until the k-th
score is known exactly.  Then only scores above it and the first rows at it leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.workspace import Workspace

BINS = 256
QUERY_BLOCK = 512
ROW_BLOCK = 8192
SCALE = 1024


def integer_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and v, the components as floor(1024 x); vectors with null or non-finite ones are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v")))


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows packed into blocks of about ``size`` by a hash of their id, one row per block and width."""
    count = rows.count() // size + 1
    packed = (rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(name), F.size("v").alias("width"))
              .agg(F.collect_list(F.struct("vec_id", "v")).alias(f"{name}_rows")))
    return packed, count


def _matrix(rows) -> tuple[np.ndarray, np.ndarray]:
    ids = np.array([r["vec_id"] for r in rows], dtype=np.int64)
    return ids, np.array([np.asarray(r["v"], dtype=np.float64) for r in rows])


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and their exact scores; a query is no candidate of its own."""
    queries, q = _matrix(row["query_rows"])
    vectors, v = _matrix(row["part_rows"])
    scores = q @ v.T  # whole numbers far below 2**53, so exact
    scores[queries[:, None] == vectors[None, :]] = -np.inf
    return queries, vectors, scores


def top_scores(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other rows.

    ``rows`` and ``queries`` have vec_id and embedding; vectors are compared with those of their own
    width.  Ties go to the smaller vec_id.  Vectors that are null, or hold null or non-finite
    components, take no part; a query without candidates gives no rows.  Repeated rows count each.
    Returns query_id, rank (from 1), vec_id and score.
    """
    work = Workspace(rows.sparkSession, "vector_search")
    parts, _ = _blocks(work.save(integer_vectors(rows), "rows"), ROW_BLOCK, "part")
    asked, _ = _blocks(work.save(integer_vectors(queries), "queries"), QUERY_BLOCK, "query")
    parts, asked = work.save(parts, "parts"), work.save(asked, "asked")
    # Every query block meets every block of the table: the stated queries against all rows.
    pairs = work.save(parts.select("part", "width").join(asked.select("query", "width"), "width"), "pairs")

    def paired() -> DataFrame:
        return (pairs.join(parts, ["part", "width"]).join(asked, ["query", "width"])
                .select("query", "width", "query_rows", "part_rows"))

    def outer_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                ids, _, scores = _scores(row)
                real = np.isfinite(scores)
                some = real.any(axis=1)
                yield pd.DataFrame({"query_id": ids, "width": row["width"], "low": np.where(real, scores, np.inf).min(axis=1),
                                    "high": scores.max(axis=1), "n": real.sum(axis=1)})[some]

    ranges = work.save(
        paired().mapInPandas(outer_range, "query_id long, width int, low double, high double, n long")
        .groupBy("query_id", "width").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
        .select("query_id", "width", "low", "high", F.least("n", F.lit(k)).alias("wanted")), "range-0")
    turn = 0
    while not ranges.filter("low < high").isEmpty():
        turn += 1
        ranges = work.save(_refined(paired(), ranges), f"range-{turn}")
    return _winners(paired(), ranges, k)


def _with_ranges(pairs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Attach to each query block the current score range of its queries."""
    asked = pairs.select("query", "width", F.explode("query_rows.vec_id").alias("query_id")).distinct()
    known = (asked.join(ranges, ["query_id", "width"]).groupBy("query", "width")
             .agg(F.collect_list(F.struct("query_id", "low", "high")).alias("ranges")))
    return pairs.join(known, ["query", "width"])


def _bounds(row: dict, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known = {r["query_id"]: (r["low"], r["high"]) for r in row["ranges"]}
    bounds = np.array([known.get(i, (np.inf, np.inf)) for i in ids.tolist()])
    return bounds[:, :1], bounds[:, 1:]


def _refined(pairs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Narrow every query's range to the histogram bin that holds its k-th highest score."""
    def histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                ids, _, scores = _scores(row)
                low, high = _bounds(row, ids)
                step = np.maximum(np.ceil((high - low + 1) / BINS), 1)
                inside = (scores >= low) & (scores <= high) & (low < high)
                query, column = np.nonzero(inside)
                bins = ((scores[query, column] - low[query, 0]) // step[query, 0]).astype(np.int64)
                cells, counts = np.unique(query * BINS + bins, return_counts=True)
                yield pd.DataFrame({"query_id": ids[cells // BINS], "width": row["width"], "bin": cells % BINS, "n": counts})

    counted = (_with_ranges(pairs, ranges.filter("low < high"))
               .mapInPandas(histograms, "query_id long, width int, bin long, n long")
               .groupBy("query_id", "width", "bin").agg(F.sum("n").alias("n")))
    down = Window.partitionBy("query_id", "width").orderBy(F.desc("bin"))
    step = F.greatest(F.ceil((F.col("high") - F.col("low") + 1) / BINS), F.lit(1)).cast("double")
    found = (counted.withColumn("above", F.sum("n").over(down) - F.col("n"))
             .join(ranges, ["query_id", "width"])
             .filter((F.col("above") < F.col("wanted")) & (F.col("above") + F.col("n") >= F.col("wanted")))
             .withColumn("from", F.col("low") + F.col("bin") * step)
             .select("query_id", "width", F.col("from").alias("low"),
                     F.least(F.col("from") + step - 1, "high").alias("high"),
                     (F.col("wanted") - F.col("above")).alias("wanted")))
    return found.unionByName(ranges.filter("low >= high"))


def _winners(pairs: DataFrame, ranges: DataFrame, k: int) -> DataFrame:
    """Scores above the k-th one and, at it, the smallest ids; a task sends at most k rows of a query."""
    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                ids, vectors, scores = _scores(row)
                low, _ = _bounds(row, ids)
                for i in np.flatnonzero((scores >= low).any(axis=1)):
                    hits = np.flatnonzero(scores[i] >= low[i])
                    hits = hits[np.lexsort((vectors[hits], -scores[i, hits]))][:k]
                    yield pd.DataFrame({"query_id": ids[i], "vec_id": vectors[hits], "score": scores[i, hits].astype(np.int64)})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (_with_ranges(pairs, ranges).mapInPandas(select, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
