"""Cut passages out of texts that an earlier text already holds.

Texts are cut into segments: runs of 50-byte strings that share the smallest hash of their short
substrings, which is the segment's key.  Equal strings have equal keys, so a repeat can only lie between
segments of one key.  A segment that an earlier text holds as it is goes as a whole, most of them before
the segments are dealt by key, so one that very many texts share doesn't crowd a task.  The segments that
are left under a key are compared by an enhanced suffix array: a stack scan over its common prefixes
gives the intervals of the prefix tree, and those whose occurrences differ in the byte before them are
the maximal repeats, each with all its occurrences.  Keys with very many segments are cut again, string
by string, and never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.shingles import mix
from salesmart.llm.workspace import Workspace

LENGTH = 50
GRAM = 16
SEGMENT = 2 * LENGTH - GRAM  # most bytes of a segment
BUCKET_BYTES = 1 << 20  # of segments; their suffixes take some fifty times that while they are sorted
TOGETHER = 500_000  # rows looked through for passages that earlier ones hold, before they are dealt by key
BUCKET_TEXT = 1 << 23  # bytes of text whose segments, some twenty bytes apart, are looked up together
CUT = "doc_id long, span long, key long, same long, busy boolean, held boolean"
PACKED = "bucket int, doc_id binary, span binary, key binary, same binary"
MET = "key long, same long, doc_id long, begin int, end int, gone boolean, crowded boolean"
BUSY_BIT, HELD_BIT = 60, 61  # of a packed span
SOME = 64  # one text in so many tells which keys are busy
BUSY = 100_000  # most busy keys that are dealt apart
CROWD = 5_000  # segments of a key beyond which it is cut again; both ways give the same spans


def _grams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` bytes from each place."""
    grams = np.zeros(len(data) - gram + 1, dtype=np.uint64)
    for i in range(gram):
        grams = grams * np.uint64(0x100000001B3) + data[i:i + len(grams)]
    return mix(grams)


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and end byte of the segments of a text."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = _grams(data, GRAM)
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    runs = np.diff(np.append(starts, len(least)))
    parts = -(-runs // wanted)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + nth * wanted
    ends = np.append(starts[1:], len(least)) + LENGTH - 1
    return least[starts].view(np.int64), starts, ends


def _held_before(doc_id: np.ndarray, key: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Whether a row with a smaller doc_id has both hashes too."""
    both = mix(key.view(np.uint64)) + same.view(np.uint64)
    order = np.lexsort((doc_id, both))
    starts = np.concatenate(([True], both[order][1:] != both[order][:-1]))
    first = np.empty_like(order)
    first[order] = order[starts][np.cumsum(starts) - 1]
    return (doc_id > doc_id[first]) & (key == key[first]) & (same == same[first])


def _together(parts: Iterator[dict[str, np.ndarray]], key: str, same: str) -> Iterator[pa.RecordBatch]:
    """Rows of many texts at once, with held: whether an earlier text among these has the same passage.

    Such a row is settled and dealt by its doc_id, so what very many texts share is spread out.
    """
    def joined(held: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        rows = {name: np.concatenate([p[name] for p in held]) for name in held[0]}
        held = _held_before(rows["doc_id"], rows[key], rows[same])
        rows |= {"held": held, key: np.where(held, rows["doc_id"], rows[key]), same: np.where(held, 0, rows[same])}
        return pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in rows.items()})

    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part["doc_id"])
        if size >= TOGETHER:
            yield joined(waiting)
            waiting, size = [], 0
    if size:
        yield joined(waiting)


def _cut(busy: np.ndarray):
    """Segments of texts; those of ``busy`` keys, given in order, are dealt by their whole content."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = text.as_py().encode()
                keys, starts, ends = segments(np.frombuffer(raw, dtype=np.uint8))
                same = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())),
                                   np.uint64, len(keys))
                apart = np.zeros(len(keys), dtype=bool)
                if len(busy):
                    apart = busy[np.minimum(np.searchsorted(busy, keys), len(busy) - 1)] == keys
                    keys = np.where(apart, mix(keys.view(np.uint64) + same).view(np.int64), keys)
                yield {"doc_id": np.full(len(keys), doc_id, np.int64), "span": starts << 8 | ends - starts,
                       "key": keys, "same": same.view(np.int64), "busy": apart}
    return lambda batches: _together(parts(batches), "key", "same")


def _busy_keys(texts: DataFrame, crowd: int) -> np.ndarray:
    """Keys that seem to have different segments in over ``crowd`` texts, by some of the texts; they affect speed only."""
    some = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SOME)) == 0)
    keys = (some.mapInArrow(_cut(np.empty(0, np.int64)), CUT).filter("not held").select("key", "doc_id").distinct().groupBy("key").count()
            .filter(F.col("count") > crowd / SOME).orderBy(F.desc("count"), "key").limit(BUSY).collect())
    return np.sort(np.array([r.key for r in keys], dtype=np.int64))


def _planes(column: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones: those that hardly change take little room once compressed."""
    return column.view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(packed: pa.ChunkedArray) -> np.ndarray:
    """Numbers of all rows of a packed column."""
    return np.concatenate([np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(np.int64)[:, 0] for p in packed.to_pylist()])


def _packed(cut, buckets: int):
    """Segments as ``cut`` gives them, in one row for all that go to the same bucket of keys."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
            rows["span"] = rows["span"] | rows["busy"].astype(np.int64) << BUSY_BIT | rows["held"].astype(np.int64) << HELD_BIT
            bucket = (rows["key"] % buckets).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            packed = {name: pa.array([_planes(part) for part in np.split(rows[name][order], starts[1:])], pa.binary())
                      for name in ("doc_id", "span", "key", "same")}
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[order][starts])} | packed)
    return pack


def _met(crowd: int):
    """Segments of a bucket that an earlier text holds (gone), or whose key has others to compare them with."""
    def met(bucket: pa.Table) -> pa.Table:
        key, same = _numbers(bucket["key"]), _numbers(bucket["same"])
        order = np.lexsort((same, key))
        key, same = key[order], same[order]
        doc_id, span = _numbers(bucket["doc_id"])[order], _numbers(bucket["span"])[order]
        busy, held = (span >> BUSY_BIT & 1).astype(bool), (span >> HELD_BIT & 1).astype(bool)
        new_key = np.concatenate(([True], key[1:] != key[:-1]))
        new_kind = new_key | np.concatenate(([True], same[1:] != same[:-1]))
        first = np.minimum.reduceat(doc_id, np.flatnonzero(new_kind))[np.cumsum(new_kind) - 1]
        keys, nth = np.flatnonzero(new_key), np.cumsum(new_key) - 1
        alike = np.add.reduceat(new_kind.astype(np.int64), keys)[nth] == 1
        crowded = busy | (np.add.reduceat((doc_id == first).astype(np.int64), keys)[nth] > crowd)
        gone = held | (doc_id > first)
        begin = (span & (1 << BUSY_BIT) - 1) >> 8
        rows = {"key": key, "same": same, "doc_id": doc_id, "begin": begin.astype(np.int32),
                "end": (begin + (span & 255)).astype(np.int32), "gone": gone, "crowded": crowded}
        kept = gone | busy | ~alike
        return pa.table({name: column[kept] for name, column in rows.items()})
    return met


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        for doc_id, text, wanted in zip(*(batch.column(i) for i in range(3))):
            raw, rows = text.as_py().encode(), pa.Table.from_struct_array(wanted.values)
            pieces = [raw[a:b] for a, b in zip(rows["begin"].to_pylist(), rows["end"].to_pylist())]
            yield from rows.select(["key", "same", "crowded", "begin"]).append_column(
                "doc_id", pa.array([doc_id.as_py()] * len(pieces), pa.int64())).append_column(
                "segment", pa.array(pieces, pa.binary())).combine_chunks().to_batches()


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 50-byte string of the segments, by its hash."""
    def parts() -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for doc_id, begin, raw in zip(*(batch.column(i).to_pylist() for i in range(3))):
                at = range(len(raw) - LENGTH + 1)
                yield {"high": np.array([xxhash.xxh3_64_intdigest(raw[i:i + LENGTH]) for i in at], np.uint64).view(np.int64),
                       "low": np.array([xxhash.xxh64_intdigest(raw[i:i + LENGTH]) for i in at], np.uint64).view(np.int64),
                       "doc_id": np.full(len(at), doc_id, np.int64), "begin": np.arange(begin, begin + len(at), dtype=np.int32)}
    return _together(parts(), "high", "low")


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """First and last place and prefix length of each interval of at least LENGTH common bytes;
    ``common`` holds the common prefix of each suffix with the one before it."""
    stack: list[tuple[int, int]] = []
    for i, n in enumerate([*common, 0]):
        opened = i - 1
        while stack and stack[-1][1] > n:
            opened, length = stack.pop()
            yield opened, i - 1, length
        if n >= LENGTH and (not stack or stack[-1][1] < n):
            stack.append((opened, n))


def maximal_repeats(pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Piece and place of all occurrences, and length, of each repeat of at least LENGTH bytes that can't
    be extended to either side without losing one of them."""
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces) + bytes(SEGMENT), dtype=np.uint8) + np.uint8(1)  # UTF-8 has no byte 255
    piece = np.repeat(np.arange(len(pieces)), sizes)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.flatnonzero(place <= sizes[piece] - LENGTH)
    grams = _grams(data, LENGTH // 2)
    _, same, count = np.unique(grams[starts] + mix(grams[starts + LENGTH // 2]), return_inverse=True, return_counts=True)
    starts = starts[count[same] > 1]  # the others have no common prefix of this length
    if not len(starts):
        return
    left = sizes[piece[starts]] - place[starts]
    suffixes = np.where(np.arange(SEGMENT) < left[:, None], np.lib.stride_tricks.sliding_window_view(data, SEGMENT)[starts], np.uint8(0))
    order = np.argsort(suffixes.view(f"S{SEGMENT}")[:, 0], kind="stable")
    suffixes, starts, left = suffixes[order], starts[order], left[order]
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(1), differ.argmax(1), SEGMENT)
    common = np.concatenate(([0], np.minimum(common, np.minimum(left[1:], left[:-1]))))
    before = np.where(place[starts] > 0, data[starts - 1], 0)
    changes = np.cumsum(np.concatenate(([True], (before[1:] != before[:-1]) | (before[1:] == 0))))
    near = np.flatnonzero((common >= LENGTH) | (np.append(common[1:], 0) >= LENGTH))
    for a, b, length in prefix_intervals(common[near].tolist()):
        a, b = near[a], near[b]
        if changes[b] > changes[a]:
            yield piece[starts[a:b + 1]], place[starts[a:b + 1]], length


def repeats(bucket: pd.DataFrame) -> pd.DataFrame:
    """Spans of a bucket's segments that an earlier text holds."""
    kinds = bucket.drop_duplicates(["key", "same"]).reset_index(drop=True)
    doc_id, found = kinds["doc_id"].to_numpy(), [np.empty((0, 3), np.int64)]
    for piece, place, length in maximal_repeats(kinds["segment"].tolist()):
        later = doc_id[piece] > doc_id[piece].min()
        found.append(np.column_stack((piece[later], place[later], place[later] + length)))
    spans = pd.DataFrame(np.concatenate(found), columns=["kind", "from", "to"])
    spans = spans.join(kinds[["key", "same"]], on="kind").merge(bucket[["key", "same", "doc_id", "begin"]], on=["key", "same"])
    return pd.DataFrame({"doc_id": spans["doc_id"], "begin": spans["begin"] + spans["from"], "end": spans["begin"] + spans["to"]})


def _repeated_spans(texts: DataFrame, work: Workspace, crowd: int) -> DataFrame:
    """doc_id, begin and end of spans that cover all bytes to remove; they may overlap."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    cut = _packed(_cut(_busy_keys(texts, crowd)), size // BUCKET_TEXT + 1)
    met = work.save(texts.mapInArrow(cut, PACKED).groupBy("bucket").applyInArrow(_met(crowd), MET), "segments")
    wanted = met.filter("not gone").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "same", "crowded", "begin", "end")).alias("wanted"))
    read = work.save(texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        _read, "key long, same long, crowded boolean, begin int, doc_id long, segment binary"), "read")

    compared = read.filter("not crowded")
    buckets = compared.agg(F.coalesce(F.sum(F.octet_length("segment")), F.lit(0))).first()[0] // BUCKET_BYTES + 1
    spans = "doc_id long, begin long, end long"
    compared = compared.groupBy(F.pmod("key", F.lit(buckets)).alias("bucket")).applyInPandas(repeats, spans)
    strings = read.filter("crowded").select("doc_id", "begin", "segment").mapInArrow(
        _strings, "high long, low long, doc_id long, begin int, held boolean")
    strings = strings.withColumn("first", F.min("doc_id").over(Window.partitionBy("high", "low"))).filter("held or doc_id > first")
    return (met.filter("gone").select("doc_id", "begin", "end").union(compared)
            .union(strings.select("doc_id", "begin", F.col("begin") + LENGTH)))


def without_repeated_passages(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) for every row of ``docs``.

    A byte goes if a 50-byte string that covers it also starts in a text with a smaller doc_id.  A null
    text counts as empty; texts under 50 bytes and rows without doc_id stay whole; rows that repeat a
    doc_id lose the spans found in any of them.  An empty table gives no rows.  Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    long_enough = texts.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    work = Workspace(docs.sparkSession, "repeated_passages")
    spans = work.save(_repeated_spans(long_enough, work, crowd).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans")), "spans")
    work.drop("segments")
    work.drop("read")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remaining(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for t, b, e in zip(text, begins, ends):
            raw, kept, reached, count = t.encode(), [], 0, 0
            for begin, end in zip(b, e) if b is not None else ():
                count += begin > reached or not count
                kept.append(raw[reached:begin])
                reached = max(reached, end)
            kept = b"".join([*kept, raw[reached:]])
            rows.append((len(raw), len(raw) - len(kept), count, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    found = texts.join(spans, "doc_id", "left").select(
        "doc_id", remaining("text", "spans.begin", "spans.end").alias("r"))
    return found.select("doc_id", "r.*")
