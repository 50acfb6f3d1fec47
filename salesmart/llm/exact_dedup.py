"""Exact deduplication of texts with keyed streaming state.

Every text is reduced to a digest record.  The records are read as a stream into state that is
keyed by digest, kept on disk (RocksDB) and never expires: per digest the row that stays, where
its content was read from, and how many rows share it.  Rows whose digest was seen before are
then compared byte by byte, so a digest collision splits a group instead of losing a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.workspace import Workspace

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # A run ends when its input does, so stores close after their task and leave only the shared copy.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256_of(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def digest_records(docs: DataFrame, digest: Callable[[Column], Column] = sha256_of) -> DataFrame:
    """One small record per row: digest of the whole text, identifier, row number, source file."""
    return docs.select(
        digest(F.coalesce("text", F.lit(""))).alias("digest"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row_no"),
        F.input_file_name().alias("location"))


def fold_into_state(records: DataFrame, work: Workspace, name: str = "groups") -> DataFrame:
    """Run a stream of digest records through the keyed state; returns one row per digest.

    ``records`` is a streaming DataFrame.  The state lives in the checkpoint below the shared
    folder: starting again with the same workspace goes on where the last run stopped.  A batch
    that is repeated after a failure overwrites its own output.
    """
    spark, out = work.spark, work.path(name)
    keyed = records.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("doc_id", "row_no", "location")).alias("stays"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes={batch_id}")

    with _settings(spark, STATE_CONF):
        (keyed.writeStream.outputMode("update").foreachBatch(write_changes)
            .option("checkpointLocation", work.path(f"{name}-state"))
            .trigger(availableNow=True).start().awaitTermination())
    changes = spark.read.schema(keyed.schema).parquet(f"{out}/changes=*")
    # A group only grows, so its latest state is the one with the most rows.
    latest = F.max(F.struct("group_size", "stays"))
    return changes.groupBy("digest").agg(latest.alias("g")).select("digest", "g.group_size", "g.stays.*")


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256_of) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text) whether it stays.

    Returns doc_id, keep_id, group_size, kept and digest, one row per input row.  A null text
    counts as empty.  Of equal texts the row with the largest doc_id stays, a null doc_id coming
    last; of repeated rows with that doc_id exactly one stays.  An empty table gives no rows.
    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "exact_dedup")
    records = work.save(digest_records(docs, digest), "records")
    if records.isEmpty():
        return _decisions(records.withColumns({"keep_id": F.col("doc_id"), "keep_row": F.col("row_no"),
                                               "group_size": F.lit(1).cast("long")}))
    stream = spark.readStream.schema(records.schema).parquet(work.path("records"))
    groups = fold_into_state(stream, work).select(
        "digest", "group_size", F.col("doc_id").alias("keep_id"), F.col("row_no").alias("keep_row"))
    members = work.save(records.select("digest", "doc_id", "row_no").join(groups, "digest"), "members")

    # Digest seen before: compare whole texts.  Equal texts collapse before the shuffle.
    again = members.filter("group_size > 1").select("digest", F.col("doc_id").alias("id")).distinct()
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(again, F.col("doc_id").eqNullSafe(F.col("id")))
             .filter(digest(F.col("text")) == F.col("digest")))
    contents = work.save(texts.groupBy("digest", "text").agg(
        F.count(F.lit(1)).alias("text_size"), F.max("doc_id").alias("text_keep_id")), "contents")
    mixed = contents.groupBy("digest").count().filter("count > 1").select("digest")
    if mixed.isEmpty():
        return _decisions(members)
    return _decisions(members.join(mixed, "digest", "left_anti").unionByName(
        _split_by_text(docs, members, contents.join(mixed, "digest"))))


def _split_by_text(docs: DataFrame, members: DataFrame, contents: DataFrame) -> DataFrame:
    """Members of digests that several texts share, each under the row its own text keeps."""
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    own = (members.join(contents.select("digest").distinct(), "digest", "left_semi")
           .join(texts, F.col("doc_id").eqNullSafe(F.col("id")))
           .join(contents, ["digest", "text"]))
    keep = (own.filter(F.col("doc_id").eqNullSafe(F.col("text_keep_id")))
            .groupBy("digest", "text").agg(F.max("row_no").alias("text_keep_row")))
    return own.join(keep, ["digest", "text"]).select(
        "digest", "doc_id", "row_no", F.col("text_size").alias("group_size"),
        F.col("text_keep_id").alias("keep_id"), F.col("text_keep_row").alias("keep_row"))


def _decisions(members: DataFrame) -> DataFrame:
    return members.select("doc_id", "keep_id", "group_size",
                          (F.col("row_no") == F.col("keep_row")).alias("kept"), "digest")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, whatever their names."""
    kept = duplicate_groups(docs).filter("kept").select(F.col("doc_id").alias("kept_id"))
    return (docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
