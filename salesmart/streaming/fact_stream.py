"""Streaming upkeep of the mart and of daily totals from the raw fact.

The raw fact is read as a Structured Streaming source.  Each micro-batch is
reduced to its grain (partial sums) and appended to a partitioned table as
changes, which readers see summed.  A late row adds a small file to its old
month and rewrites nothing; months with many changes are folded from time to
time.  No watermark is needed because nothing is kept in streaming state -
the table itself is the state.

Exactly-once: the commit of a batch records its number under the identity of
the stream, which Spark keeps in the checkpoint.  A batch that is recorded
already is skipped.  A stream that the table doesn't know - a new checkpoint,
also one at the path of an old one - would read the source from its start, so
it is refused on a table that holds rows unless the caller says how to go on
(``Takeover``).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_SINCE_YM
from ..functions.expr import before_day_start_utc, date_text, to_date, utc_date
from ..functions.rules import DeviceRules
from ..operators.build import (
    UNPIVOT_COLUMNS, BuildInputs, activation_unpivot, eligible_fact, mart_rows, model_dimension, unpivot_counts,
)
from ..schemas import FACT_SCHEMA, MART_SCHEMA
from ..sources.store import FileSystem, PartitionedTable

FOLD_AFTER = 24  # appended changes of a month before they are folded into one folder

DAILY_TOTALS_SCHEMA = T.StructType([
    T.StructField("proc_dt", T.StringType()), T.StructField("scrb_type", T.StringType()),
    T.StructField("total", T.LongType()), T.StructField("ontime", T.LongType()),
    T.StructField("late", T.LongType()), T.StructField("proc_month", T.StringType()),
])

LATE_ARRIVALS_SCHEMA = T.StructType([
    T.StructField("arrival_dt", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("closed_rows", T.LongType()), T.StructField("closed_months", T.LongType()),
    T.StructField("oldest_ym", T.StringType()), T.StructField("arrival_ym", T.StringType()),
])


def fact_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw fact folder as a stream of arriving Parquet files (declared schema)."""
    reader = spark.readStream.schema(FACT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


class Takeover(Enum):
    """What a stream with a new checkpoint does to a table that holds rows already."""

    REFUSE = "refuse"
    ADD = "add"             # its source holds only rows that the table has never seen
    START_OVER = "restart"  # its source holds everything: its first batch replaces the table


class UnknownStream(RuntimeError):
    """A new checkpoint on a table with rows: going on could lose rows or count them twice."""


def stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """Identity of the stream that a checkpoint belongs to; None before its first start."""
    fs = FileSystem(spark, checkpoint)
    path = f"{checkpoint.rstrip('/')}/metadata"
    return json.loads(fs.read_text(path))["id"] if fs.exists(path) else None


def _admitted(snap: dict, stream: str | None, takeover: Takeover) -> dict:
    """The snapshot that a stream builds on."""
    fed = snap.get("meta", {}).get("streams", {})
    if stream in fed or not (snap["partitions"] or snap.get("deltas")) or takeover is Takeover.ADD:
        return snap
    if takeover is Takeover.REFUSE:
        raise UnknownStream("the table holds rows, but not from this checkpoint; pass takeover=ADD if the source "
                            "has only new rows, or START_OVER if it has all of them")
    return {"version": snap["version"], "partitions": {}, "meta": {}}


def append_sums(table: PartitionedTable, delta: DataFrame, sums: Sequence[str], stream: str, batch_id: int,
                takeover: Takeover = Takeover.REFUSE, fold_after: int = FOLD_AFTER) -> None:
    """Add the sums of one batch to the table, once.

    ``delta`` has the table's columns.  Months with ``fold_after`` changes are folded into one folder.
    """
    def admit(latest: dict) -> tuple[dict, dict] | None:
        if batch_id <= latest.get("meta", {}).get("streams", {}).get(stream, -1):
            return None
        return _admitted(latest, stream, takeover), {"streams": {stream: batch_id}}

    if admit(table.snapshot()) is not None and table.append(delta, sums, admit) is not None:
        many = [v for v, d in table.snapshot().get("deltas", {}).items() if len(d) >= fold_after]
        if many:
            table.compact(many, changes=fold_after)


def _feed(stream: DataFrame, table: PartitionedTable, changes: Callable[[DataFrame], DataFrame], sums: Sequence[str],
          checkpoint: str, trigger: dict | None, takeover: Takeover):
    """Start a query that appends ``changes(batch)`` of every batch to the table."""
    spark = table.spark
    _admitted(table.snapshot(), stream_id(spark, checkpoint), takeover)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_sums(table, changes(batch), sums, stream_id(spark, checkpoint), batch_id, takeover)

    return _trigger(stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint), trigger).start()


def _trigger(writer, trigger: dict | None):
    """Default: process what has arrived, then stop (scheduled runs); pass e.g.
    ``{"processingTime": "5 minutes"}`` to keep the query running."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def mart_from_stream(spark: SparkSession, stream: DataFrame, inputs: BuildInputs, table: PartitionedTable,
                     checkpoint: str, since_ym: str = DEFAULT_SINCE_YM, trigger: dict | None = None,
                     takeover: Takeover = Takeover.REFUSE):
    """Start a query that keeps ``table`` equal to the batch mart build of everything consumed."""
    rules = DeviceRules.from_df(inputs.device_rules)
    dim = model_dimension(inputs).persist()

    def changes(batch: DataFrame) -> DataFrame:
        return mart_rows(activation_unpivot(batch, since_ym), dim, rules)

    return _feed(stream, table, changes, ["sales_cnt", "subscriber_cnt"], checkpoint, trigger, takeover)


def daily_totals_from_stream(spark: SparkSession, stream: DataFrame, table: PartitionedTable,
                             checkpoint: str, since_ym: str = DEFAULT_SINCE_YM, trigger: dict | None = None,
                             takeover: Takeover = Takeover.REFUSE):
    """Start a query keeping net sales per processing day and subscription type, on-time vs late."""
    def changes(batch: DataFrame) -> DataFrame:
        on_time = F.coalesce(before_day_start_utc("load_dtm", to_date("proc_dt"), 2), F.lit(False))
        return (_unpivot_with_load(batch, since_ym)
                .groupBy("proc_dt", "scrb_type")
                .agg(F.sum("cnt").cast("bigint").alias("total"),
                     F.sum(F.when(on_time, F.col("cnt")).otherwise(0)).cast("bigint").alias("ontime"))
                .withColumn("late", F.col("total") - F.col("ontime"))
                .withColumn("proc_month", F.substring("proc_dt", 1, 6)))

    return _feed(stream, table, changes, ["total", "ontime", "late"], checkpoint, trigger, takeover)


def late_arrivals_from_stream(stream: DataFrame, table: PartitionedTable, checkpoint: str,
                              since_ym: str = DEFAULT_SINCE_YM, trigger: dict | None = None):
    """Start a query that counts, per day of arrival, eligible rows of months that were over by then.

    Late corrections arrive for months, so no day is ever final: the counts stay in the stream's state,
    one row per day with its distinct months.  Each batch replaces the table by the whole state, so a
    repeated batch or a new checkpoint can't count a row twice.
    """
    arrived = utc_date("load_dtm")
    closed = F.when(F.col("proc_ym") < F.date_format(arrived, "yyyyMM"), F.col("proc_ym"))
    days = (eligible_fact(stream, since_ym)
            .groupBy(date_text(arrived).alias("arrival_dt"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(closed).alias("closed_rows"),
                 F.collect_set(closed).alias("months")))
    result = days.select("arrival_dt", "n_rows", "closed_rows", F.size("months").cast("bigint").alias("closed_months"),
                         F.array_min("months").alias("oldest_ym"), F.substring("arrival_dt", 1, 6).alias("arrival_ym"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace_partitions(batch, values=None)

    writer = result.writeStream.outputMode("complete").foreachBatch(on_batch)
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def _unpivot_with_load(batch: DataFrame, since_ym: str) -> DataFrame:
    return unpivot_counts(eligible_fact(batch, since_ym), keep=list(UNPIVOT_COLUMNS) + ["load_dtm"])


def open_late_arrivals(spark: SparkSession, root: str) -> PartitionedTable:
    """Table of late arrivals per day at ``root``, partitioned by month of arrival."""
    return PartitionedTable(spark, root, LATE_ARRIVALS_SCHEMA, "arrival_ym")


def open_daily_totals(spark: SparkSession, root: str) -> PartitionedTable:
    """Daily on-time / late totals table at ``root``, partitioned by processing month."""
    return PartitionedTable(spark, root, DAILY_TOTALS_SCHEMA, "proc_month")


def open_stream_mart(spark: SparkSession, root: str) -> PartitionedTable:
    """Mart table kept by the streaming job at ``root``, partitioned by month."""
    return PartitionedTable(spark, root, MART_SCHEMA, "exec_ym")
