"""Company overview blocks: KPIs, group and subscription shares, HQ grid, daily series, comparison.

Each block is one grouped aggregation of the (already small) period rows
plus windows over the aggregated result; none scans the data per HQ or per
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ALL, COMPARE_MODES, SCRB_ORDER, SIM_ONLY_GROUP
from ..functions.expr import any_of, canonical_rank, delta_pct, pct
from .calendar import compare_window
from .context import ReportFrame, attach_row, group_rank, in_period, shared_small

def _total() -> Window:
    return Window.partitionBy()


def kpi_total(rf: ReportFrame) -> DataFrame:
    """Period bounds and total net sales of the period (0 when empty)."""
    return rf.P.agg(F.coalesce(F.sum("sales_cnt"), F.lit(0)).cast("bigint").alias("total_sales")).select(
        F.lit(rf.start).cast("string").alias("period_start"),
        F.lit(rf.end).cast("string").alias("period_end"),
        "total_sales")


def by_group(rf: ReportFrame) -> DataFrame:
    """Sales and company share per axis group, ranked (ties in canonical group order)."""
    agg = rf.P.groupBy("device_group").agg(F.sum("sales_cnt").cast("bigint").alias("s"))
    rows = (rf.group_axis.join(agg, "device_group", "left")
                         .withColumn("sales", F.coalesce("s", F.lit(0)).cast("bigint")))
    order = Window.orderBy(F.col("sales").desc(), group_rank(), F.col("device_group"))
    return rows.select(
        "device_group", "sales",
        pct("sales", F.sum("sales").over(_total())).alias("share"),
        (F.col("device_group") == F.lit(SIM_ONLY_GROUP)).alias("is_sim_only"),
        F.row_number().over(order).cast("int").alias("rank"))


def top3_groups(rf: ReportFrame) -> DataFrame:
    """The three best-selling groups of the period (fewer when the axis is shorter)."""
    return by_group(rf).where(F.col("rank") <= 3).select("device_group", "sales", "share", "rank")


def hq_group_stacked(rf: ReportFrame) -> DataFrame:
    """Zero-filled HQ x group grid with each HQ's total."""
    return rf.cells.select(
        "hq", "device_group", "sales",
        F.sum("sales").over(Window.partitionBy("hq")).cast("bigint").alias("hq_total"))


def by_subscription(rf: ReportFrame) -> DataFrame:
    """Sales and share per subscription type present in the period, ranked."""
    agg = rf.P.groupBy("scrb_type").agg(F.sum("sales_cnt").cast("bigint").alias("sales"))
    order = Window.orderBy(F.col("sales").desc(), canonical_rank("scrb_type", SCRB_ORDER), F.col("scrb_type"))
    return agg.select(
        "scrb_type", "sales",
        pct("sales", F.sum("sales").over(_total())).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"))


def daily_series(rf: ReportFrame) -> DataFrame:
    """Company sales per kept day of the chart window."""
    ws, we = rf.chart_window or (None, None)
    return rf.chart_days().select(
        "exec_dt", "sales",
        F.lit(ws).cast("string").alias("wstart"), F.lit(we).cast("string").alias("wend"))


def daily_series_by_hq(rf: ReportFrame, hq: str | None = None) -> DataFrame:
    """Sales of each HQ, or of one, on every day that the company series shows, 0 where it has none."""
    hqs = rf.hq_axis if hq is None else rf.hq_axis.where(F.col("hq") == hq)
    sold = rf.chart_cells.groupBy("hq", "exec_dt").agg(F.sum("sales").alias("s"))
    days = rf.chart_days().agg(F.collect_set("exec_dt").alias("days"))
    grid = attach_row(hqs, days).select("hq", F.explode("days").alias("exec_dt"))
    return grid.join(sold, ["hq", "exec_dt"], "left").select(
        "hq", "exec_dt", F.coalesce("s", F.lit(0)).cast("bigint").alias("sales"))


def daily_group_series(rf: ReportFrame) -> DataFrame:
    """Per day, group and scope ('__ALL__' or an HQ): zero-filled sales over the chart days."""
    days = rf.chart_days().select("exec_dt")
    scopes = F.array_union(F.array(F.lit(ALL)), F.col("hqs"))
    grid = (attach_row(days, rf.axes)
            .select("exec_dt", F.explode(scopes).alias("scope"), "groups")
            .select("scope", "exec_dt", F.explode("groups").alias("device_group")))
    per_hq = rf.chart_cells
    company = (per_hq.groupBy("exec_dt", "device_group")
                     .agg(F.sum("sales").cast("bigint").alias("sales"))
                     .withColumn("hq", F.lit(ALL)))
    cells = per_hq.unionByName(company).withColumnRenamed("hq", "scope")
    return (grid.join(cells, ["scope", "exec_dt", "device_group"], "left")
                .select("scope", "exec_dt", "device_group",
                        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales")))


def compare_cells(rf: ReportFrame) -> DataFrame | None:
    """Current and comparison sales per (hq, group, scrb_type); None without a comparison."""
    return rf.compare_cells


def _deltas(cur: str, cmp: str) -> list[Column]:
    """Current and comparison sales, missing ones as 0, with their difference."""
    c, m = (F.coalesce(F.col(x), F.lit(0)).cast("bigint") for x in (cur, cmp))
    return [c.alias("cur_sales"), m.alias("cmp_sales"), (c - m).alias("delta_abs"), delta_pct(c, m).alias("delta_pct")]


def _delta_rows(df: DataFrame, dim: str) -> DataFrame:
    return df.select(
        F.lit(dim).alias("dim"), F.col("value").cast("string").alias("value"),
        F.coalesce("cur", F.lit(0)).cast("bigint").alias("cur_sales"),
        F.coalesce("cmp", F.lit(0)).cast("bigint").alias("cmp_sales"),
    ).withColumn("delta_abs", (F.col("cur_sales") - F.col("cmp_sales")).cast("bigint")) \
     .withColumn("delta_pct", delta_pct("cur_sales", "cmp_sales"))


def hq_group_compare(rf: ReportFrame) -> DataFrame:
    """Period vs comparison window for every HQ and device group, cells without sales included."""
    cells = compare_cells(rf)
    if cells is None:
        return rf.P.sparkSession.createDataFrame(
            [], "hq string, device_group string, cur_sales bigint, cmp_sales bigint, delta_abs bigint, delta_pct double")
    sums = cells.groupBy("hq", "device_group").agg(F.sum("cur").alias("cur"), F.sum("cmp").alias("cmp"))
    rows = rf.grid.join(sums, ["hq", "device_group"], "left").select("*", *_deltas("cur", "cmp"))
    return rows.drop("cur", "cmp")


def report_compare_modes(rf: ReportFrame) -> DataFrame:
    """The rows of ``overview_compare`` under every comparison mode, from one pass over the data.

    The windows overlap, so each cell carries one sum per mode; the modes become rows afterwards.
    """
    p = rf.params
    windows = {} if rf.start is None else {
        m: compare_window(rf.op_days, m, rf.start, rf.end, p.custom_start, p.custom_end) for m in COMPARE_MODES}
    windows = {m: w for m, w in windows.items() if w is not None}
    columns = ("mode string, dim string, value string, cmp_start string, cmp_end string, cur_sales bigint, "
               "cmp_sales bigint, delta_abs bigint, delta_pct double")
    if not windows:
        return rf.P.sparkSession.createDataFrame([], columns)
    current = in_period(rf.start, rf.end)
    within = {m: in_period(*w) for m, w in windows.items()}
    cells = shared_small(
        rf.F.where(any_of([current, *within.values()]))
            .groupBy("hq", "device_group", "scrb_type")
            .agg(F.sum(F.when(current, F.col("sales_cnt"))).alias("cur"),
                 *[F.sum(F.when(w, F.col("sales_cnt"))).alias(m) for m, w in within.items()]))
    modes = F.array(*[F.struct(F.lit(m).alias("mode"), F.lit(w[0]).alias("cmp_start"), F.lit(w[1]).alias("cmp_end"))
                      for m, w in windows.items()])
    per_mode = cells.select("*", F.inline(F.array(*[F.struct(F.lit(m).alias("mode"), F.col(m).alias("cmp"))
                                                     for m in windows])))

    def rows(dim: str, values: Column, per: str | None) -> DataFrame:
        keys = ["mode"] if per is None else ["mode", "value"]
        sums = (per_mode if per is None else per_mode.withColumn("value", F.col(per))).groupBy(*keys).agg(
            F.sum("cur").alias("cur"), F.sum("cmp").alias("cmp"))
        axis = rf.axes.select(values.alias("value"), modes.alias("modes")).select("value", F.inline("modes"))
        return axis.join(sums, keys, "left").select("mode", F.lit(dim).alias("dim"), "value", "cmp_start", "cmp_end",
                                                 *_deltas("cur", "cmp"))

    # Subscription types have no axis: those of the period count.
    sold = cells.where(F.col("cur").isNotNull()).agg(F.collect_set("scrb_type").alias("sold"))
    types = sold.select(F.explode("sold").alias("value"), modes.alias("modes")).select("value", F.inline("modes"))
    by_type = per_mode.groupBy("mode", F.col("scrb_type").alias("value")).agg(
        F.sum("cur").alias("cur"), F.sum("cmp").alias("cmp"))
    scrb = types.join(by_type, ["mode", "value"]).select(
        "mode", F.lit("scrb").alias("dim"), "value", "cmp_start", "cmp_end", *_deltas("cur", "cmp"))
    return (rows("total", F.lit(ALL), None).unionByName(rows("group", F.explode("groups"), "device_group"))
            .unionByName(rows("hq", F.explode("hqs"), "hq")).unionByName(scrb))


def overview_compare(rf: ReportFrame) -> DataFrame:
    """Period vs comparison window: total, per group, per HQ, per subscription type."""
    cells = compare_cells(rf)
    schema = "dim string, value string, cur_sales bigint, cmp_sales bigint, delta_abs bigint, delta_pct double"
    if cells is None:
        return rf.P.sparkSession.createDataFrame([], schema)
    sums = [F.sum("cur").alias("cur"), F.sum("cmp").alias("cmp")]
    total = cells.agg(*sums).withColumn("value", F.lit(ALL))
    groups = rf.group_axis.join(cells.groupBy("device_group").agg(*sums), "device_group", "left") \
                          .withColumnRenamed("device_group", "value")
    hqs = rf.hq_axis.join(cells.groupBy("hq").agg(*sums), "hq", "left").withColumnRenamed("hq", "value")
    scrb = (cells.groupBy("scrb_type").agg(*sums, F.sum("cur_rows").alias("n"))
                 .where(F.col("n") > 0).drop("n").withColumnRenamed("scrb_type", "value"))
    return (_delta_rows(total, "total").unionByName(_delta_rows(groups, "group"))
            .unionByName(_delta_rows(hqs, "hq")).unionByName(_delta_rows(scrb, "scrb")))
