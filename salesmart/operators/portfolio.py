"""HQ portfolio, matrix, group-to-HQ decomposition and movers.

All shares are weighted (sum over sum) and computed from the integer cell
sums of one grouped aggregation; windows run over the aggregated grid,
never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ALL, SIM_ONLY_GROUP
from ..functions.expr import pct
from .context import ReportFrame, attach_row, group_rank
from .overview import compare_cells

def _total() -> Window:
    return Window.partitionBy()


def _shares(rf: ReportFrame) -> DataFrame:
    by_hq = Window.partitionBy("hq")
    by_group = Window.partitionBy("device_group")
    return (rf.cells
            .withColumn("hq_total", F.sum("sales").over(by_hq).cast("bigint"))
            .withColumn("group_total", F.sum("sales").over(by_group).cast("bigint"))
            .withColumn("p_total", F.sum("sales").over(_total()).cast("bigint")))


def hq_portfolio(rf: ReportFrame) -> DataFrame:
    """Per HQ x group: sales, share in HQ, company share, over/under index, rank in HQ."""
    rank = Window.partitionBy("hq").orderBy(F.col("sales").desc(), group_rank(), F.col("device_group"))
    return (_shares(rf)
            .withColumn("share_in_hq", pct("sales", "hq_total"))
            .withColumn("company_share", pct("group_total", "p_total"))
            .select("hq", "device_group", "sales", "hq_total", "share_in_hq", "company_share",
                    F.bround(F.col("share_in_hq") - F.col("company_share"), 1).alias("over_index"),
                    F.row_number().over(rank).cast("int").alias("rank_in_hq")))


def matrix(rf: ReportFrame) -> DataFrame:
    """Dense HQ x group matrix with each cell's ratio within its HQ."""
    return rf.cells.select(
        "hq", "device_group", "sales",
        pct("sales", F.sum("sales").over(Window.partitionBy("hq"))).alias("ratio_in_hq"))


def group_by_hq(rf: ReportFrame) -> DataFrame:
    """Each group (and all groups together) decomposed into HQs."""
    s = _shares(rf)
    per_group = s.select("device_group", "hq", "sales",
                         pct("sales", "group_total").alias("share_of_group"),
                         pct("sales", "hq_total").alias("share_in_hq"))
    per_hq = s.groupBy("hq").agg(F.sum("sales").cast("bigint").alias("sales"), F.max("p_total").alias("p_total"))
    all_groups = per_hq.select(
        F.lit(ALL).alias("device_group"), "hq", "sales",
        pct("sales", "p_total").alias("share_of_group"),
        F.when(F.col("sales") > 0, F.lit(100.0)).otherwise(F.lit(0.0)).alias("share_in_hq"))
    rows = per_group.unionByName(all_groups)
    rank = Window.partitionBy("device_group").orderBy(F.col("sales").desc(), rf.hq_rank("hq"), F.col("hq"))
    return rows.withColumn("rank_in_group", F.row_number().over(rank).cast("int"))


def group_by_hq_daily(rf: ReportFrame) -> DataFrame:
    """Daily (group or '__ALL__') x HQ sales over the chart days, with daily shares."""
    days = rf.chart_days().select("exec_dt")
    groups = F.array_union(F.col("groups"), F.array(F.lit(ALL)))
    grid = (attach_row(days, rf.axes)
            .select("exec_dt", F.explode("hqs").alias("hq"), groups.alias("g"))
            .select("exec_dt", "hq", F.explode("g").alias("device_group")))
    cells = rf.chart_cells.withColumnRenamed("sales", "s")
    all_cells = (cells.groupBy("exec_dt", "hq").agg(F.sum("s").cast("bigint").alias("s"))
                      .withColumn("device_group", F.lit(ALL)))
    rows = (grid.join(cells.unionByName(all_cells), ["exec_dt", "hq", "device_group"], "left")
                .withColumn("sales", F.coalesce("s", F.lit(0)).cast("bigint")))
    is_all = F.col("device_group") == F.lit(ALL)
    hq_day = F.sum(F.when(~is_all, F.col("sales")).otherwise(0)).over(Window.partitionBy("exec_dt", "hq"))
    group_day = F.sum("sales").over(Window.partitionBy("exec_dt", "device_group"))
    return rows.select(
        "device_group", "hq", "exec_dt", "sales",
        F.when(is_all, F.when(F.col("sales") > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
         .otherwise(pct("sales", hq_day)).alias("share_in_hq"),
        pct("sales", group_day).alias("share_of_group"))


def movers(rf: ReportFrame) -> DataFrame:
    """Largest rise and fall against the comparison window, per HQ, per group and overall."""
    schema = "scope string, subject string, direction string, mover string, diff bigint"
    cc = compare_cells(rf)
    if cc is None:
        return rf.P.sparkSession.createDataFrame([], schema)
    diffs = (rf.grid.join(cc.groupBy("hq", "device_group")
                            .agg(F.sum("cur").alias("cur"), F.sum("cmp").alias("cmp")),
                          ["hq", "device_group"], "left")
                    .select("hq", "device_group",
                            F.coalesce("cur", F.lit(0)).cast("bigint").alias("cur"),
                            (F.coalesce("cur", F.lit(0)) - F.coalesce("cmp", F.lit(0))).cast("bigint").alias("diff")))
    hq_rank = rf.hq_rank("hq")

    def pick(df: DataFrame, scope: str, subject: str, mover: str, ties) -> DataFrame:
        """Rise and fall mover per subject: two orderings over one partitioning (one shuffle)."""
        w = Window.partitionBy("subject")
        ranked = (df.withColumn("up", F.row_number().over(w.orderBy(F.col("diff").desc(), *ties)))
                    .withColumn("down", F.row_number().over(w.orderBy(F.col("diff").asc(), *ties))))
        directions = F.array(F.when(F.col("up") == 1, F.lit("up")), F.when(F.col("down") == 1, F.lit("down")))
        return (ranked.where((F.col("up") == 1) | (F.col("down") == 1))
                      .select(F.lit(scope).alias("scope"), F.col("subject"),
                              F.explode(directions).alias("direction"), F.col(mover).alias("mover"), "diff")
                      .where(F.col("direction").isNotNull()))

    per_hq = pick(diffs.withColumn("subject", F.col("hq")), "hq", "hq", "device_group",
                  [F.col("cur").desc(), group_rank(), F.col("device_group")])
    per_group = pick(diffs.withColumn("subject", F.col("device_group")), "group", "device_group", "hq",
                     [hq_rank, F.col("hq")])
    totals = (diffs.groupBy("hq").agg(F.sum("diff").cast("bigint").alias("diff"))
                   .withColumn("subject", F.lit(ALL)))
    overall = pick(totals, "all", ALL, "hq", [hq_rank, F.col("hq")])
    return per_hq.unionByName(per_group).unionByName(overall)


def sim_only_share(norm: DataFrame) -> DataFrame:
    """Monthly share of SIM-only sales in company sales."""
    is_sim = F.col("device_group") == F.lit(SIM_ONLY_GROUP)
    return (norm.groupBy("exec_ym")
                .agg(F.sum(F.when(is_sim, F.col("sales_cnt")).otherwise(0)).cast("bigint").alias("sim_only_sales"),
                     F.sum("sales_cnt").cast("bigint").alias("total"))
                .withColumn("share", pct("sim_only_sales", "total")))
