"""Report context: selectors, period, axes and calendar over the normalised mart.

A ``ReportFrame`` holds the lazy DataFrames every report block shares:

* ``F``   - normalised rows after the selectors (any date),
* ``P``   - rows of ``F`` inside the period,
* axes   - HQs and device groups present anywhere in ``F``,
* the operating-day calendar of the unfiltered mart.

Only two scalars are ever brought to the driver: the default period (one
aggregate row) and, for day-over-day comparison, the previous operating
day.  Both become literals so later scans prune on them.
"""

from __future__ import annotations

from collections import OrderedDict
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import GROUP_ORDER, SCRB_ALIASES, ReportParams, Selectors
from ..functions.expr import canonical_rank
from ..functions.rules import HqRules
from .calendar import chart_window, compare_window, kept_days, operating_days


# Small intermediates shared by many report blocks are persisted once per report.  They are
# bounded by the report axes, the calendar (one row per day) or one group's period rows at SKU
# grain; the registry keeps the most recent ones and releases older ones, so a long-running
# service does not accumulate them.
SHARED_INTERMEDIATES_KEPT = 64
_SHARED: OrderedDict[int, DataFrame] = OrderedDict()


def shared_small(df: DataFrame) -> DataFrame:
    """Persist a small intermediate reused by several blocks of one report."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    _SHARED[id(df)] = df
    while len(_SHARED) > SHARED_INTERMEDIATES_KEPT:
        _, old = _SHARED.popitem(last=False)
        release_frame(old)
    return df


def release_shared(spark=None) -> None:
    """Release the persisted report intermediates (of one session, or all)."""
    for key in list(_SHARED):
        if spark is None or _SHARED[key].sparkSession is spark:
            release_frame(_SHARED.pop(key))


def release_frame(df: DataFrame) -> None:
    """Unpersist; a frame whose session has already stopped has nothing left to release."""
    try:
        df.unpersist()
    except Exception:  # the owning session is gone, and its cache with it
        pass


def _is_all(v) -> bool:
    return v is None or v == "all"


def selector_condition(sel: Selectors, rules: HqRules) -> Column:
    """Selectors as one predicate; equality drops NULLs, 'all' keeps them."""
    cond = F.lit(True)
    if not _is_all(sel.scrb):
        cond = cond & F.col("scrb_type").isin(*SCRB_ALIASES.get(sel.scrb, (sel.scrb,)))
    if not _is_all(sel.channel):
        cond = cond & (F.col("chnl_l") == F.lit(sel.channel))
    if not _is_all(sel.agree):
        cond = cond & (F.col("agree_type") == F.lit(sel.agree))
    if sel.b2c:
        cond = cond & F.col("hq").isin(*rules.b2c_names)
    return cond


def in_period(start: str, end: str, dt_col: str = "exec_dt", ym_col: str | None = None) -> Column:
    """Inclusive day range on the day column.

    The day column alone decides membership (a stored month key may disagree
    with its day).  On month-partitioned storage, pass ``ym_col`` only where
    the month key is known to match the day, to add partition pruning; the
    day predicate is pushed to Parquet either way, so row groups outside the
    range are skipped by their statistics.
    """
    cond = F.col(dt_col).between(F.lit(start), F.lit(end))
    if ym_col is not None:
        cond = cond & F.col(ym_col).between(F.lit(start[:6]), F.lit(end[:6]))
    return cond


def group_rank(c: str = "device_group") -> Column:
    return canonical_rank(c, GROUP_ORDER)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row frame (an ungrouped aggregate) to every row of ``df``.

    The one row (for instance the arrays of the report axes, exploded afterwards into a
    zero-filled grid) is broadcast; rows of ``df`` are never paired with each other, so
    the output has exactly as many rows as ``df``.
    """
    return df.crossJoin(F.broadcast(one_row))


def default_period(rows: DataFrame) -> tuple[str | None, str | None]:
    """Greatest month present, from its first day to its greatest day."""
    top = rows.agg(F.max(F.struct("exec_ym", "exec_dt")).alias("m")).first()["m"]
    if top is None:
        return None, None
    return top["exec_ym"] + "01", top["exec_dt"]


class ReportFrame:
    """Shared inputs of the report blocks for one request."""

    def __init__(self, norm: DataFrame, rules: HqRules, params: ReportParams | None = None):
        self.norm = norm
        self.rules = rules
        self.params = params or ReportParams()
        self.F = norm.where(selector_condition(self.params.selectors, rules))
        if self.params.start and self.params.end:
            self.start, self.end = self.params.start, self.params.end
        else:
            self.start, self.end = default_period(self.F)
        if self.start is None:
            self.P = self.F.where(F.lit(False))
        else:
            self.P = self.F.where(in_period(self.start, self.end))

    # --- axes ------------------------------------------------------------------------------
    @cached_property
    def axes(self) -> DataFrame:
        """One row: arrays of the HQs and device groups present anywhere in F.

        Both are low-cardinality business dimensions (HQs come from the rule
        table; groups from the classification rules), so the sets are small.
        """
        return shared_small(
            self.F.agg(F.collect_set("hq").alias("hqs"), F.collect_set("device_group").alias("groups")))

    @cached_property
    def hq_axis(self) -> DataFrame:
        return self.axes.select(F.explode("hqs").alias("hq"))

    @cached_property
    def group_axis(self) -> DataFrame:
        return self.axes.select(F.explode("groups").alias("device_group"))

    @cached_property
    def grid(self) -> DataFrame:
        """Every (hq, device_group) pair of the two axes."""
        return (self.axes.select(F.explode("hqs").alias("hq"), "groups")
                         .select("hq", F.explode("groups").alias("device_group")))

    def hq_rank(self, c: str = "hq") -> Column:
        return self.rules.rank_expr(c)

    # --- period aggregates -------------------------------------------------------------------
    @cached_property
    def cells(self) -> DataFrame:
        """P sales per (hq, device_group) over the zero-filled grid."""
        agg = self.P.groupBy("hq", "device_group").agg(F.sum("sales_cnt").cast("bigint").alias("sales"))
        return shared_small(self.grid.join(agg, ["hq", "device_group"], "left")
                                     .withColumn("sales", F.coalesce("sales", F.lit(0)).cast("bigint")))

    # --- calendar --------------------------------------------------------------------------
    @cached_property
    def op_days(self) -> DataFrame:
        return shared_small(operating_days(self.norm, self.params.threshold))

    @cached_property
    def kept_days(self) -> DataFrame:
        return shared_small(kept_days(self.op_days))

    @cached_property
    def chart_window(self) -> tuple[str, str] | None:
        return None if self.start is None else chart_window(self.start, self.end)

    @cached_property
    def compare_window(self) -> tuple[str, str] | None:
        if self.start is None:
            return None
        p = self.params
        return compare_window(self.op_days, p.mode, self.start, self.end, p.custom_start, p.custom_end)

    @cached_property
    def compare_cells(self) -> DataFrame | None:
        """Current and comparison sales per (hq, group, scrb_type) in one pass over F.

        The two windows may overlap (day-over-day on a multi-day period), so each
        row is tested against both instead of being assigned to one side.
        """
        win = self.compare_window
        if win is None:
            return None
        in_cur, in_cmp = in_period(self.start, self.end), in_period(*win)
        return shared_small(
            self.F.where(in_cur | in_cmp)
                  .groupBy("hq", "device_group", "scrb_type")
                  .agg(F.sum(F.when(in_cur, F.col("sales_cnt")).otherwise(0)).cast("bigint").alias("cur"),
                       F.sum(F.when(in_cmp, F.col("sales_cnt")).otherwise(0)).cast("bigint").alias("cmp"),
                       F.count(F.when(in_cur, F.lit(1))).alias("cur_rows")))

    @cached_property
    def chart_cells(self) -> DataFrame:
        """F's sales per (kept day of the chart window, hq, device_group)."""
        if self.chart_window is None:
            return self.F.where(F.lit(False)).select("exec_dt", "hq", "device_group",
                                                      F.col("sales_cnt").alias("sales"))
        ws, we = self.chart_window
        return shared_small(self.F.where(in_period(ws, we))
                                  .join(self.kept_days, "exec_dt", "left_semi")
                                  .groupBy("exec_dt", "hq", "device_group")
                                  .agg(F.sum("sales_cnt").cast("bigint").alias("sales")))

    def chart_days(self) -> DataFrame:
        """Days of the chart window with rows in F that reports keep, with F's sales."""
        return self.chart_cells.groupBy("exec_dt").agg(F.sum("sales").cast("bigint").alias("sales"))
