"""Rule-based alerts over the report period.

Day-over-day rules work on the table of daily totals (one row per kept
day of the period), so the ordering windows there are calendar-sized.
HQ contributions are joined onto consecutive-day pairs from one grouped
aggregation of the period rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    CATEGORY_ORDER, GROUP_LABELS, JUMP_KEEP, JUMP_LEVELS, LEVEL_ORDER, SIM_ONLY_GROUP, SKEW_KEEP, SKEW_LEVELS,
    SKU_CONCENTRATION_INFO, SKU_CONCENTRATION_WARN, SkuParams,
)
from ..functions.expr import canonical_rank, label, pct
from ..functions.rules import HqRules
from .context import ReportFrame, attach_row, group_rank, in_period
from .normalise import sales, with_hq
from .overview import by_group
from .portfolio import hq_portfolio
from .sku import scan_condition, series_expr, sku_expr, variant_expr


def _level(value: Column, levels) -> Column:
    expr = None
    for threshold, name in levels:
        cond = F.abs(value) >= F.lit(threshold)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def day_pairs(rf: ReportFrame) -> DataFrame:
    """Consecutive (prev, cur) kept days of the period with company totals."""
    daily = (rf.P.groupBy("exec_dt").agg(F.sum("sales_cnt").cast("bigint").alias("total"))
                 .join(rf.kept_days, "exec_dt", "left_semi"))
    order = Window.orderBy("exec_dt")
    return (daily.withColumn("prev_dt", F.lag("exec_dt").over(order))
                 .withColumn("prev_total", F.lag("total").over(order))
                 .where(F.col("prev_dt").isNotNull())
                 .select("exec_dt", "prev_dt", F.col("total").alias("cur_total"), "prev_total"))


def top_contributors(rf: ReportFrame, pairs: DataFrame | None = None) -> DataFrame:
    """For each consecutive pair of kept days, the two HQs that moved most in the day's direction."""
    pairs = day_pairs(rf) if pairs is None else pairs
    hq_day = rf.P.groupBy("hq", "exec_dt").agg(F.sum("sales_cnt").cast("bigint").alias("s"))
    hqs = rf.P.agg(F.collect_set("hq").alias("hqs"))
    grid = attach_row(pairs, hqs).select("exec_dt", "prev_dt", "cur_total", "prev_total",
                                         F.explode("hqs").alias("hq"))
    cur = hq_day.select("hq", "exec_dt", F.col("s").alias("cur_s"))
    prev = hq_day.select("hq", F.col("exec_dt").alias("prev_dt"), F.col("s").alias("prev_s"))
    rows = (grid.join(cur, ["hq", "exec_dt"], "left").join(prev, ["hq", "prev_dt"], "left")
                .withColumn("change", (F.coalesce("cur_s", F.lit(0)) - F.coalesce("prev_s", F.lit(0))).cast("bigint")))
    up = F.col("cur_total") > F.col("prev_total")
    signed = F.when(up, F.col("change")).otherwise(-F.col("change"))
    w = Window.partitionBy("exec_dt").orderBy(signed.desc(), rf.hq_rank("hq"), F.col("hq"))
    return (rows.withColumn("pos", F.row_number().over(w).cast("int"))
                .where(F.col("pos") <= 2)
                .select("exec_dt", "prev_dt", "pos", "hq", "change"))


def _sales_jumps(rf: ReportFrame) -> DataFrame:
    pairs = day_pairs(rf)
    raw = F.try_divide(F.col("cur_total") - F.col("prev_total"), F.col("prev_total")) * F.lit(100.0)
    alerts = (pairs.where(F.col("prev_total") > 0)
                   .withColumn("raw_pct", raw)
                   .withColumn("level", _level(F.col("raw_pct"), JUMP_LEVELS))
                   .where(F.col("level").isNotNull()))
    keep = Window.orderBy(F.abs("raw_pct").desc(), F.col("exec_dt"))
    alerts = alerts.withColumn("keep", F.row_number().over(keep)).where(F.col("keep") <= JUMP_KEEP)
    contrib = (top_contributors(rf, pairs)
               .groupBy("exec_dt")
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "hq"))), lambda x: x["hq"])
                     .alias("contributors")))
    return (alerts.join(contrib, "exec_dt", "left")
                  .select("exec_dt", "prev_dt", "cur_total", "prev_total",
                          F.bround("raw_pct", 1).alias("pct"), "level",
                          F.coalesce("contributors", F.array().cast("array<string>")).alias("contributors"),
                          "keep"))


def _hq_skews(rf: ReportFrame, portfolio: DataFrame | None = None) -> DataFrame:
    cells = (hq_portfolio(rf) if portfolio is None else portfolio) \
        .withColumn("level", _level(F.col("over_index"), SKEW_LEVELS))
    keep = Window.orderBy(F.abs("over_index").desc(), rf.hq_rank("hq"), F.col("rank_in_hq"))
    return (cells.where(F.col("level").isNotNull())
                 .withColumn("keep", F.row_number().over(keep))
                 .where(F.col("keep") <= SKEW_KEEP)
                 .select("hq", "device_group", "share_in_hq", "company_share", "over_index", "level", "keep"))


def _sku_concentration(mart: DataFrame, norm: DataFrame, rules: HqRules, base: SkuParams,
                       groups=("Nova26", "Orbit17")) -> DataFrame:
    """Rank-1 SKU of each watched group when its share reaches the concentration threshold.

    All watched groups come from one scan of the stored mart; SKUs are ranked
    within their group.
    """
    rows = mart.where(F.col("device_group").isin(*groups) & in_period(base.start, base.end))
    rows = with_hq(rows, rules).where(scan_condition(rules, base))
    skus = (rows.groupBy("device_group", series_expr().alias("series"), variant_expr().alias("variant"))
                .agg(F.sum(sales()).cast("bigint").alias("sales")))
    in_group = Window.partitionBy("device_group")
    rank = in_group.orderBy(F.col("sales").desc(), F.col("series"), F.col("variant"))
    ranked = (skus.withColumn("share", pct("sales", F.sum("sales").over(in_group)))
                  .withColumn("rank", F.row_number().over(rank)))
    return (ranked.where((F.col("rank") == 1) & (F.col("share") >= SKU_CONCENTRATION_INFO))
                  .select("device_group", sku_expr(F.col("device_group")).alias("sku"), "sales", "share",
                          F.when(F.col("share") >= SKU_CONCENTRATION_WARN, F.lit("warn"))
                           .otherwise(F.lit("info")).alias("level"),
                          canonical_rank("device_group", groups).alias("keep")))


def _top_group(rf: ReportFrame, groups: DataFrame | None = None) -> DataFrame:
    rows = (by_group(rf) if groups is None else groups).where(F.col("device_group") != F.lit(SIM_ONLY_GROUP))
    w = Window.orderBy(F.col("share").desc(), group_rank(), F.col("device_group"))
    return (rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
                .select("device_group", F.col("share").alias("company_share"),
                        F.lit("info").alias("level"), F.lit(1).alias("keep")))


def alert_sales_jump(rf: ReportFrame) -> DataFrame:
    """Large day-over-day changes between consecutive kept days, with the HQs behind them."""
    return _sales_jumps(rf).drop("keep")


def alert_hq_skew(rf: ReportFrame) -> DataFrame:
    """HQ x group cells whose share deviates most from the company share."""
    return _hq_skews(rf).drop("keep")


def alert_sku_concentration(mart: DataFrame, norm: DataFrame, rules: HqRules, base: SkuParams,
                            groups=("Nova26", "Orbit17")) -> DataFrame:
    """Watched groups whose best-selling SKU dominates the period."""
    return _sku_concentration(mart, norm, rules, base, groups).drop("keep")


def alert_top_group(rf: ReportFrame) -> DataFrame:
    """The group, SIM-only excluded, with the largest company share."""
    return _top_group(rf).drop("keep")


def _typed_feed(rf: ReportFrame, mart: DataFrame, sku_base: SkuParams, groups: Sequence[str],
                portfolio: DataFrame | None, group_shares: DataFrame | None) -> DataFrame:
    """All alerts in order, each with the values of its own category."""
    last = rf.P.agg(F.max("exec_dt")).first()[0] or rf.end   # one scalar: latest day of the period
    sources = [
        ("sales", "pct", _sales_jumps(rf)), ("hq", "over_index", _hq_skews(rf, portfolio)),
        ("sku", "share", _sku_concentration(mart, rf.norm, rf.rules, sku_base, groups)),
        ("group", "company_share", _top_group(rf, group_shares))]
    feed = None
    for category, metric, alerts in sources:
        day = F.col("exec_dt") if category == "sales" else F.lit(last).cast("string")
        alerts = alerts.select("*", F.lit(category).alias("category"), F.col(metric).cast("double").alias("metric"),
                               day.alias("alert_dt"))
        feed = alerts if feed is None else feed.unionByName(alerts, allowMissingColumns=True)
    order = Window.orderBy(canonical_rank("level", LEVEL_ORDER), F.col("alert_dt").desc(),
                           canonical_rank("category", CATEGORY_ORDER), F.col("keep"))
    return feed.withColumn("ord", F.row_number().over(order).cast("int"))


def alert_feed(rf: ReportFrame, mart: DataFrame, sku_base: SkuParams,
               groups=("Nova26", "Orbit17"), portfolio: DataFrame | None = None,
               group_shares: DataFrame | None = None) -> DataFrame:
    """All alerts of the period in one ordered feed.

    ``portfolio`` and ``group_shares`` (hq_portfolio and by_group of the same report)
    may be passed when a composite report has built them already.
    """
    feed = _typed_feed(rf, mart, sku_base, groups, portfolio, group_shares)
    return feed.select("ord", "level", "category", "hq", "device_group", "metric", "alert_dt")


def alert_messages(rf: ReportFrame, mart: DataFrame, sku_base: SkuParams, groups=("Nova26", "Orbit17"),
                   labels: dict[str, str] = GROUP_LABELS) -> DataFrame:
    """The alert feed as a title and a line of detail per alert, with display labels for device groups."""
    feed = _typed_feed(rf, mart, sku_base, groups, None, None)
    group = label("device_group", labels)

    def by_sign(value: str, above: str, below: str) -> Column:
        return F.when(F.col(value) > 0, F.lit(above)).otherwise(F.lit(below))

    messages = {
        "sales": (F.concat(F.lit("Company sales "), by_sign("pct", "up", "down")),
                  F.format_string("%,d vs %,d (%+.1f%%)", "cur_total", "prev_total", "pct")),
        "hq": (F.concat("hq", F.lit(": "), group, by_sign("over_index", " over", " under")),
               F.format_string("%.1f%% vs company %.1f%% (%+.1f)", "share_in_hq", "company_share", "over_index")),
        "sku": (F.concat("sku", F.lit(" dominates")), F.format_string("%.1f%% of %s (%,d)", "share", group, "sales")),
        "group": (F.concat(group, F.lit(" leads")), F.format_string("%.1f%% of company sales", "company_share")),
    }
    title, detail = (F.coalesce(*[F.when(F.col("category") == c, m[i]) for c, m in messages.items()]) for i in (0, 1))
    return feed.select("ord", "level", "category", "alert_dt", title.alias("title"), detail.alias("detail"),
                       F.col("contributors").alias("drivers"))


def alert_month_series(rf: ReportFrame) -> DataFrame:
    """Company totals per kept day of the whole month containing the period end."""
    if rf.end is None:
        return rf.F.where(F.lit(False)).select("exec_dt", F.col("sales_cnt").alias("total"))
    ym = rf.end[:6]
    return (rf.F.where(F.col("exec_dt").startswith(ym))
                .groupBy("exec_dt").agg(F.sum("sales_cnt").cast("bigint").alias("total"))
                .join(rf.kept_days, "exec_dt", "left_semi"))
