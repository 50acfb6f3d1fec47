"""Composite reports: overview, brief, SKU drill-down and the quality report.

A report is a dict of named lazy blocks.  ``as_long`` turns it into one
DataFrame (block name + the row as JSON) for storage or transport; the
blocks carry their own rank columns, so row order is never relied upon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SkuParams
from ..functions.expr import label
from ..operators import alerts as al
from ..operators import overview as ov
from ..operators import portfolio as pf
from ..operators import quality as qa
from ..operators import sku as sk
from ..operators.context import ReportFrame
from ..operators.normalise import dropped_orgs
from ..schemas import MART_SCHEMA
from ..sources.tables import Sources, read_table
from .context import device_rules, hq_rules


def as_long(blocks: dict[str, DataFrame]) -> DataFrame:
    """One row per block row: (block, row as JSON)."""
    out = None
    for name, df in blocks.items():
        part = df.select(F.lit(name).alias("block"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def sku_params_for(rf: ReportFrame, group: str = "Nova26") -> SkuParams:
    """SKU drill-down parameters matching a report's period and selectors."""
    base = SkuParams(group=group, selectors=rf.params.selectors, mode=rf.params.mode,
                     threshold=rf.params.threshold)
    if rf.start is None:
        return base
    return SkuParams(group=group, start=rf.start, end=rf.end, selectors=rf.params.selectors,
                     mode=rf.params.mode, threshold=rf.params.threshold)


def report_overview(rf: ReportFrame) -> dict[str, DataFrame]:
    return {
        "kpi": ov.kpi_total(rf),
        "by_group": ov.by_group(rf),
        "top3": ov.top3_groups(rf),
        "hq_group": ov.hq_group_stacked(rf),
        "by_subscription": ov.by_subscription(rf),
        "daily": ov.daily_series(rf),
        "daily_group": ov.daily_group_series(rf),
        "compare": ov.overview_compare(rf),
    }


def report_brief(rf: ReportFrame, mart: DataFrame) -> dict[str, DataFrame]:
    blocks = report_overview(rf)
    portfolio = pf.hq_portfolio(rf)
    blocks.update({
        "portfolio": portfolio,
        "matrix": pf.matrix(rf),
        "group_by_hq": pf.group_by_hq(rf),
        "group_by_hq_daily": pf.group_by_hq_daily(rf),
        "movers": pf.movers(rf),
        "alerts": al.alert_feed(rf, mart, sku_params_for(rf), portfolio=portfolio,
                                group_shares=blocks["by_group"]),
        "alert_month": al.alert_month_series(rf),
    })
    return blocks


def report_sku(sf: sk.SkuFrame) -> dict[str, DataFrame]:
    return {
        "head": sk.sku_top_hq(sf),
        "skus": sk.sku_summary(sf),
        "sku_hq": sk.sku_hq_detail(sf),
        "models": sk.model_summary(sf),
        "model_mix": sk.model_mix(sf),
        "model_daily": sk.model_daily(sf),
        "model_hq": sk.model_hq_heat(sf),
        "colours": sk.model_colours(sf),
        "colour_detail": sk.colour_detail(sf),
        "compare": sk.sku_compare(sf),
    }


def _checks(df: DataFrame, specs) -> DataFrame:
    """Status rows for several checks measured by one ungrouped aggregate over ``df``.

    ``specs`` holds (check name, aggregate expression, status function, detail).
    One aggregate per source keeps each source to a single pass.
    """
    measured = df.agg(*[expr.cast("bigint").alias(f"m{i}") for i, (_, expr, _, _) in enumerate(specs)])
    rows = [F.struct(F.lit(name).alias("check"), status(F.col(f"m{i}")).alias("status"),
                     F.col(f"m{i}").alias("measured"), F.lit(detail).alias("detail"))
            for i, (name, _, status, detail) in enumerate(specs)]
    return measured.select(F.inline(F.array(*rows)))


def _zero_or(level: str):
    return lambda m: F.when(m == 0, F.lit("pass")).otherwise(F.lit(level))


def _info(m):
    return F.lit("info")


def total(c: str):
    """Sum with an empty input counting as 0."""
    return F.coalesce(F.sum(c), F.lit(0))


# Mart columns that a check can't do without.
NEEDED_COLUMNS = {
    "reconcile_months": ("exec_ym", "sales_cnt"), "storage_fill_pct": ("storage",),
    "unknown_values": ("device_group", "chnl_l", "agree_type"), "dropped_org_rows": ("mkt_div_org_nm",),
}


def _with_all_columns(mart: DataFrame) -> DataFrame:
    """The mart with NULL in columns that it lacks."""
    return mart.withColumns({f.name: F.lit(None).cast(f.dataType) for f in MART_SCHEMA.fields
                             if f.name not in mart.columns})


def _skip_unmeasured(checks: DataFrame, missing: set[str]) -> DataFrame:
    """Status 'skip' for checks that need a missing column."""
    skipped = {name: ", ".join(sorted(missing & set(needs))) for name, needs in NEEDED_COLUMNS.items()
               if missing & set(needs)}
    if not skipped:
        return checks
    skip = F.col("check").isin(*skipped)
    return checks.withColumns({
        "status": F.when(skip, F.lit("skip")).otherwise(F.col("status")),
        "measured": F.when(~skip, F.col("measured")),
        "detail": F.when(skip, F.concat(F.lit("the mart lacks "), label("check", skipped))).otherwise(F.col("detail"))})


def quality_report(spark: SparkSession, src: Sources) -> DataFrame:
    """All post-load checks on the mart and its sources, one status row per check.

    Checks are grouped by the table they measure and each group is one
    aggregate, so the raw fact is read twice in all: once for every per-month
    check and once for repeated deliveries (a shuffle on the delivery id).  A
    mart that lacks columns fails the check for them; checks that need them are
    skipped.
    """
    fact, stored = src.fact(spark), src.mart(spark)
    mart = _with_all_columns(stored)
    mm, cm, cc = (src.read(spark, n) for n in ("model_master", "color_master", "color_codes"))
    probe = qa.smoke_probe(spark, {n: src.path(n) for n in (
        "line_results", "model_master", "color_master", "color_codes", "storage_codes",
        "device_rules", "hq_rules") + (() if src.mart_table else ("device_mart",))}, read_table)
    stored_schema = (stored.schema if src.mart_table is not None
                     else spark.read.parquet(src.path("device_mart")).schema)
    schema = qa.mart_schema_check(spark, stored_schema)
    dups = qa.duplicate_keys(mm, cm, cc)
    fact_months = qa.fact_month_profile(fact, src.read(spark, "storage_codes"))
    mart_months = mart.groupBy(F.col("exec_ym").alias("proc_ym")).agg(
        F.coalesce(F.sum("sales_cnt"), F.lit(0)).cast("bigint").alias("mart_total"),
        F.count(F.lit(1)).alias("mart_rows"),
        F.count_if(F.col("storage").isNotNull() & (F.col("storage") != "")).alias("storage_filled"))
    months = fact_months.join(mart_months, "proc_ym", "full")
    diff = F.coalesce(F.col("mart_total"), F.lit(0)) - F.coalesce(F.col("eligible_total"), F.lit(0))
    violations = sum((F.coalesce(F.col(c), F.lit(0)) for c in (
        "counts_none", "counts_many", "flag_value", "month_mismatch", "bad_date")), F.lit(0))
    parts = [
        _checks(probe, [("sources_readable", F.count_if(~F.col("ok")), _zero_or("fail"),
                         "sources that are missing, unreadable or empty")]),
        _checks(schema, [("mart_schema", F.count_if(F.col("status") != "ok"), _zero_or("fail"),
                          "columns differing from the 56-column layout")]),
        _checks(dups, [
            ("latest_model_unique", F.count_if(F.col("check_name") == "model_latest"), _zero_or("fail"),
             "model codes with several current names"),
            ("dimension_duplicates", F.count_if(F.col("check_name") != "model_latest"), _zero_or("warn"),
             "repeated join keys the build deduplicates")]),
        _checks(months, [
            ("mart_rows", total("mart_rows"), lambda m: F.when(m > 0, F.lit("pass")).otherwise(F.lit("fail")),
             "rows in the stored mart"),
            ("reconcile_months", F.count_if(diff != 0), _zero_or("warn"),
             "months whose mart total differs from the eligible source total"),
            ("storage_fill_pct", F.coalesce(F.round(total("storage_filled") * 100 / total("mart_rows")), F.lit(0)),
             _info, "percent of mart rows with storage"),
            ("early_code_usage", total("early_rows"), _zero_or("warn"), "reserved codes used before launch"),
            ("late_corrections_missed", total("late_rows"), _zero_or("warn"),
             "rows only a full rebuild or backfill reaches"),
            ("fact_violations", F.sum(violations), _zero_or("warn"), "raw rows violating the documented shape")]),
        _checks(qa.mart_profile(stored), [
            ("required_columns", F.first(F.size("missing_columns")), _zero_or("fail"),
             "required report columns missing")]),
        _checks(qa.unknown_values(mart, device_rules(spark, src)), [
            ("unknown_values", F.count(F.lit(1)), _zero_or("warn"), "values outside the canonical lists")]),
        _checks(dropped_orgs(mart, hq_rules(spark, src)), [
            ("dropped_org_rows", total("n_rows"), _info, "mart rows of organisations outside the HQ list")]),
        _checks(qa.repeated_deliveries(fact), [
            ("repeated_deliveries", total("repeats"), _zero_or("warn"), "raw rows delivered more than once")]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return _skip_unmeasured(out, set(MART_SCHEMA.names) - set(stored_schema.names))
