"""Stored mart -> reporting grain with canonical HQ names.

The stored mart carries raw organisation names.  Reports work on
canonical HQs: the name is mapped by exact match, then by blank-free
prefix; names without an HQ (staff or virtual units, junk, NULL) drop out.
The mapping is a compiled expression, so normalisation is one scan plus
one partially-aggregated shuffle down to the reporting grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import any_of, like
from ..functions.rules import HqRules
from ..schemas import REPORT_GRAIN, REQUIRED_MART_COLUMNS


def check_required_columns(mart: DataFrame) -> None:
    missing = [c for c in REQUIRED_MART_COLUMNS if c not in mart.columns]
    if missing:
        raise ValueError(f"mart lacks required columns: {missing}")


def sales(col: str = "sales_cnt"):
    """Net count with NULL as 0."""
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint")


METRIC_COLUMNS = ("sales_cnt", "subscriber_cnt", "agency_cnt")


def coerce_metric(df: DataFrame, c: str):
    """A count column as bigint: NULL or unparsable text is 0, fractions truncate toward zero."""
    dtype = df.schema[c].dataType.simpleString()
    if dtype in ("string", "varchar", "char"):
        parsed = F.col(c).try_cast("double")
        finite = parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
        return F.when(finite, parsed.try_cast("bigint")).otherwise(F.lit(0)).cast("bigint")
    return F.coalesce(F.col(c).try_cast("bigint"), F.lit(0)).cast("bigint")


def prepare_mart(mart: DataFrame) -> DataFrame:
    """Make a loaded mart report-ready: month key derived when absent, counts coerced to bigint.

    Exports from other engines may lack ``exec_ym`` or carry counts as text.
    """
    if "exec_ym" not in mart.columns and "exec_dt" in mart.columns:
        mart = mart.withColumn("exec_ym", F.substring("exec_dt", 1, 6))
    for c in METRIC_COLUMNS:
        if c in mart.columns:
            mart = mart.withColumn(c, coerce_metric(mart, c))
    return mart


def with_hq(mart: DataFrame, rules: HqRules) -> DataFrame:
    return mart.withColumn("hq", rules.hq_expr("mkt_div_org_nm"))


def mart_normalise(mart: DataFrame, rules: HqRules) -> DataFrame:
    """Canonical HQ, non-sales units dropped, counts coerced, summed to the reporting grain."""
    mart = prepare_mart(mart)
    check_required_columns(mart)
    return (with_hq(mart, rules)
            .where(F.col("hq").isNotNull())
            .groupBy(*REPORT_GRAIN)
            .agg(F.sum(sales()).cast("bigint").alias("sales_cnt")))


def _by_name(mart: DataFrame) -> DataFrame:
    return (mart.groupBy("mkt_div_org_nm")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(sales()).cast("bigint").alias("sales")))


def hq_canonical_map(mart: DataFrame, rules: HqRules) -> DataFrame:
    """Every raw organisation name with its canonical HQ (or NULL), row count and sales."""
    return (_by_name(mart)
            .select("mkt_div_org_nm", rules.hq_expr("mkt_div_org_nm").alias("hq"), "n_rows", "sales"))


def dropped_orgs(mart: DataFrame, rules: HqRules) -> DataFrame:
    """Raw organisation names that the HQ whitelist removes."""
    return (_by_name(mart)
            .where(rules.hq_expr("mkt_div_org_nm").isNull())
            .select("mkt_div_org_nm", "n_rows", "sales"))


def hq_rule_gaps(mart: DataFrame, rules: HqRules) -> DataFrame:
    """Organisation names without an HQ whose organisation code otherwise belongs to one.

    suggested_hq is the HQ that most rows of the code have, ties to the one listed first; n_hqs above 1
    means that the code is shared and the suggestion doubtful.  Codes without any HQ never appear.
    """
    names = (mart.where(F.col("mkt_div_org_cd").isNotNull())
             .groupBy("mkt_div_org_cd", "mkt_div_org_nm")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(sales()).cast("bigint").alias("lost_sales"))
             .withColumn("hq", rules.hq_expr("mkt_div_org_nm")))
    per_hq = names.where(F.col("hq").isNotNull()).groupBy("mkt_div_org_cd", "hq").agg(F.sum("n_rows").alias("n"))
    owners = per_hq.groupBy("mkt_div_org_cd").agg(
        F.min(F.struct(-F.col("n"), rules.rank_expr("hq"), "hq")).alias("top"), F.count(F.lit(1)).alias("n_hqs"))
    return (names.where(F.col("hq").isNull()).join(owners, "mkt_div_org_cd")
            .select("mkt_div_org_cd", "mkt_div_org_nm", F.col("top.hq").alias("suggested_hq"), "n_hqs", "n_rows",
                    "lost_sales"))


def prefix_filter_check(mart: DataFrame, rules: HqRules) -> DataFrame:
    """Monthly totals of the raw-name prefix filter against the canonical HQ mapping.

    The prefix filter (name LIKE prefix% or equal to an HQ, untrimmed) is the
    quick ad-hoc form; the difference exposes names it misses or over-counts.
    """
    per_name = (mart.groupBy("exec_ym", "mkt_div_org_nm")
                    .agg(F.sum(sales()).cast("bigint").alias("s")))
    name = F.col("mkt_div_org_nm")
    by_prefix = any_of([like(name, p + "%") for p in rules.raw_prefixes] + [name.isin(*rules.names)])
    canonical = rules.hq_expr("mkt_div_org_nm").isNotNull()
    return (per_name.groupBy("exec_ym")
            .agg(F.sum(F.when(canonical, F.col("s")).otherwise(0)).cast("bigint").alias("canonical_total"),
                 F.sum(F.when(by_prefix, F.col("s")).otherwise(0)).cast("bigint").alias("prefix_total"))
            .withColumn("diff", (F.col("canonical_total") - F.col("prefix_total")).cast("bigint")))
