"""How late corrections and drifting names change what reports said.

Both jobs read the raw fact once and first sum it per distinct description, so that the classification
rules are applied to few rows instead of every delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SINCE_YM
from ..functions.expr import delta_pct, utc_date
from ..functions.rules import DEVICE_FIELDS, DeviceRules, HqRules
from ..schemas import COUNT_COLUMNS
from .build import eligible_fact, source_totals
from .context import group_rank


def _filled_counts(fact: DataFrame, since_ym: str | None) -> tuple[DataFrame, Column]:
    """Eligible rows with any count, and how many each has."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in COUNT_COLUMNS), F.lit(0))
    return eligible_fact(fact, since_ym).where(filled > 0), filled


def _sum(value: Column, when: Column | None = None) -> Column:
    return F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0)).cast("bigint")


def sales_restatement(fact: DataFrame, devices: DeviceRules, hqs: HqRules,
                      since_ym: str | None = DEFAULT_SINCE_YM) -> DataFrame:
    """Sales per month, HQ and device group as first known, as a refresh can catch them, and as of today.

    first_sales: what had arrived one day after the month ended.  refreshed_sales: what arrived while the
    month was still the current or the previous one, the most that a refresh of two months picks up.
    final_sales: everything.
    """
    rows, _ = _filled_counts(fact, since_ym)
    arrived = utc_date("load_dtm")
    known_first = F.col("proc_ym") >= F.date_format(F.date_sub(arrived, 1), "yyyyMM")
    refreshed = F.col("proc_ym") >= F.date_format(F.add_months(arrived, -1), "yyyyMM")
    described = rows.groupBy("proc_ym", "mkt_div_org_nm", *DEVICE_FIELDS).agg(
        _sum(source_totals(fact), known_first).alias("first"), _sum(source_totals(fact), refreshed).alias("refreshed"),
        _sum(source_totals(fact)).alias("final"))
    cells = (described.select(F.col("proc_ym").alias("exec_ym"), hqs.hq_expr("mkt_div_org_nm").alias("hq"),
                              devices.group_expr().alias("device_group"), "first", "refreshed", "final")
             .where(F.col("hq").isNotNull())
             .groupBy("exec_ym", "hq", "device_group")
             .agg(*[_sum(F.col(c)).alias(f"{c}_sales") for c in ("first", "refreshed", "final")]))
    return cells.select("*", (F.col("final_sales") - F.col("first_sales")).alias("change"),
                        delta_pct("final_sales", "first_sales").alias("change_pct"))


def series_group_drift(fact: DataFrame, devices: DeviceRules, since_ym: str | None = DEFAULT_SINCE_YM) -> DataFrame:
    """Series names that put sales of a model code into another device group than most of its rows.

    SIM-only rows are left out, since their group doesn't depend on the name.  Codes whose rows all fall
    into one group don't appear.
    """
    rows, filled = _filled_counts(fact, since_ym)
    described = rows.groupBy("eqp_mdl_cd", *DEVICE_FIELDS).agg(
        _sum(filled).alias("n"), _sum(source_totals(fact)).alias("s"),
        F.min("proc_dt").alias("first"), F.max("proc_dt").alias("last"))
    named = (described.where(devices.sim_only_expr() == "N")
             .groupBy("eqp_mdl_cd", "eqp_mdl_petnm_2", devices.group_expr().alias("device_group"))
             .agg(_sum(F.col("n")).alias("n_rows"), _sum(F.col("s")).alias("sales"),
                  F.min("first").alias("first_dt"), F.max("last").alias("last_dt")))
    per_group = named.groupBy("eqp_mdl_cd", "device_group").agg(F.sum("n_rows").alias("n"))
    usual = per_group.groupBy("eqp_mdl_cd").agg(
        F.min(F.struct(-F.col("n"), group_rank(), F.col("device_group").alias("usual"))).alias("top"))
    return (named.join(usual.select("eqp_mdl_cd", F.col("top.usual").alias("usual_group")), "eqp_mdl_cd")
            .where(F.col("device_group") != F.col("usual_group"))
            .select("eqp_mdl_cd", "eqp_mdl_petnm_2", "device_group", "usual_group", "n_rows", "sales",
                    "first_dt", "last_dt"))
