"""SKU drill-down of one device group: SKU list, HQ grid, foldable models, colours, comparison.

Detail rows come straight from the stored mart (series, storage and colour
are not in the reporting grain).  The scan filters on ``device_group`` and
the day range (plus the derived month range), which Parquet pushdown and
month-partition pruning turn into a narrow read; everything afterwards
works on that group's aggregated rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import MODEL_ORDER, MODEL_RULES, SkuParams
from ..functions.expr import canonical_rank, delta_pct, pct, strip_ws
from ..functions.rules import HqRules
from .calendar import compare_window, kept_days, operating_days
from .context import attach_row, in_period, selector_condition, shared_small
from .normalise import sales, with_hq

SKU_GRAIN = ("exec_dt", "raw_series_nm", "sub_model", "storage", "hq", "scrb_type", "agree_type", "ext_dim_1")
TOTAL = "__TOTAL__"


def _clean_part(c: str) -> Column:
    s = strip_ws(c)
    return F.when(s.isNull() | (s == "") | F.lower(s).isin("-", "none", "nan"), F.lit(None)).otherwise(s)


def series_expr() -> Column:
    return F.coalesce(strip_ws("raw_series_nm"), F.lit(""))


def variant_expr() -> Column:
    return F.concat_ws(" ", _clean_part("sub_model"), _clean_part("storage"))


def sku_expr(group: str | Column) -> Column:
    """SKU label: series and variant joined by a space, or the group when both are empty."""
    s, v = F.col("series"), F.col("variant")
    g = F.lit(group) if isinstance(group, str) else group
    return F.when((s == "") & (v == ""), g).otherwise(
        F.concat_ws(" ", F.nullif(s, F.lit("")), F.nullif(v, F.lit(""))))


def model_expr(series: str | Column = "series") -> Column:
    """Foldable model by precedence contains-match (most specific first), NULL for none."""
    s = F.col(series) if isinstance(series, str) else series
    expr = None
    for needle, model in MODEL_RULES:
        cond = s.contains(needle)
        expr = F.when(cond, F.lit(model)) if expr is None else expr.when(cond, F.lit(model))
    return expr


def colour_expr() -> Column:
    """Trimmed colour; NULL for missing, blank or 'nan' values."""
    c = strip_ws("ext_dim_1")
    return F.when(c.isNull() | (c == "") | (F.lower(c) == "nan"), F.lit(None)).otherwise(c)


def scan_condition(rules: HqRules, p: SkuParams) -> Column:
    cond = F.col("hq").isNotNull() & selector_condition(p.selectors, rules)
    if p.hq and p.hq != "all":
        cond = cond & (F.col("hq") == F.lit(p.hq))
    return cond


def sku_scan(mart: DataFrame, rules: HqRules, p: SkuParams,
             start: str | None = None, end: str | None = None) -> DataFrame:
    """Detail rows of one group and period at SKU grain, after HQ normalisation and selectors."""
    start, end = start or p.start, end or p.end
    rows = mart.where((F.col("device_group") == F.lit(p.group)) & in_period(start, end))
    return (with_hq(rows, rules).where(scan_condition(rules, p))
            .groupBy(*SKU_GRAIN).agg(F.sum(sales()).cast("bigint").alias("sales_cnt")))


class SkuFrame:
    """Shared inputs of the SKU blocks for one group and period."""

    def __init__(self, mart: DataFrame, norm: DataFrame, rules: HqRules, params: SkuParams | None = None):
        self.mart, self.norm, self.rules = mart, norm, rules
        self.p = params or SkuParams()
        self.R = sku_scan(mart, rules, self.p)

    @cached_property
    def rows(self) -> DataFrame:
        """R with series, variant, model and cleaned colour (persisted: every SKU block reads it).

        R is one group's rows of one period at SKU grain, already aggregated.
        """
        return shared_small(self.R.select("*", series_expr().alias("series"), variant_expr().alias("variant"))
                                  .withColumn("model", model_expr())
                                  .withColumn("colour", colour_expr()))

    @cached_property
    def summary(self) -> DataFrame:
        """SKU list of the group (persisted: the headline and the HQ grid read it too)."""
        return shared_small(_sku_summary(self))

    @cached_property
    def hq_axis_row(self) -> DataFrame:
        """One row holding the HQs present anywhere in the normalised mart (retail ones if asked)."""
        hqs = self.norm.where(F.col("hq").isin(*self.rules.b2c_names)) if self.p.selectors.b2c else self.norm
        return shared_small(hqs.agg(F.collect_set("hq").alias("hqs")))

    @cached_property
    def op_days(self) -> DataFrame:
        return shared_small(operating_days(self.norm, self.p.threshold))

    @cached_property
    def compare_window(self) -> tuple[str, str] | None:
        p = self.p
        return compare_window(self.op_days, p.mode, p.start, p.end, p.custom_start, p.custom_end)


def sku_summary(sf: SkuFrame) -> DataFrame:
    """Sales and share of every SKU of the group, ranked (one group's SKUs: a catalogue-sized list)."""
    return sf.summary


def _sku_summary(sf: SkuFrame) -> DataFrame:
    agg = (sf.rows.groupBy("series", "variant").agg(F.sum("sales_cnt").cast("bigint").alias("sales"))
                  .withColumn("sku", sku_expr(sf.p.group)))
    rank = Window.orderBy(F.col("sales").desc(), F.col("series"), F.col("variant"))
    return agg.select("series", "variant", "sku", "sales",
                      pct("sales", F.sum("sales").over(Window.partitionBy())).alias("share"),
                      F.row_number().over(rank).cast("int").alias("rank"))


def sku_top_hq(sf: SkuFrame) -> DataFrame:
    """Group total, best-selling SKU and best-selling HQ (ties to the first name).

    Both headline parts are ungrouped aggregates; stacking them and taking the
    non-NULL value of each column yields the single headline row without a join.
    """
    per_hq = sf.rows.groupBy("hq").agg(F.sum("sales_cnt").cast("bigint").alias("s"))
    head = per_hq.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("total"),
                      F.min(F.struct((-F.col("s")).alias("k"), F.col("hq").alias("hq")))["hq"].alias("top_hq"),
                      F.lit(None).cast("string").alias("top_sku"))
    top_sku = sku_summary(sf).agg(F.lit(None).cast("bigint").alias("total"),
                                  F.lit(None).cast("string").alias("top_hq"),
                                  F.min(F.struct("rank", "sku"))["sku"].alias("top_sku"))
    return (head.unionByName(top_sku)
                .agg(F.max("total").alias("total"), F.max("top_sku").alias("top_sku"),
                     F.max("top_hq").alias("top_hq")))


def sku_hq_detail(sf: SkuFrame) -> DataFrame:
    """Zero-filled SKU x HQ grid with each SKU's total over the HQ axis."""
    skus = sku_summary(sf).select("series", "variant", "sku")
    grid = attach_row(skus, sf.hq_axis_row).select("series", "variant", "sku", F.explode("hqs").alias("hq"))
    cells = sf.rows.groupBy("series", "variant", "hq").agg(F.sum("sales_cnt").cast("bigint").alias("s"))
    out = (grid.join(cells, ["series", "variant", "hq"], "left")
               .withColumn("sales", F.coalesce("s", F.lit(0)).cast("bigint")))
    return out.select("series", "variant", "sku", "hq", "sales",
                      F.sum("sales").over(Window.partitionBy("series", "variant")).cast("bigint").alias("sku_total"))


def _model_rank() -> Column:
    return canonical_rank("model", MODEL_ORDER)


def model_summary(sf: SkuFrame) -> DataFrame:
    """Sales per foldable model with share of the whole group total."""
    agg = sf.rows.groupBy("model").agg(F.sum("sales_cnt").cast("bigint").alias("sales"))
    total = F.sum("sales").over(Window.partitionBy())
    return (agg.withColumn("share", pct("sales", total))
               .where(F.col("model").isNotNull())
               .select("model", "sales", "share", _model_rank().alias("ord")))


def model_mix(sf: SkuFrame) -> DataFrame:
    """Foldable model sales split by subscription type and by contract type (NULL values left out)."""
    pairs = F.array(F.struct(F.lit("scrb_type").alias("dim"), F.col("scrb_type").alias("value")),
                    F.struct(F.lit("agree_type").alias("dim"), F.col("agree_type").alias("value")))
    return (sf.rows.where(F.col("model").isNotNull())
                   .groupBy("model", "scrb_type", "agree_type").agg(F.sum("sales_cnt").alias("s"))
                   .select("model", "s", F.inline(pairs))
                   .where(F.col("value").isNotNull())
                   .groupBy("model", "dim", "value").agg(F.sum("s").cast("bigint").alias("sales")))


def model_daily(sf: SkuFrame) -> DataFrame:
    """Per kept day with model rows, every model present: sales (0 when none)."""
    rows = sf.rows.where(F.col("model").isNotNull())
    cells = (rows.join(kept_days(sf.op_days), "exec_dt", "left_semi")
                 .groupBy("exec_dt", "model").agg(F.sum("sales_cnt").cast("bigint").alias("s")))
    models = rows.agg(F.collect_set("model").alias("models"))
    days = cells.select("exec_dt").distinct()
    grid = attach_row(days, models).select("exec_dt", F.explode("models").alias("model"))
    return (grid.join(cells, ["exec_dt", "model"], "left")
                .select("exec_dt", "model", F.coalesce("s", F.lit(0)).cast("bigint").alias("sales")))


def model_hq_heat(sf: SkuFrame) -> DataFrame:
    """Zero-filled foldable model x HQ sales."""
    rows = sf.rows.where(F.col("model").isNotNull())
    models = rows.select("model").distinct()
    grid = attach_row(models, sf.hq_axis_row).select("model", F.explode("hqs").alias("hq"))
    cells = rows.groupBy("model", "hq").agg(F.sum("sales_cnt").cast("bigint").alias("s"))
    return (grid.join(cells, ["model", "hq"], "left")
                .select("model", "hq", F.coalesce("s", F.lit(0)).cast("bigint").alias("sales")))


def _colour_rows(sf: SkuFrame) -> DataFrame:
    return sf.rows.where(F.col("model").isNotNull() & F.col("colour").isNotNull())


def model_colours(sf: SkuFrame) -> DataFrame:
    """Colour mix within each foldable model, ranked."""
    agg = _colour_rows(sf).groupBy("model", "colour").agg(F.sum("sales_cnt").cast("bigint").alias("sales"))
    rank = Window.partitionBy("model").orderBy(F.col("sales").desc(), F.col("colour"))
    return agg.select("model", "colour", "sales",
                      pct("sales", F.sum("sales").over(Window.partitionBy("model"))).alias("share"),
                      F.row_number().over(rank).cast("int").alias("rank"))


def colour_detail(sf: SkuFrame) -> DataFrame:
    """(model, variant, colour) x HQ sales, dropping lines whose total over the HQ axis is 0."""
    keys = ["model", "variant", "colour"]
    cells = _colour_rows(sf).groupBy(*keys, "hq").agg(F.sum("sales_cnt").cast("bigint").alias("s"))
    lines = cells.select(*keys).distinct()
    grid = attach_row(lines, sf.hq_axis_row).select(*keys, F.explode("hqs").alias("hq"))
    out = (grid.join(cells, keys + ["hq"], "left")
               .withColumn("sales", F.coalesce("s", F.lit(0)).cast("bigint"))
               .withColumn("total", F.sum("sales").over(Window.partitionBy(*keys)).cast("bigint")))
    return out.where(F.col("total") != 0).select(*keys, "hq", "sales", "total")


def sku_compare(sf: SkuFrame) -> DataFrame:
    """Model sales in the period against the comparison window, in one scan of both windows."""
    schema = "model string, cur_sales bigint, cmp_sales bigint, delta_abs bigint, delta_pct double, base_zero boolean"
    win = sf.compare_window
    if win is None:
        return sf.mart.sparkSession.createDataFrame([], schema)
    p = sf.p
    in_cur, in_cmp = in_period(p.start, p.end), in_period(*win)
    rows = sf.mart.where((F.col("device_group") == F.lit(p.group)) & (in_cur | in_cmp))
    rows = (with_hq(rows, sf.rules).where(scan_condition(sf.rules, p))
            .withColumn("model", model_expr(series_expr())))
    agg = (rows.groupBy("model")
               .agg(F.sum(F.when(in_cur, sales()).otherwise(0)).cast("bigint").alias("cur"),
                    F.sum(F.when(in_cmp, sales()).otherwise(0)).cast("bigint").alias("cmp"),
                    F.count(F.when(in_cur, F.lit(1))).alias("n_cur")))
    totals = agg.agg(F.sum("cur").alias("cur"), F.sum("cmp").alias("cmp"), F.sum("n_cur").alias("n_cur")) \
                .withColumn("model", F.lit(TOTAL))
    both = agg.where(F.col("model").isNotNull() & (F.col("n_cur") > 0)).unionByName(totals)
    base_total = F.max(F.when(F.col("model") == F.lit(TOTAL), F.coalesce(F.col("cmp"), F.lit(0))))
    return (both.withColumn("base_total", base_total.over(Window.partitionBy()))
            .select("model",
                    F.coalesce("cur", F.lit(0)).cast("bigint").alias("cur_sales"),
                    F.coalesce("cmp", F.lit(0)).cast("bigint").alias("cmp_sales"),
                    (F.col("base_total") == 0).alias("base_zero"))
            .withColumn("delta_abs", (F.col("cur_sales") - F.col("cmp_sales")).cast("bigint"))
            .withColumn("delta_pct", delta_pct("cur_sales", "cmp_sales"))
            .select("model", "cur_sales", "cmp_sales", "delta_abs", "delta_pct", "base_zero"))
