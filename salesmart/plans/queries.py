"""Ready-made jobs over a deployment's tables: ``fn(spark, root) -> DataFrame``.

``root`` is the folder holding the source tables (``<root>/<table>.parquet``).
Each job uses the documented defaults (period = latest month of the mart,
comparison = previous operating day, operating-day threshold 10, ...); the
operator modules take every parameter explicitly for other uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportParams, SkuParams
from ..operators import alerts as al
from ..operators import build as bd
from ..operators import calendar as cal
from ..operators import normalise as nz
from ..operators import overview as ov
from ..operators import portfolio as pf
from ..operators import quality as qa
from ..operators import restatement as rs
from ..operators import selectors as sv
from ..operators import sku as sk
from ..operators.context import ReportFrame
from ..plans import reports as rp
from ..session import run_dir
from ..sources.gateway import typed_result as _typed_result
from ..sources.tables import Sources, read_table
from .context import device_rules, hq_rules, normalised_mart


def _src(root: str) -> Sources:
    return Sources(root)


def report_frame(spark: SparkSession, root: str, params: ReportParams | None = None) -> ReportFrame:
    """Report inputs over the normalised mart of ``root`` (default selectors and period unless given)."""
    src = _src(root)
    return ReportFrame(normalised_mart(spark, src), hq_rules(spark, src), params)


def sku_frame(spark: SparkSession, root: str, params: SkuParams | None = None) -> sk.SkuFrame:
    """SKU drill-down inputs for one device group of ``root``."""
    src = _src(root)
    return sk.SkuFrame(src.mart(spark), normalised_mart(spark, src), hq_rules(spark, src), params)


def foldable_frame(spark: SparkSession, root: str) -> sk.SkuFrame:
    """SKU drill-down inputs for the new foldable group."""
    return sku_frame(spark, root, SkuParams(group="Fold8"))


# --- end to end --------------------------------------------------------------------------------

def group_shares_from_fact(spark: SparkSession, root: str) -> DataFrame:
    """Group sales and shares of the latest month computed end to end from the raw fact.

    Build (eligibility, unpivot, rules, dimensions, grain sum) -> normalise (canonical HQ)
    -> report block, as one lazy plan apart from the period lookup.
    """
    src = _src(root)
    rules = hq_rules(spark, src)
    norm = nz.mart_normalise(bd.mart_build(bd.BuildInputs.from_sources(spark, src)), rules)
    return ov.by_group(ReportFrame(norm, rules))


# --- build -------------------------------------------------------------------------------------

def activation_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Eligible raw rows as one typed row per filled count column: the mart's input grain."""
    return bd.activation_unpivot(_src(root).fact(spark))


def classify_device(spark: SparkSession, root: str) -> DataFrame:
    """Device group and SIM-only flag of every distinct handset description, by ordered rules."""
    src = _src(root)
    return bd.classify_device(src.fact(spark), device_rules(spark, src))


def model_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current valid name of every model code, with its number of valid versions."""
    return bd.model_latest(_src(root).read(spark, "model_master"))


def colour_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One colour code and decoded colour name per model code, never multiplying rows."""
    src = _src(root)
    return bd.colour_lookup(src.read(spark, "color_master"), src.read(spark, "color_codes"))


def extract_storage(spark: SparkSession, root: str) -> DataFrame:
    """Storage capacity per model code and series: listed capacity, name suffix or series default."""
    src = _src(root)
    return bd.extract_storage(src.fact(spark), src.read(spark, "model_master"), src.read(spark, "storage_codes"))


def mart_build(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows built from the raw fact, masters and rules, without writing them."""
    return bd.mart_build(bd.BuildInputs.from_sources(spark, _src(root)))


# --- normalisation and profiling -------------------------------------------------------------

def mart_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Stored mart at the reporting grain with canonical HQs (loaded once, kept persisted)."""
    return normalised_mart(spark, _src(root))


def hq_canonical_map(spark: SparkSession, root: str) -> DataFrame:
    """Every raw organisation name with the HQ it maps to (or none), rows and sales."""
    src = _src(root)
    return nz.hq_canonical_map(src.mart(spark), hq_rules(spark, src))


def dropped_orgs(spark: SparkSession, root: str) -> DataFrame:
    """Organisation names the HQ list removes from reports, with rows and sales."""
    src = _src(root)
    return nz.dropped_orgs(src.mart(spark), hq_rules(spark, src))


def hq_rule_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Organisation names the HQ rules miss although their organisation belongs to an HQ, with lost sales."""
    src = _src(root)
    return nz.hq_rule_gaps(src.mart(spark), hq_rules(spark, src))


def prefix_filter_check(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals of the quick raw-name prefix filter against the canonical HQ mapping."""
    src = _src(root)
    return nz.prefix_filter_check(src.mart(spark), hq_rules(spark, src))


def mart_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, date span, months and missing required columns of the stored mart."""
    return qa.mart_profile(spark.read.parquet(_src(root).path("device_mart")))


def mart_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored mart schema compared column by column with the 56-column layout."""
    return qa.mart_schema_check(spark, spark.read.parquet(_src(root).path("device_mart")).schema)


def fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often storage and colour are filled, per month and device group."""
    return qa.fill_rate(_src(root).mart(spark))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Join keys repeated in the dimension tables (each would multiply sales in a join)."""
    src = _src(root)
    return qa.duplicate_keys(src.read(spark, "model_master"), src.read(spark, "color_master"),
                             src.read(spark, "color_codes"))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Eligible raw totals against stored mart totals per month (fan-out or stale loads)."""
    src = _src(root)
    return qa.reconcile_totals(src.fact(spark), src.mart(spark))


def unknown_values(spark: SparkSession, root: str) -> DataFrame:
    """Stored values outside the canonical group, channel and contract lists."""
    src = _src(root)
    return qa.unknown_values(src.mart(spark), device_rules(spark, src))


def attribute_combos(spark: SparkSession, root: str) -> DataFrame:
    """Sales by series, storage and colour for one group and month (enrichment check)."""
    return qa.attribute_combos(_src(root).mart(spark))


def storage_preview(spark: SparkSession, root: str) -> DataFrame:
    """Storage extracted per series and model-name version in one month, before loading."""
    src = _src(root)
    return qa.storage_preview(src.fact(spark), src.read(spark, "model_master"), src.read(spark, "storage_codes"))


def early_code_usage(spark: SparkSession, root: str) -> DataFrame:
    """Launch-reserved model codes already present in the raw fact before launch."""
    src = _src(root)
    return qa.early_code_usage(src.fact(spark), src.read(spark, "storage_codes"))


def late_corrections_missed(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows arriving after the two-month refresh window has left their month."""
    return qa.late_corrections_missed(_src(root).fact(spark))


def sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each month's sales per HQ and device group moved as late corrections arrived."""
    src = _src(root)
    return rs.sales_restatement(src.fact(spark), device_rules(spark, src), hq_rules(spark, src))


def series_group_drift(spark: SparkSession, root: str) -> DataFrame:
    """Sales under another device group than their model code usually has, by drifted series name."""
    src = _src(root)
    return rs.series_group_drift(src.fact(spark), device_rules(spark, src))


def fact_validation(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows violating the documented shape, per month and check."""
    return qa.fact_validation(_src(root).fact(spark))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All post-load checks, one status row per check."""
    return rp.quality_report(spark, _src(root))


def typed_result(spark: SparkSession, root: str) -> DataFrame:
    """All-text remote exports converted to typed cells by their declared column types."""
    src = _src(root)
    return _typed_result(spark.read.parquet(src.path("gateway_columns")),
                         spark.read.parquet(src.path("gateway_rows")))


def month_spine(spark: SparkSession, root: str) -> DataFrame:
    """Months a load covers from the floor to the latest month, marking the refresh window."""
    return cal.month_spine(_src(root).mart(spark))


def mart_window(spark: SparkSession, root: str) -> DataFrame:
    """The normalised mart limited to the rolling load window ending at its latest month."""
    norm = normalised_mart(spark, _src(root))
    ref = norm.agg(F.max("exec_ym")).first()[0]
    return norm.where(F.lit(False)) if ref is None else cal.within_load_window(norm, ref)


# --- calendar and overview ---------------------------------------------------------------------

def mart_slice(spark: SparkSession, root: str) -> DataFrame:
    """Normalised rows of the report period under the default selectors."""
    return report_frame(spark, root).P


def operating_days(spark: SparkSession, root: str) -> DataFrame:
    """Business days: company-wide net sales per day against the threshold."""
    return report_frame(spark, root).op_days


def prev_operating_day(spark: SparkSession, root: str) -> DataFrame:
    """Nearest earlier business day of every day and the change against it."""
    return cal.prev_operating_day(report_frame(spark, root).op_days)


def resolve_compare(spark: SparkSession, root: str) -> DataFrame:
    """Comparison window of the report period under every comparison mode."""
    rf = report_frame(spark, root, ReportParams(start="20260801", end="20260831"))
    return cal.resolve_compare(rf.op_days, "20260801", "20260831")


def kpi_total(spark: SparkSession, root: str) -> DataFrame:
    """Total net sales of the report period."""
    return ov.kpi_total(report_frame(spark, root))


def by_group(spark: SparkSession, root: str) -> DataFrame:
    """Sales, company share and rank per device group."""
    return ov.by_group(report_frame(spark, root))


def top3_groups(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling device groups of the period."""
    return ov.top3_groups(report_frame(spark, root))


def hq_group_stacked(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled HQ x device group sales with HQ totals."""
    return ov.hq_group_stacked(report_frame(spark, root))


def by_subscription(spark: SparkSession, root: str) -> DataFrame:
    """Sales, share and rank per subscription type."""
    return ov.by_subscription(report_frame(spark, root))


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Company sales per business day of the chart window."""
    return ov.daily_series(report_frame(spark, root))


def daily_series_by_hq(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales of each HQ over the chart window, business days only."""
    return ov.daily_series_by_hq(report_frame(spark, root))


def daily_group_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per device group, company-wide and per HQ, zero-filled."""
    return ov.daily_group_series(report_frame(spark, root))


def overview_compare(spark: SparkSession, root: str) -> DataFrame:
    """Period against comparison window: total, per group, per HQ, per subscription type."""
    return ov.overview_compare(report_frame(spark, root))


def report_compare_modes(spark: SparkSession, root: str) -> DataFrame:
    """The period against the comparison window of every mode, side by side."""
    return ov.report_compare_modes(report_frame(spark, root))


def hq_group_compare(spark: SparkSession, root: str) -> DataFrame:
    """Change of every HQ x device group cell against the comparison window."""
    return ov.hq_group_compare(report_frame(spark, root))


def selector_values(spark: SparkSession, root: str) -> DataFrame:
    """Values that each report selector offers, in display order."""
    src = _src(root)
    return sv.selector_values(normalised_mart(spark, src), hq_rules(spark, src))


def report_overview(spark: SparkSession, root: str) -> DataFrame:
    """Company overview report: all overview blocks as one long frame."""
    return rp.as_long(rp.report_overview(report_frame(spark, root)))


# --- brief -------------------------------------------------------------------------------------

def hq_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Each HQ's group portfolio with share in HQ, company share and over/under index."""
    return pf.hq_portfolio(report_frame(spark, root))


def matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dense HQ x group matrix with each cell's ratio within its HQ."""
    return pf.matrix(report_frame(spark, root))


def group_by_hq(spark: SparkSession, root: str) -> DataFrame:
    """Each group, and all groups, decomposed into HQs with both shares."""
    return pf.group_by_hq(report_frame(spark, root))


def group_by_hq_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily form of the group-to-HQ decomposition over the chart window."""
    return pf.group_by_hq_daily(report_frame(spark, root))


def movers(spark: SparkSession, root: str) -> DataFrame:
    """Largest rise and fall against the comparison window per HQ, per group and overall."""
    return pf.movers(report_frame(spark, root))


def sim_only_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of SIM-only sales."""
    return pf.sim_only_share(normalised_mart(spark, _src(root)))


def report_brief(spark: SparkSession, root: str) -> DataFrame:
    """Monthly brief: overview, portfolios, matrix, decomposition, movers and alerts in one frame."""
    src = _src(root)
    return rp.as_long(rp.report_brief(report_frame(spark, root), src.mart(spark)))


# --- SKU drill-down ----------------------------------------------------------------------------

def sku_scan(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows of one device group and period at SKU grain."""
    return sku_frame(spark, root).R


def sku_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales and share of every SKU of the group."""
    return sk.sku_summary(sku_frame(spark, root))


def sku_top_hq(spark: SparkSession, root: str) -> DataFrame:
    """Headline of the SKU view: total, best-selling SKU and best-selling HQ."""
    return sk.sku_top_hq(sku_frame(spark, root))


def sku_hq_detail(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled SKU x HQ grid with SKU totals."""
    return sk.sku_hq_detail(sku_frame(spark, root))


def model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales and share per foldable model."""
    return sk.model_summary(foldable_frame(spark, root))


def model_mix(spark: SparkSession, root: str) -> DataFrame:
    """Foldable model sales by subscription type and by contract type."""
    return sk.model_mix(foldable_frame(spark, root))


def model_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily foldable model sales on business days, zero-filled."""
    return sk.model_daily(foldable_frame(spark, root))


def model_hq_heat(spark: SparkSession, root: str) -> DataFrame:
    """Foldable model x HQ sales, zero-filled."""
    return sk.model_hq_heat(foldable_frame(spark, root))


def model_colours(spark: SparkSession, root: str) -> DataFrame:
    """Colour mix within each foldable model."""
    return sk.model_colours(foldable_frame(spark, root))


def colour_detail(spark: SparkSession, root: str) -> DataFrame:
    """Foldable model, variant and colour by HQ, without all-zero lines."""
    return sk.colour_detail(foldable_frame(spark, root))


def sku_compare(spark: SparkSession, root: str) -> DataFrame:
    """Foldable model sales against the comparison window, flagging new models and an empty base."""
    return sk.sku_compare(foldable_frame(spark, root))


def report_sku(spark: SparkSession, root: str) -> DataFrame:
    """SKU drill-down report: all SKU blocks as one long frame."""
    return rp.as_long(rp.report_sku(sku_frame(spark, root)))


# --- alerts ------------------------------------------------------------------------------------

def top_contributors(spark: SparkSession, root: str) -> DataFrame:
    """The two HQs behind each rise or fall between consecutive business days."""
    return al.top_contributors(report_frame(spark, root))


def alert_sales_jump(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on large day-over-day company sales changes."""
    return al.alert_sales_jump(report_frame(spark, root))


def alert_hq_skew(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on HQ group shares far from the company share."""
    return al.alert_hq_skew(report_frame(spark, root))


def alert_sku_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Alerts when one SKU dominates a watched group."""
    src = _src(root)
    return al.alert_sku_concentration(src.mart(spark), normalised_mart(spark, src), hq_rules(spark, src),
                                      SkuParams())


def alert_top_group(spark: SparkSession, root: str) -> DataFrame:
    """The leading device group, SIM-only excluded."""
    return al.alert_top_group(report_frame(spark, root))


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """All alerts of the period in one ordered feed."""
    rf = report_frame(spark, root)
    return al.alert_feed(rf, _src(root).mart(spark), rp.sku_params_for(rf))


def alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """The alert feed as readable messages with display labels."""
    src = _src(root)
    rf = report_frame(spark, root)
    return al.alert_messages(rf, src.mart(spark), rp.sku_params_for(rf))


def alert_month_series(spark: SparkSession, root: str) -> DataFrame:
    """Company sales per business day of the month holding the period end."""
    return al.alert_month_series(report_frame(spark, root))

