"""Data-quality checks on the raw fact, the masters and the stored mart.

Every check is a single grouped aggregation (partial aggregation first, so
hot keys collapse map-side) whose output is small: one row per month, per
key that violates, or per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AGREE_TYPES, CHANNELS, FALLBACK_GROUP
from ..functions.expr import any_of, date_text, to_date, utc_date
from ..functions.rules import DeviceRules
from ..schemas import COUNT_COLUMNS, ELIGIBILITY_FLAGS, MART_SCHEMA, REQUIRED_MART_COLUMNS
from .build import eligibility, model_latest, source_totals, storage_expr
from .normalise import sales


def mart_profile(mart: DataFrame) -> DataFrame:
    """Row count, date span, distinct months, total sales and missing required columns."""
    present = set(mart.columns)
    missing = [c for c in REQUIRED_MART_COLUMNS if c not in present]

    def maybe(name: str, fn, default):
        return fn(F.col(name)) if name in present else default

    return mart.agg(
        F.count(F.lit(1)).alias("n_rows"),
        maybe("exec_dt", F.min, F.lit(None).cast("string")).cast("string").alias("min_dt"),
        maybe("exec_dt", F.max, F.lit(None).cast("string")).cast("string").alias("max_dt"),
        maybe("exec_ym", F.countDistinct, F.lit(0)).cast("bigint").alias("months"),
        maybe("sales_cnt", lambda c: F.coalesce(F.sum(F.coalesce(c, F.lit(0))), F.lit(0)), F.lit(0))
        .cast("bigint").alias("total_sales"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
    )


def fill_rate(mart: DataFrame) -> DataFrame:
    """Per month and group: rows, rows with storage / colour filled, and fill percentages."""
    storage_ok = F.col("storage").isNotNull() & (F.col("storage") != "")
    return (mart.groupBy("exec_ym", "device_group")
                .agg(F.count(F.lit(1)).alias("rows_total"),
                     F.count_if(storage_ok).alias("storage_filled"),
                     F.count_if(F.col("ext_dim_1").isNotNull()).alias("color_filled"))
                .withColumn("sto_pct", F.bround(F.col("storage_filled") * 100.0 / F.col("rows_total"), 1))
                .withColumn("clr_pct", F.bround(F.col("color_filled") * 100.0 / F.col("rows_total"), 1)))


def duplicate_keys(model_master: DataFrame, color_master: DataFrame, color_codes: DataFrame) -> DataFrame:
    """Join keys that repeat in the dimension tables (fan-out risk)."""
    valid = F.col("del_flag") == F.lit("N")

    def dup(df: DataFrame, name: str, key: str) -> DataFrame:
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
                  .where(F.col("cnt") > 1)
                  .select(F.lit(name).alias("check_name"), F.col(key).cast("string").alias("key_value"), "cnt"))

    return (dup(model_master.where(valid), "model_raw", "eqp_mdl_cd")
            .unionByName(dup(model_latest(model_master), "model_latest", "eqp_mdl_cd"))
            .unionByName(dup(color_master.where(valid), "color_master", "eqp_mdl_cd"))
            .unionByName(dup(color_codes, "color_codes", "color_cd")))


def reconcile_totals(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Eligible raw totals vs stored mart totals per month (fan-out or stale loads show as diff)."""
    ok = eligibility()
    src = (fact.groupBy(F.col("proc_ym").alias("ym"))
               .agg(F.sum(F.when(ok, source_totals(fact)).otherwise(0)).cast("bigint").alias("source_total"),
                    F.count_if(ok).alias("source_rows"),
                    F.lit(0).cast("bigint").alias("mart_total"), F.lit(0).cast("bigint").alias("mart_rows")))
    tgt = (mart.groupBy(F.col("exec_ym").alias("ym"))
               .agg(F.lit(0).cast("bigint").alias("source_total"), F.lit(0).cast("bigint").alias("source_rows"),
                    F.sum(sales()).cast("bigint").alias("mart_total"),
                    F.count(F.lit(1)).alias("mart_rows")))
    return (src.unionByName(tgt).groupBy("ym")
               .agg(*[F.sum(c).cast("bigint").alias(c)
                      for c in ("source_total", "source_rows", "mart_total", "mart_rows")])
               .withColumn("diff", (F.col("mart_total") - F.col("source_total")).cast("bigint")))


def unknown_values(mart: DataFrame, rules: DeviceRules) -> DataFrame:
    """Stored values outside the canonical lists, per axis, with row counts."""
    known = {
        "device_group": tuple(rules.groups) + (FALLBACK_GROUP,),
        "chnl_l": CHANNELS,
        "agree_type": AGREE_TYPES,
    }
    pre = mart.groupBy("device_group", "chnl_l", "agree_type").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("value"),
                               (F.col(a).isNotNull() & ~F.col(a).isin(*vals)).alias("unknown"))
                      for a, vals in known.items()])
    return (pre.select("n", F.inline(pairs)).where("unknown")
               .groupBy("axis", "value").agg(F.sum("n").cast("bigint").alias("n_rows")))


def smoke_probe(spark: SparkSession, paths: dict[str, str], read) -> DataFrame:
    """Whether each source can be read and holds at least one row.

    ``read(spark, path, name)`` opens a table; a missing or unreadable table
    reports ``ok = false`` instead of failing the job.  All openable tables are
    probed in one job (at most one row each); if that job fails, each table is
    probed on its own to find the unreadable one.
    """
    opened: dict[str, DataFrame] = {}
    ok: dict[str, bool] = {}
    for name, path in paths.items():
        try:
            opened[name] = read(spark, path, name)
        except Exception:  # a source that cannot even be opened is not usable
            ok[name] = False
    firsts = [df.limit(1).select(F.lit(name).alias("source")) for name, df in opened.items()]
    try:
        present = set()
        if firsts:
            probe = firsts[0]
            for f in firsts[1:]:
                probe = probe.unionByName(f)
            present = {r["source"] for r in probe.collect()}
        ok.update({name: name in present for name in opened})
    except Exception:  # some source fails while being read: probe one by one
        for name, df in opened.items():
            try:
                ok[name] = df.limit(1).count() > 0
            except Exception:  # this source fails while being read
                ok[name] = False
    return spark.createDataFrame([(n, ok[n]) for n in paths], "source string, ok boolean")


def attribute_combos(mart: DataFrame, group: str = "Fold8", ym: str = "202608") -> DataFrame:
    """Sales by series, storage and colour for one group and month."""
    return (mart.where((F.col("device_group") == F.lit(group)) & (F.col("exec_ym") == F.lit(ym)))
                .groupBy("raw_series_nm", "storage", F.col("ext_dim_1").alias("color"))
                .agg(F.sum(sales()).cast("bigint").alias("sales")))


def storage_preview(fact: DataFrame, model_master: DataFrame, storage_codes: DataFrame,
                    ym: str = "202607", limit: int = 300) -> DataFrame:
    """Storage extracted per series and every valid model-name version in one month (a preview)."""
    pairs = (fact.where((F.col("proc_ym") == F.lit(ym)) & eligibility())
                 .select("eqp_mdl_cd", "eqp_mdl_petnm_2").distinct())
    versions = (model_master.where(F.col("del_flag") == F.lit("N"))
                            .select("eqp_mdl_cd", "eqp_mdl_nm"))
    listed = storage_codes.groupBy("eqp_mdl_cd").agg(F.max("storage").alias("code_storage"))
    dim = versions.join(listed, "eqp_mdl_cd", "left")
    out = (pairs.join(dim, "eqp_mdl_cd", "inner")
                .select("eqp_mdl_petnm_2", "eqp_mdl_nm",
                        storage_expr("code_storage", "eqp_mdl_nm", "eqp_mdl_petnm_2").alias("storage_extracted"))
                .distinct())
    return (out.orderBy(F.col("eqp_mdl_petnm_2").asc_nulls_first(), F.col("eqp_mdl_nm").asc_nulls_first(),
                        F.col("storage_extracted").asc_nulls_first())
               .limit(limit))


def early_code_usage(fact: DataFrame, storage_codes: DataFrame, launch_ym: str = "202608") -> DataFrame:
    """Launch-reserved codes seen in the raw fact before their launch month."""
    reserved = storage_codes.select("eqp_mdl_cd").distinct()
    return (fact.where(F.col("proc_ym") < F.lit(launch_ym))
                .join(reserved, "eqp_mdl_cd", "left_semi")
                .groupBy("proc_ym", "eqp_mdl_cd", "eqp_mdl_petnm_2")
                .agg(F.count(F.lit(1)).alias("c")))


def _month_index_ym(ym: Column) -> Column:
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 5, 2).cast("int")


def late_corrections_missed(fact: DataFrame) -> DataFrame:
    """Eligible rows that arrive after the two-month refresh window has left their month."""
    arrival = utc_date("load_dtm")
    load_month = F.year(arrival) * 12 + F.month(arrival)
    missed = (load_month - _month_index_ym(F.col("proc_ym"))) >= 2
    lag_days = F.datediff(arrival, to_date("proc_dt"))
    return (fact.where(eligibility())
                .groupBy("proc_ym")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(missed).alias("late_rows"),
                     F.coalesce(F.sum(F.when(missed, source_totals(fact))), F.lit(0)).cast("bigint").alias("late_sales"),
                     F.max(F.when(missed, lag_days)).cast("int").alias("max_lag_days")))


def fact_validation(fact: DataFrame) -> DataFrame:
    """Violations of the documented raw-fact shape, per month and check."""
    filled = [F.col(c).isNotNull().cast("int") for c in COUNT_COLUMNS]
    n_filled = filled[0] + filled[1] + filled[2]
    flag_bad = any_of(F.col(f).isNull() | ~F.col(f).isin("1", "2") for f in ELIGIBILITY_FLAGS)
    d = to_date("proc_dt")
    bad_date = ~(F.col("proc_dt").rlike(r"^[0-9]{8}$") & d.isNotNull()
                 & (date_text(d) == F.col("proc_dt"))) | F.col("proc_dt").isNull()
    mismatch = ~F.col("proc_ym").eqNullSafe(F.substring("proc_dt", 1, 6))
    checks = F.array(
        F.struct(F.lit("counts_none").alias("check_name"), (n_filled == 0).alias("bad")),
        F.struct(F.lit("counts_many").alias("check_name"), (n_filled >= 2).alias("bad")),
        F.struct(F.lit("flag_value").alias("check_name"), F.coalesce(flag_bad, F.lit(True)).alias("bad")),
        F.struct(F.lit("month_mismatch").alias("check_name"), mismatch.alias("bad")),
        F.struct(F.lit("bad_date").alias("check_name"), F.coalesce(bad_date, F.lit(True)).alias("bad")),
    )
    row_checks = (fact.select("proc_ym", source_totals(fact).alias("s"), F.inline(checks))
                      .where("bad")
                      .groupBy("proc_ym", "check_name")
                      .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("s").cast("bigint").alias("sales")))
    # Copies share one delivery id; every copy after the first is a repeat.  Partial
    # aggregation folds a heavily repeated id into one row per task before the shuffle.
    repeats = (fact.groupBy("rslt_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.max("proc_ym").alias("proc_ym"),
                        F.max(source_totals(fact)).alias("s"))
                   .where(F.col("n") > 1)
                   .groupBy("proc_ym")
                   .agg(F.sum(F.col("n") - 1).cast("bigint").alias("n_rows"),
                        F.sum((F.col("n") - 1) * F.col("s")).cast("bigint").alias("sales"))
                   .withColumn("check_name", F.lit("repeat")))
    return row_checks.unionByName(repeats).select("proc_ym", "check_name", "n_rows", "sales")


def mart_schema_check(spark: SparkSession, actual) -> DataFrame:
    """Compare a table schema (as read) with the 56-column mart layout, column by column."""
    expected = {f.name: f.dataType.simpleString() for f in MART_SCHEMA.fields}
    found = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(actual.fields)}
    rows = []
    for name in list(expected) + [n for n in found if n not in expected]:
        exp = expected.get(name)
        pos, act = found.get(name, (None, None))
        status = ("missing" if act is None else "extra" if exp is None
                  else "ok" if exp == act else "type")
        rows.append((name, exp, act, pos, status))
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, col_position int, status string")



def fact_month_profile(fact: DataFrame, storage_codes: DataFrame, launch_ym: str = "202608") -> DataFrame:
    """Per processing month, every raw-fact check that needs no key shuffle, in one scan.

    Reconciliation totals, missed late corrections, shape violations and early use
    of reserved codes are conditional counts over the same rows, so a quality run
    reads the (largest) table once for all of them.
    """
    reserved = storage_codes.select("eqp_mdl_cd").distinct().withColumn("reserved", F.lit(True))
    ok = eligibility()
    arrival = utc_date("load_dtm")
    missed = ok & (((F.year(arrival) * 12 + F.month(arrival)) - _month_index_ym(F.col("proc_ym"))) >= 2)
    filled = [F.col(c).isNotNull().cast("int") for c in COUNT_COLUMNS]
    n_filled = filled[0] + filled[1] + filled[2]
    flag_bad = F.coalesce(any_of(F.col(f).isNull() | ~F.col(f).isin("1", "2") for f in ELIGIBILITY_FLAGS),
                          F.lit(True))
    d = to_date("proc_dt")
    bad_date = F.coalesce(~(F.col("proc_dt").rlike(r"^[0-9]{8}$") & d.isNotNull()
                            & (date_text(d) == F.col("proc_dt"))), F.lit(True))
    early = F.coalesce(F.col("reserved"), F.lit(False)) & (F.col("proc_ym") < F.lit(launch_ym))
    s = source_totals(fact)
    return (fact.join(reserved, "eqp_mdl_cd", "left")
                .groupBy("proc_ym")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(ok).alias("eligible_rows"),
                     F.sum(F.when(ok, s).otherwise(0)).cast("bigint").alias("eligible_total"),
                     F.count_if(missed).alias("late_rows"),
                     F.count_if(n_filled == 0).alias("counts_none"),
                     F.count_if(n_filled >= 2).alias("counts_many"),
                     F.count_if(flag_bad).alias("flag_value"),
                     F.count_if(~F.col("proc_ym").eqNullSafe(F.substring("proc_dt", 1, 6))).alias("month_mismatch"),
                     F.count_if(bad_date).alias("bad_date"),
                     F.count_if(early).alias("early_rows")))


def repeated_deliveries(fact: DataFrame) -> DataFrame:
    """Rows delivered more than once (every copy after the first), per processing month."""
    return (fact.groupBy("rslt_id")
                .agg(F.count(F.lit(1)).alias("n"), F.max("proc_ym").alias("proc_ym"))
                .where(F.col("n") > 1)
                .groupBy("proc_ym").agg(F.sum(F.col("n") - 1).cast("bigint").alias("repeats")))
