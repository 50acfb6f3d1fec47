"""Mart build: raw activation fact -> daily device-sales mart rows.

Plan shape (one Spark job, one shuffle):

  scan fact (pruned columns, month + flag filters pushed to Parquet)
  -> unpivot the three count columns in the same pass (``inline``)
  -> broadcast-join one per-model dimension (latest name, colour, listed storage)
  -> rule expressions for device group, SIM-only flag and storage
  -> partial + final hash aggregate on the mart grain

The per-model dimension is the union of three small masters, each reduced
to one row per model code *before* the join, so the join cannot multiply
fact rows.  Summation is decomposable, so partial aggregation collapses
hot keys (one model code carries a large share of rows) map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (
    BARE_STORAGE_SUFFIXES, BARE_SUFFIX_EXCLUDED_SERIES, DEFAULT_SINCE_YM, DEFAULT_STORAGE,
    DEFAULT_STORAGE_SERIES, MNO_DONORS,
)
from ..functions.expr import all_of, any_of, col, date_parts, like
from ..functions.rules import DeviceRules
from ..schemas import COUNT_COLUMNS, ELIGIBILITY_FLAGS, MART_GRAIN, MART_SCHEMA
from ..sources.tables import Sources

UNPIVOT_COLUMNS = (
    "rslt_id", "proc_dt", "proc_ym", "mkt_div_org_id", "mkt_div_org_nm", "eqp_mdl_cd",
    "eqp_mdl_petnm_2", "mdl_factory_nm", "usim_indpnd_svc_yn", "old_eqp_yn",
    "dsnet_chnl_grp_nm", "agrmt_cl_nm",
)


@dataclass(frozen=True)
class BuildInputs:
    """Raw fact, masters and rules the mart build reads."""

    fact: DataFrame
    model_master: DataFrame
    color_master: DataFrame
    color_codes: DataFrame
    storage_codes: DataFrame
    device_rules: DataFrame

    @classmethod
    def from_sources(cls, spark: SparkSession, src: Sources, fact: DataFrame | None = None) -> "BuildInputs":
        return cls(
            fact=src.fact(spark) if fact is None else fact,
            model_master=src.read(spark, "model_master"),
            color_master=src.read(spark, "color_master"),
            color_codes=src.read(spark, "color_codes"),
            storage_codes=src.read(spark, "storage_codes"),
            device_rules=src.read(spark, "device_rules"),
        )


# --- fact side --------------------------------------------------------------------------------

def eligibility(flags: Sequence[str] = ELIGIBILITY_FLAGS, keep: str = "1") -> Column:
    """All eligibility flags exactly equal to the keep value (NULL, padded or '2' drop the row)."""
    return all_of(F.col(f) == F.lit(keep) for f in flags)


def eligible_fact(fact: DataFrame, since_ym: str | None = DEFAULT_SINCE_YM,
                  months: Sequence[str] | None = None) -> DataFrame:
    cond = eligibility()
    if since_ym is not None:
        cond = cond & (F.col("proc_ym") >= F.lit(since_ym))
    if months is not None:
        cond = cond & F.col("proc_ym").isin(*months)
    return fact.where(cond)


def port_in_type(donor: str | Column = "bchg_biz_co_cd") -> Column:
    """Port-ins from network operators vs virtual operators (case-sensitive codes)."""
    return F.when(col(donor).isin(*MNO_DONORS), F.lit("MNO_PORT")).otherwise(F.lit("MVNO_PORT"))


def unpivot_counts(df: DataFrame, keep: Sequence[str] = UNPIVOT_COLUMNS) -> DataFrame:
    """One row per non-NULL count column: (scrb_type, cnt), in a single pass over the input."""
    branches = F.array(
        F.struct(F.lit("NEW").alias("scrb_type"), F.col("new_010_rslt_cnt").alias("cnt")),
        F.struct(port_in_type().alias("scrb_type"), F.col("mnp_in_rslt_cnt").alias("cnt")),
        F.struct(F.lit("UPGRADE").alias("scrb_type"), F.col("eqp_chg_rslt_cnt").alias("cnt")),
    )
    return (df.select(*keep, F.inline(branches))
              .where(F.col("cnt").isNotNull()))


def activation_unpivot(fact: DataFrame, since_ym: str | None = DEFAULT_SINCE_YM,
                       months: Sequence[str] | None = None) -> DataFrame:
    """Eligible raw rows as one typed row per filled count column (the mart's input grain)."""
    return unpivot_counts(eligible_fact(fact, since_ym, months))


# --- dimensions --------------------------------------------------------------------------------

def model_latest(model_master: DataFrame) -> DataFrame:
    """Current valid name per model code.

    Latest ``audit_dtm`` wins (NULL lowest), ties to the greatest name (NULL
    lowest).  Expressed as ``max(struct)`` so it aggregates partially instead
    of sorting every version inside a window.
    """
    valid = model_master.where(F.col("del_flag") == F.lit("N"))
    return (valid.groupBy("eqp_mdl_cd")
                 .agg(F.max(F.struct("audit_dtm", "eqp_mdl_nm")).alias("m"),
                      F.count(F.lit(1)).alias("versions"))
                 .select("eqp_mdl_cd", F.col("m.eqp_mdl_nm").alias("eqp_mdl_nm"),
                         F.col("m.audit_dtm").alias("audit_dtm"), "versions"))


def colour_lookup(color_master: DataFrame, color_codes: DataFrame) -> DataFrame:
    """One colour code and decoded name per model code, never more than one row per code."""
    per_model = (color_master.where(F.col("del_flag") == F.lit("N"))
                             .groupBy("eqp_mdl_cd").agg(F.max("color_cd").alias("color_cd")))
    names = color_codes.groupBy("color_cd").agg(F.max("color_nm").alias("color_nm"))
    return (per_model.join(names, "color_cd", "left")
                     .select("eqp_mdl_cd", "color_cd", "color_nm"))


def code_storage(storage_codes: DataFrame) -> DataFrame:
    return (storage_codes.groupBy("eqp_mdl_cd")
                         .agg(F.max("storage").alias("code_storage")))


def model_dimension(inputs: BuildInputs) -> DataFrame:
    """Everything the build needs per model code, one row per code.

    The three masters are stacked and reduced by one aggregation on the model
    code (latest valid name, greatest valid colour code, listed capacity); only
    the colour decode is a second, tiny join on the colour code.
    """
    no_name = F.lit(None).cast("struct<audit_dtm:timestamp,eqp_mdl_nm:string>")
    no_text = F.lit(None).cast("string")
    valid = F.col("del_flag") == F.lit("N")
    models = inputs.model_master.where(valid).select(
        "eqp_mdl_cd", F.struct("audit_dtm", "eqp_mdl_nm").alias("latest"),
        no_text.alias("color_cd"), no_text.alias("storage"))
    colours = inputs.color_master.where(valid).select(
        "eqp_mdl_cd", no_name.alias("latest"), "color_cd", no_text.alias("storage"))
    listed = inputs.storage_codes.select(
        "eqp_mdl_cd", no_name.alias("latest"), no_text.alias("color_cd"), "storage")
    per_code = (models.unionByName(colours).unionByName(listed)
                .groupBy("eqp_mdl_cd")
                .agg(F.max("latest").alias("latest"), F.max("color_cd").alias("color_cd"),
                     F.max("storage").alias("code_storage")))
    names = inputs.color_codes.groupBy("color_cd").agg(F.max("color_nm").alias("color_nm"))
    return (per_code.join(names, "color_cd", "left")
                    .select("eqp_mdl_cd", F.col("latest.eqp_mdl_nm").alias("eqp_mdl_nm"), "color_nm",
                            "code_storage"))


# --- rule expressions --------------------------------------------------------------------------

def storage_expr(code_storage_col: str | Column, name: str | Column, series: str | Column) -> Column:
    """Storage capacity text: listed code capacity, else model-name suffix, else series default."""
    n, s = col(name), col(series)
    tb = r"_([0-9]+)(?:TB|T)\z"
    gb = r"_([0-9]+)(?:GB|G)\z"
    bare = r"_(" + "|".join(BARE_STORAGE_SUFFIXES) + r")\z"
    bare_allowed = s.isNull() | ~any_of(like(s, p) for p in BARE_SUFFIX_EXCLUDED_SERIES)
    tb_value = F.try_multiply(F.regexp_extract(n, tb, 1).try_cast("bigint"), F.lit(1024)).cast("string")
    return F.coalesce(
        col(code_storage_col),
        F.when(n.rlike(tb), tb_value),
        F.when(n.rlike(gb), F.regexp_extract(n, gb, 1)),
        F.when(n.rlike(bare) & bare_allowed, F.regexp_extract(n, bare, 1)),
        F.when(any_of(like(s, p) for p in DEFAULT_STORAGE_SERIES), F.lit(DEFAULT_STORAGE)),
    )


def classify_device(fact: DataFrame, rules: DeviceRules) -> DataFrame:
    """Device group and SIM-only flag of every distinct handset description."""
    keys = ["eqp_mdl_petnm_2", "mdl_factory_nm", "usim_indpnd_svc_yn", "old_eqp_yn"]
    return (fact.select(*keys).distinct()
                .select(*keys, rules.group_expr().alias("device_group"),
                        rules.sim_only_expr().alias("sim_only")))


def extract_storage(fact: DataFrame, model_master: DataFrame, storage_codes: DataFrame) -> DataFrame:
    """Storage per distinct (model code, series) of the fact."""
    pairs = fact.select("eqp_mdl_cd", "eqp_mdl_petnm_2").distinct()
    names = model_latest(model_master).select("eqp_mdl_cd", "eqp_mdl_nm")
    dim = names.join(code_storage(storage_codes), "eqp_mdl_cd", "full")
    return (pairs.join(dim, "eqp_mdl_cd", "left")
                 .select("eqp_mdl_cd", "eqp_mdl_petnm_2", "eqp_mdl_nm",
                         storage_expr("code_storage", "eqp_mdl_nm", "eqp_mdl_petnm_2").alias("storage")))


# --- the mart ----------------------------------------------------------------------------------

def mart_rows(unpivoted: DataFrame, dim: DataFrame, rules: DeviceRules) -> DataFrame:
    """Enrich unpivoted rows and sum them to the mart grain (56 columns)."""
    enriched = (unpivoted.join(dim, "eqp_mdl_cd", "left")
                .select(
                    F.col("proc_dt").alias("exec_dt"),
                    F.col("proc_ym").alias("exec_ym"),
                    F.col("mkt_div_org_id").alias("mkt_div_org_cd"),
                    "mkt_div_org_nm",
                    rules.group_expr().alias("device_group"),
                    storage_expr("code_storage", "eqp_mdl_nm", "eqp_mdl_petnm_2").alias("storage"),
                    F.col("eqp_mdl_petnm_2").alias("raw_series_nm"),
                    F.col("mdl_factory_nm").alias("mfact"),
                    rules.sim_only_expr().alias("sim_only"),
                    "scrb_type",
                    F.col("agrmt_cl_nm").alias("agree_type"),
                    F.col("dsnet_chnl_grp_nm").alias("chnl_l"),
                    F.col("color_nm").alias("ext_dim_1"),
                    "cnt",
                ))
    summed = (enriched.groupBy(*MART_GRAIN, "exec_ym")
                      .agg(F.sum("cnt").cast("bigint").alias("sales_cnt")))
    return to_mart_layout(summed.withColumn("subscriber_cnt", F.col("sales_cnt")))


def to_mart_layout(df: DataFrame) -> DataFrame:
    """Project onto the 56-column mart: derived date parts, typed NULLs for unused columns."""
    parts = date_parts("exec_dt")
    cols = []
    for f in MART_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in parts:
            cols.append(parts[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def mart_build(inputs: BuildInputs, since_ym: str | None = DEFAULT_SINCE_YM,
               months: Sequence[str] | None = None) -> DataFrame:
    """Mart rows built from the raw fact (lazy; nothing is written)."""
    rules = DeviceRules.from_df(inputs.device_rules)
    return mart_rows(activation_unpivot(inputs.fact, since_ym, months), model_dimension(inputs), rules)


def source_totals(fact: DataFrame) -> Column:
    """Sum of the three count columns with NULL as 0 (never ``a+b+c``, which is NULL if one is)."""
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in COUNT_COLUMNS), F.lit(0))
