"""Declared schemas of the raw fact and the stored mart.

Reading with a declared schema skips inference, keeps column order stable
and makes a drifted source fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()

FACT_SCHEMA = T.StructType(
    [
        T.StructField("rslt_id", L),
        T.StructField("proc_dt", S),
        T.StructField("proc_ym", S),
        T.StructField("mkt_div_org_id", S),
        T.StructField("mkt_div_org_nm", S),
        T.StructField("eqp_mdl_cd", S),
        T.StructField("eqp_mdl_petnm_2", S),
        T.StructField("mdl_factory_nm", S),
        T.StructField("usim_indpnd_svc_yn", S),
        T.StructField("old_eqp_yn", S),
        T.StructField("bchg_biz_co_cd", S),
        T.StructField("dsnet_chnl_grp_nm", S),
        T.StructField("agrmt_cl_nm", S),
        T.StructField("new_010_rslt_cnt", L),
        T.StructField("mnp_in_rslt_cnt", L),
        T.StructField("eqp_chg_rslt_cnt", L),
        T.StructField("data_shr_cd", S),
        T.StructField("spcl_eqp_cl_nm", S),
        T.StructField("tblt_exclsv_cl_cd", S),
        T.StructField("second_device_nm", S),
        T.StructField("load_dtm", TS),
    ]
)

COUNT_COLUMNS = ("new_010_rslt_cnt", "mnp_in_rslt_cnt", "eqp_chg_rslt_cnt")
ELIGIBILITY_FLAGS = ("data_shr_cd", "spcl_eqp_cl_nm", "tblt_exclsv_cl_cd", "second_device_nm")

# The 56 columns of the stored mart, in table order.
_MART_FIELDS = (
    [("exec_dt", S), ("exec_ym", S), ("exec_year", I), ("exec_month", I), ("exec_day", I),
     ("exec_dow", S), ("exec_dow_idx", L)]
    + [(c, S) for c in (
        "mkt_div_org_cd", "mkt_div_org_nm", "device_group", "sub_model", "storage",
        "raw_series_nm", "brand_nm", "mfact", "sim_only", "scrb_type", "agree_type",
        "chnl_l", "chnl_m", "comb_gubun", "fee_group", "device_tier",
        "ext_dim_1", "ext_dim_2", "ext_dim_3")]
    + [(c, L) for c in (
        "sales_cnt", "subscriber_cnt", "agency_cnt", "model_variety_cnt",
        "fee_prod_variety_cnt", "additional_cost_yn_cnt")]
    + [(c, D) for c in (
        "own_tot_cost_sum", "own_pr_mny_sum", "own_pr_mny_wire_sum", "notc_supm_sum",
        "feeprod_discount_sum", "mfact_pr_mny_sum", "additional_cost_sum", "tot_cost_sum",
        "tot_pr_mny_sum", "own_tot_cost_avg", "own_pr_mny_avg", "tot_cost_avg",
        "tot_pr_mny_avg", "bas_fee_amt_avg", "discount_24m_avg", "scrb_arpu_avg",
        "out_prc_avg", "ltv_sum", "ltv_avg", "ext_metric_1", "ext_metric_2",
        "ext_metric_3", "ext_metric_4", "ext_metric_5")]
)

MART_SCHEMA = T.StructType([T.StructField(n, t) for n, t in _MART_FIELDS])
MART_COLUMNS = tuple(f.name for f in MART_SCHEMA.fields)

# Grain of the built mart: one row per distinct combination, NULLs together.
MART_GRAIN = (
    "exec_dt", "mkt_div_org_cd", "mkt_div_org_nm", "device_group", "storage",
    "raw_series_nm", "mfact", "sim_only", "scrb_type", "agree_type", "chnl_l", "ext_dim_1",
)

# Columns reports cannot work without.
REQUIRED_MART_COLUMNS = (
    "exec_dt", "exec_ym", "mkt_div_org_nm", "device_group", "sim_only", "scrb_type", "sales_cnt",
)

# Grain of the normalised (reporting) mart.
REPORT_GRAIN = ("exec_dt", "exec_ym", "hq", "device_group", "sim_only", "scrb_type", "chnl_l", "agree_type")

# Small rule and master tables.
MODEL_MASTER_SCHEMA = T.StructType(
    [T.StructField("eqp_mdl_cd", S), T.StructField("eqp_mdl_nm", S),
     T.StructField("audit_dtm", TS), T.StructField("del_flag", S)])
COLOR_MASTER_SCHEMA = T.StructType(
    [T.StructField("eqp_mdl_cd", S), T.StructField("color_cd", S), T.StructField("del_flag", S)])
COLOR_CODES_SCHEMA = T.StructType([T.StructField("color_cd", S), T.StructField("color_nm", S)])
STORAGE_CODES_SCHEMA = T.StructType([T.StructField("eqp_mdl_cd", S), T.StructField("storage", S)])
DEVICE_RULES_SCHEMA = T.StructType(
    [T.StructField("rule_no", I), T.StructField("device_group", S),
     T.StructField("field", S), T.StructField("pattern", S)])
HQ_RULES_SCHEMA = T.StructType(
    [T.StructField("hq", S), T.StructField("hq_rank", I),
     T.StructField("prefix", S), T.StructField("b2c", T.BooleanType())])

TABLE_SCHEMAS = {
    "line_results": FACT_SCHEMA,
    "device_mart": MART_SCHEMA,
    "model_master": MODEL_MASTER_SCHEMA,
    "color_master": COLOR_MASTER_SCHEMA,
    "color_codes": COLOR_CODES_SCHEMA,
    "storage_codes": STORAGE_CODES_SCHEMA,
    "device_rules": DEVICE_RULES_SCHEMA,
    "hq_rules": HQ_RULES_SCHEMA,
}
