"""Operators on small hand-made rows: rule corner cases, zero denominators, ties, NULLs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.config import ReportParams
from salesmart.functions.expr import like, pct, shift_months
from salesmart.functions.rules import DeviceRules, HqRules
from salesmart.operators import build as bd
from salesmart.operators import calendar as cal
from salesmart.operators.context import ReportFrame
from salesmart.operators.overview import by_group, kpi_total
from salesmart.schemas import FACT_SCHEMA
from salesmart.sources.gateway import typed_result

HQ_ROWS = [("Capital", 1, "Capital", True), ("Harbor", 2, "Harbor", True),
           ("Sky Service", 10, "skyService", False), ("Sky Service", 10, "SkyService", False),
           ("Enterprise", 8, "Enterprise Biz", False)]


@pytest.fixture(scope="module")
def hq(spark):
    return HqRules.from_df(spark.createDataFrame(HQ_ROWS, "hq string, hq_rank int, prefix string, b2c boolean"))


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_like_without_escape(spark):
    df = one_col(spark, ["a\\b", "ab", "axb", None])
    got = df.select("v", like(F.col("v"), "a\\b").alias("m"), like(F.col("v"), "a_b").alias("u")).collect()
    res = {r.v: (r.m, r.u) for r in got}
    assert res["a\\b"] == (True, True)
    assert res["ab"] == (False, False)
    assert res["axb"] == (False, True)
    assert res[None] == (None, None)


def test_hq_mapping(spark, hq):
    names = ["  Capital  ", "Capital Marketing Office", "capital office", "Ｃａｐｉｔａｌ Office", "sky Service HQ",
             "Sky  Service", "Enterprise Biz HQ", "Enterprise", "#", "", None, "Harborside"]
    got = {r.v: r.h for r in one_col(spark, names).select("v", hq.hq_expr("v").alias("h")).collect()}
    assert got["  Capital  "] == "Capital"
    assert got["Capital Marketing Office"] == "Capital"
    assert got["capital office"] is None
    assert got["Ｃａｐｉｔａｌ Office"] is None
    assert got["sky Service HQ"] == "Sky Service"
    assert got["Sky  Service"] == "Sky Service"
    assert got["Enterprise Biz HQ"] == "Enterprise"
    assert got["Enterprise"] == "Enterprise"
    assert got["#"] is None and got[""] is None and got[None] is None
    assert got["Harborside"] == "Harbor"


def test_pct_rounding_and_zero(spark):
    df = spark.createDataFrame([(1, 8), (0, 0), (-3, 8), (1, 3), (5, 0)], "p bigint, w bigint")
    got = [r.s for r in df.select(pct("p", "w").alias("s")).collect()]
    assert got == [12.5, 0.0, -37.5, 33.3, 0.0]
    half = spark.createDataFrame([(1, 400), (3, 400)], "p bigint, w bigint")
    assert [r.s for r in half.select(pct("p", "w").alias("s")).collect()] == [0.2, 0.8]


def test_storage_rules(spark):
    rows = [("C1", "256", "X_1TB", "S"), (None, None, "X_1TB", "S"), (None, None, "X_2T", "S"),
            (None, None, "X_0512G", "S"), (None, None, "X_64GB", "S"), (None, None, "X_128", "Orbit 17"),
            (None, None, "X_128", None), (None, None, "X_2023", "S"), (None, None, "X_2023", "Nova Fold8"),
            (None, None, None, "Flip8"), (None, None, "X_1064", "S")]
    df = spark.createDataFrame(rows, "k string, code_storage string, nm string, series string")
    got = [r.s for r in df.select(bd.storage_expr("code_storage", "nm", "series").alias("s")).collect()]
    assert got == ["256", "1024", "2048", "0512", "64", None, "128", None, "256", "256", None]


def test_device_rules_first_match(spark):
    rules = DeviceRules.from_df(spark.createDataFrame(
        [(1, "SIMonly", "usim_indpnd_svc_yn", "Y"), (2, "Nova26", "eqp_mdl_petnm_2", "%N26%"),
         (3, "Orbit17", "eqp_mdl_petnm_2", "%Orbit%17%")],
        "rule_no int, device_group string, field string, pattern string"))
    rows = [("Y", "N", None, "Nova N26"), ("N", "N", None, "  Nova N26  "), ("N", "N", None, "nova n26"),
            ("N", "N", None, "Orbit X 17"), ("N", "N", None, None)]
    df = spark.createDataFrame(rows, "usim_indpnd_svc_yn string, old_eqp_yn string, mdl_factory_nm string, "
                                     "eqp_mdl_petnm_2 string")
    got = [(r.g, r.s) for r in df.select(rules.group_expr().alias("g"), rules.sim_only_expr().alias("s")).collect()]
    assert got == [("SIMonly", "Y"), ("Nova26", "N"), ("Etc", "N"), ("Orbit17", "N"), ("Etc", "N")]


def test_model_latest_ties(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    mm = spark.createDataFrame(
        [("A", "a1", t1, "N"), ("A", "a2", t2, "N"), ("A", "a3", t2, "N"), ("A", "a9", t2, "Y"),
         ("B", None, t1, "N"), ("B", "b1", None, "N"), ("C", "c1", t2, "n"), ("D", "d", t1, "N"), ("D", "d", t1, "N")],
        "eqp_mdl_cd string, eqp_mdl_nm string, audit_dtm timestamp, del_flag string")
    got = {r.eqp_mdl_cd: (r.eqp_mdl_nm, r.versions) for r in bd.model_latest(mm).collect()}
    assert got == {"A": ("a3", 3), "B": (None, 2), "D": ("d", 2)}


def test_colour_lookup_one_row_per_code(spark):
    cm = spark.createDataFrame([("A", "CL01", "N"), ("A", "CL03", "N"), ("A", "CL09", "Y"), ("B", "CL05", "N"),
                                ("C", "CL07", "Y")], "eqp_mdl_cd string, color_cd string, del_flag string")
    cc = spark.createDataFrame([("CL03", "Violet"), ("CL03", "Green"), ("CL05", None)], "color_cd string, color_nm string")
    got = {r.eqp_mdl_cd: (r.color_cd, r.color_nm) for r in bd.colour_lookup(cm, cc).collect()}
    assert got == {"A": ("CL03", "Violet"), "B": ("CL05", None)}


def _fact(spark, rows):
    base = {f.name: None for f in FACT_SCHEMA.fields}
    full = []
    for r in rows:
        d = dict(base, data_shr_cd="1", spcl_eqp_cl_nm="1", tblt_exclsv_cl_cd="1", second_device_nm="1",
                 usim_indpnd_svc_yn="N", old_eqp_yn="N", eqp_mdl_cd="M1", mkt_div_org_id="1",
                 load_dtm=dt.datetime(2026, 1, 2))
        d.update(r)
        full.append(tuple(d[f.name] for f in FACT_SCHEMA.fields))
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_unpivot_types_and_eligibility(spark):
    fact = _fact(spark, [
        dict(rslt_id=1, proc_dt="20260101", proc_ym="202601", new_010_rslt_cnt=2),
        dict(rslt_id=2, proc_dt="20260101", proc_ym="202601", mnp_in_rslt_cnt=-1, bchg_biz_co_cd="RV1"),
        dict(rslt_id=3, proc_dt="20260101", proc_ym="202601", mnp_in_rslt_cnt=4, bchg_biz_co_cd="rv1"),
        dict(rslt_id=4, proc_dt="20260101", proc_ym="202601", eqp_chg_rslt_cnt=5, new_010_rslt_cnt=1),
        dict(rslt_id=5, proc_dt="20260101", proc_ym="202601", eqp_chg_rslt_cnt=7, data_shr_cd=" 1"),
        dict(rslt_id=6, proc_dt="20260101", proc_ym="202601"),
        dict(rslt_id=7, proc_dt="20241201", proc_ym="202412", new_010_rslt_cnt=9),
    ])
    got = sorted((r.rslt_id, r.scrb_type, r.cnt) for r in bd.activation_unpivot(fact).collect())
    assert got == [(1, "NEW", 2), (2, "MNO_PORT", -1), (3, "MVNO_PORT", 4), (4, "NEW", 1), (4, "UPGRADE", 5)]


def test_mart_sums_equal_grains(spark):
    day = dict(proc_dt="20260801", proc_ym="202608", eqp_mdl_petnm_2="Nova N26")
    fact = _fact(spark, [
        dict(day, rslt_id=1, new_010_rslt_cnt=2),
        dict(day, rslt_id=2, new_010_rslt_cnt=3, eqp_chg_rslt_cnt=1),
        dict(day, rslt_id=3, new_010_rslt_cnt=-5, agrmt_cl_nm="24 months"),
        dict(day, rslt_id=4, new_010_rslt_cnt=9, second_device_nm="2"),
        dict(day, rslt_id=5, mnp_in_rslt_cnt=4, bchg_biz_co_cd="RV2", eqp_mdl_cd="M9", eqp_mdl_petnm_2="Flip8"),
    ])
    inputs = bd.BuildInputs(
        fact=fact,
        model_master=spark.createDataFrame([("M1", "X_128", dt.datetime(2025, 1, 1), "N"), ("M1", "X_1TB", dt.datetime(2025, 2, 1), "N")],
                                           "eqp_mdl_cd string, eqp_mdl_nm string, audit_dtm timestamp, del_flag string"),
        color_master=spark.createDataFrame([("M1", "CL03", "N"), ("M1", "CL01", "N")],
                                           "eqp_mdl_cd string, color_cd string, del_flag string"),
        color_codes=spark.createDataFrame([("CL01", "Violet"), ("CL03", "Green")], "color_cd string, color_nm string"),
        storage_codes=spark.createDataFrame([], "eqp_mdl_cd string, storage string"),
        device_rules=spark.createDataFrame([(1, "Nova26", "eqp_mdl_petnm_2", "%N26%")],
                                           "rule_no int, device_group string, field string, pattern string"))
    got = {(r.scrb_type, r.agree_type, r.device_group, r.storage, r.ext_dim_1, r.sales_cnt, r.subscriber_cnt, r.exec_dow, r.exec_dow_idx)
           for r in bd.mart_build(inputs).collect()}
    saturday = ("Saturday", 6)
    assert got == {("NEW", None, "Nova26", "1024", "Green", 5, 5, *saturday),
                   ("UPGRADE", None, "Nova26", "1024", "Green", 1, 1, *saturday),
                   ("NEW", "24 months", "Nova26", "1024", "Green", -5, -5, *saturday),
                   ("MNO_PORT", None, "Etc", "256", None, 4, 4, *saturday)}


def _norm_rows(spark, rows):
    return spark.createDataFrame(
        rows, "exec_dt string, exec_ym string, hq string, device_group string, sim_only string, scrb_type string, "
              "chnl_l string, agree_type string, sales_cnt bigint")


def test_empty_period_and_negative_days(spark, hq):
    norm = _norm_rows(spark, [("20260101", "202601", "Capital", "Nova26", "N", "NEW", None, None, -5),
                              ("20260102", "202601", "Harbor", "Etc", "N", "NEW", None, None, 3)])
    rf = ReportFrame(norm, hq, ReportParams(start="20250101", end="20250131"))
    assert kpi_total(rf).collect()[0].total_sales == 0
    rows = {r.device_group: (r.sales, r.share, r.rank) for r in by_group(rf).collect()}
    assert rows == {"Nova26": (0, 0.0, 1), "Etc": (0, 0.0, 2)}
    # no day reaches the threshold: every day is kept
    assert sorted(r.exec_dt for r in cal.kept_days(cal.operating_days(norm, 10)).collect()) == ["20260101", "20260102"]


def test_compare_modes(spark, hq):
    norm = _norm_rows(spark, [("20260330", "202603", "Capital", "Nova26", "N", "NEW", None, None, 50),
                              ("20260331", "202603", "Capital", "Nova26", "N", "NEW", None, None, 50)])
    od = cal.operating_days(norm, 10)
    assert cal.compare_window(od, "prev_month", "20260301", "20260331") == ("20260201", "20260228")
    assert cal.compare_window(od, "prev_year", "20240229", "20240229") == ("20230228", "20230228")
    assert cal.compare_window(od, "prev_day", "20260331", "20260331") == ("20260330", "20260330")
    assert cal.compare_window(od, "prev_day", "20260330", "20260330") == ("20260329", "20260329")
    assert cal.compare_window(od, "none", "20260301", "20260331") is None
    assert cal.compare_window(od, "custom", "20260301", "20260331", "20260101", None) is None
    assert shift_months("20260331", -1) == "20260228"


def test_typed_result_cells(spark):
    cols = spark.createDataFrame([("e", 1, "a", "BIGINT"), ("e", 2, "b", "double"), ("e", 3, "c", "bool"),
                                  ("e", 4, "d", "decimal(12,2)"), ("e", 5, "f", None)],
                                 "exec_id string, ordinal int, col_name string, col_type string")
    rows = spark.createDataFrame([("e", 1, [" 42 ", "1e3", "YES", "1.50", "x"]),
                                  ("e", 2, ["1,204", "NaN", "no", "", None]),
                                  ("e", 3, ["99999999999999999999", "-inf"])],
                                 "exec_id string, row_no bigint, cells array<string>")
    got = {(r.row_no, r.ordinal): (r.int_value, r.float_value, r.bool_value, r.text_value)
           for r in typed_result(cols, rows).collect()}
    assert got[(1, 1)] == (42, None, None, None)
    assert got[(1, 2)] == (None, 1000.0, None, None)
    assert got[(1, 3)] == (None, None, True, None)
    assert got[(1, 4)] == (None, None, None, "1.50")
    assert got[(1, 5)] == (None, None, None, "x")
    assert got[(2, 1)] == (None, None, None, "1,204")
    v = got[(2, 2)]
    assert v[0] is None and v[1] != v[1] and v[2] is None and v[3] is None
    assert got[(2, 3)] == (None, None, False, None)
    assert got[(2, 4)] == (None, None, None, None)
    assert got[(3, 1)] == (None, None, None, "99999999999999999999")
    assert got[(3, 2)] == (None, float("-inf"), None, None)
    assert got[(3, 3)] == (None, None, None, None)


def test_prepare_mart_coerces_text_counts(spark):
    from salesmart.operators.normalise import prepare_mart
    df = spark.createDataFrame([("20260105", "12"), ("20260106", "1.9"), ("20260107", "N/A"), ("20260108", None),
                                ("20260109", "-3")], "exec_dt string, sales_cnt string")
    got = [(r.exec_ym, r.sales_cnt) for r in prepare_mart(df).orderBy("exec_dt").collect()]
    assert got == [("202601", 12), ("202601", 1), ("202601", 0), ("202601", 0), ("202601", -3)]


def test_load_window_and_labels(spark):
    from salesmart.functions.expr import label
    assert cal.load_window_start("202608") == "202501"
    assert cal.load_window_start("202712") == "202501"
    assert cal.load_window_start("202412", floor="202501") == "202312"
    df = one_col(spark, ["MNO_PORT", "X", None])
    got = [r.l for r in df.select(label("v", {"MNO_PORT": "Port-in (network)"}).alias("l")).collect()]
    assert got == ["Port-in (network)", "X", None]


def test_smoke_probe_reports_missing_and_empty_sources(spark, root_dir):
    import os
    from salesmart.operators.quality import smoke_probe
    from salesmart.session import run_dir
    from salesmart.sources.tables import read_table
    empty = run_dir(spark, "probe") + "/empty.parquet"
    spark.createDataFrame([], "a int").write.parquet(empty)
    paths = {"model_master": os.path.join(root_dir, "sf0.001", "model_master.parquet"),
             "missing": "/nonexistent/folder/missing.parquet", "empty": empty}
    got = {r.source: r.ok for r in smoke_probe(spark, paths, read_table).collect()}
    assert got == {"model_master": True, "missing": False, "empty": False}


def test_month_spine_with_reference_month(spark):
    mart = spark.createDataFrame([("202608",)], "exec_ym string")
    rows = [(r.ym, r.recent) for r in cal.month_spine(mart, ref_ym="202412").orderBy("ym").collect()]
    assert rows[0] == ("202312", False) and rows[-2:] == [("202411", True), ("202412", True)]
    assert len(rows) == 13
    latest = [(r.ym, r.recent) for r in cal.month_spine(mart).orderBy("ym").collect()]
    assert latest[0] == ("202501", False) and latest[-1] == ("202608", True) and len(latest) == 20
