"""Prepared figures, selectors, comparisons and corrections on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.config import ReportParams, Selectors
from salesmart.functions.rules import DeviceRules, HqRules
from salesmart.operators import alerts, normalise, overview, restatement, selectors
from salesmart.operators.context import ReportFrame
from salesmart.plans import queries as q
from salesmart.schemas import FACT_SCHEMA
from salesmart.session import run_dir
from salesmart.streaming import fact_stream as fs

NORM = ("exec_dt string, exec_ym string, hq string, device_group string, sim_only string, scrb_type string, "
        "chnl_l string, agree_type string, sales_cnt bigint")
RULES = HqRules((("North", 1, True), ("South", 2, False)), (("North", "North"), ("South", "South")))


def norm(spark, *rows):
    """Rows (day, hq, group, scrb, channel, agree, sales)."""
    return spark.createDataFrame([(d, d[:6], hq, g, "N", s, c, a, n) for d, hq, g, s, c, a, n in rows], NORM)


def test_each_selector_keeps_its_own_alternatives(spark):
    rows = norm(spark, ("20260801", "South", "Wide", "NEW", "Retail", "None", 1), ("20260801", "North", "Etc", "NEW", "", "x", 1),
                ("20260801", "North", "Zeta", "UPG", "Special", None, 1), ("20260801", "North", "Nova26", "UPGRADE", "retail ", None, 1))

    def lists(**chosen):
        got = {}
        for r in sorted(selectors.selector_values(rows, RULES, Selectors(**chosen)).collect(), key=lambda r: r.ord):
            got.setdefault(r.selector, []).append(r.value)
        return got

    assert lists() == {"scrb_type": ["NEW", "UPGRADE", "UPG"], "chnl_l": ["Retail", "Special", "", "retail "],
                       "agree_type": ["None", "x"], "hq": ["North", "South"], "device_group": ["Nova26", "Wide", "Etc", "Zeta"]}
    assert lists(scrb="UPGRADE", channel="Special") == {
        "scrb_type": ["NEW", "UPGRADE", "UPG"], "chnl_l": ["Special", "retail "], "hq": ["North"], "device_group": ["Zeta"]}
    assert lists(b2c=True)["chnl_l"] == ["Retail", "Special", "", "retail "] and lists(b2c=True)["hq"] == ["North"]


@pytest.mark.parametrize("custom", [{}, {"custom_start": "20250610", "custom_end": "20250620"}])
def test_modes_side_by_side_equal_each_on_its_own(spark, root_dir, custom):
    root = f"{root_dir}/odd"
    together = overview.report_compare_modes(q.report_frame(spark, root, ReportParams(**custom))).collect()
    for mode in ("none", "prev_day", "prev_weekday", "prev_month", "prev_year", "custom"):
        rf = q.report_frame(spark, root, ReportParams(mode=mode, **custom))
        own = {tuple(r) for r in overview.overview_compare(rf).collect()}
        assert {(r.dim, r.value, *tuple(r)[5:]) for r in together if r["mode"] == mode} == own
        cells = overview.hq_group_compare(rf).collect()
        per_hq = {v: d for dim, v, _, _, d, _ in own if dim == "hq"}
        assert {hq: sum(c.delta_abs for c in cells if c.hq == hq) for hq in per_hq} == per_hq


def test_series_of_one_hq_has_all_days(spark):
    rows = [(f"202608{d:02}", hq, "Wide", "NEW", None, None, 20) for d in (3, 4, 5, 6) for hq in ("North", "South")
            if (d, hq) != (4, "South")] + [("20260807", "North", "Wide", "NEW", None, None, 2)]
    got = overview.daily_series_by_hq(ReportFrame(norm(spark, *rows), RULES), hq="South").collect()
    assert sorted((r.exec_dt, r.sales) for r in got) == [("20260803", 20), ("20260804", 0), ("20260805", 20), ("20260806", 20)]


def test_unknown_names_follow_most_rows_of_their_organisation(spark):
    rows = [("1", "South a", 1), ("1", "North a", 1), ("1", "?", 5), ("1", None, None), ("2", "South b", 1),
            ("2", "South c", 1), ("2", "North b", 1), ("2", "", 4), ("2", "", -1), ("3", "Staff", 9), (None, "?", 7), (None, "North", 1)]
    mart = spark.createDataFrame(rows, "mkt_div_org_cd string, mkt_div_org_nm string, sales_cnt bigint")
    assert sorted(map(tuple, normalise.hq_rule_gaps(mart, RULES).collect()), key=str) == [
        ("1", "?", "North", 2, 1, 5), ("1", None, "North", 2, 1, 0), ("2", "", "South", 2, 2, 3)]


def test_alert_titles_and_details(spark):
    days = [("20260803", 1000), ("20260804", 1200), ("20260805", 1000)]
    rows = norm(spark, *[(d, "North", "Etc", "NEW", None, None, n) for d, n in days],
                *[(d, "South", "A17", "NEW", None, None, 1000) for d, _ in days])
    mart = spark.createDataFrame([], "exec_dt string, device_group string, mkt_div_org_nm string, raw_series_nm string, "
                                     "storage string, ext_dim_1 string, sub_model string, scrb_type string, chnl_l string, "
                                     "agree_type string, sales_cnt bigint")
    from salesmart.plans.reports import sku_params_for
    rf = ReportFrame(rows, RULES)
    got = [(r.category, r.title, r.detail, r.drivers) for r in alerts.alert_messages(rf, mart, sku_params_for(rf)).collect()]
    assert ("sales", "Company sales up", "2,200 vs 2,000 (+10.0%)", ["North", "South"]) in got
    assert ("sales", "Company sales down", "2,000 vs 2,200 (-9.1%)", ["North", "South"]) in got
    assert ("hq", "North: Other over", "100.0% vs company 51.6% (+48.4)", None) in got
    assert ("group", "Other leads", "51.6% of company sales", None) in got


def fact(spark, *rows):
    """Rows (processing day, arrival, organisation, model, series, new lines)."""
    fixed = {"usim_indpnd_svc_yn": "N", "old_eqp_yn": "N", "data_shr_cd": "1", "spcl_eqp_cl_nm": "1",
             "tblt_exclsv_cl_cd": "1", "second_device_nm": "1"}
    full = [fixed | {"proc_dt": d, "proc_ym": d[:6], "load_dtm": t, "mkt_div_org_nm": o, "eqp_mdl_cd": m,
                     "eqp_mdl_petnm_2": s, "new_010_rslt_cnt": n} for d, t, o, m, s, n in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in FACT_SCHEMA.fields) for r in full], FACT_SCHEMA)


def test_sales_as_known_at_three_moments(spark):
    arrivals = [(dt.datetime(2026, 8, 1, 23), 10), (dt.datetime(2026, 8, 2), 5), (dt.datetime(2026, 8, 31), 2),
                (dt.datetime(2026, 9, 1), -4)]
    rows = fact(spark, *[("20260731", t, "North 1", "M", "x", n) for t, n in arrivals],
                ("20260630", dt.datetime(2026, 9, 9), "South", "M", "x", 3), ("20260630", dt.datetime(2026, 6, 30), "?", "M", "x", 8))
    got = sorted(map(tuple, restatement.sales_restatement(rows, DeviceRules(()), RULES).collect()))
    assert got == [("202606", "South", "Etc", 0, 0, 3, 3, None), ("202607", "North", "Etc", 10, 17, 13, 3, 30.0)]


def test_drifted_series_names(spark):
    rules = DeviceRules(((1, "Nova26", "eqp_mdl_petnm_2", "Nova%"), (2, "Wide", "eqp_mdl_petnm_2", "Wide%")))
    now = dt.datetime(2026, 8, 1)
    rows = fact(spark, ("20260801", now, "a", "M1", "Nova", 1), ("20260801", now, "a", "M1", "Nova", 1),
                ("20260803", now, "a", "M1", None, 4), ("20260802", now, "a", "M1", None, -1),
                ("20260801", now, "a", "M1", "Nova 2", 1), ("20260801", now, "a", "M2", "Wide", 1), ("20260801", now, "a", "M2", "Nova", 1))
    assert sorted(map(tuple, restatement.series_group_drift(rows, rules).collect())) == [
        ("M1", None, "Etc", "Nova26", 2, 3, "20260802", "20260803"), ("M2", "Wide", "Wide", "Nova26", 1, 1, "20260801", "20260801")]


def test_late_arrivals_go_on_after_a_stop_and_with_a_new_checkpoint(spark):
    work = run_dir(spark, "late")
    table = fs.open_late_arrivals(spark, work + "/table")

    def arrive(*rows):
        fact(spark, *rows).coalesce(1).write.mode("append").parquet(work + "/arrivals")

    def consume(checkpoint):
        fs.late_arrivals_from_stream(fs.fact_stream(spark, work + "/arrivals", 1), table, work + checkpoint).awaitTermination()
        return sorted(tuple(r)[:5] for r in table.read().collect())

    day = dt.datetime(2026, 8, 2, 5)
    arrive(("20260801", day, "a", "M", "x", 1), ("20260731", day, "a", "M", "x", None))
    arrive(("20260731", day, "a", "M", "x", 1), ("20260801", dt.datetime(2026, 8, 1), "a", "M", "x", 1))
    assert consume("/one") == [("20260801", 1, 0, 0, None), ("20260802", 3, 2, 1, "202607")]
    arrive(("20260501", day, "a", "M", "x", 1))
    want = [("20260801", 1, 0, 0, None), ("20260802", 4, 3, 2, "202605")]
    assert consume("/one") == want and consume("/one") == want and consume("/two") == want
