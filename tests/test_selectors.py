"""Report selectors and explicit periods against the same filters written in SQL."""

from __future__ import annotations

import os

import pytest

from salesmart.config import ReportParams, Selectors
from salesmart.operators import overview as ov
from salesmart.operators import reference_sql as R
from salesmart.operators.context import ReportFrame
from salesmart.plans.context import hq_rules, normalised_mart
from salesmart.sources.tables import Sources

from .compare import diff, duck

CASES = [
    (Selectors(scrb="MNP_ALL"), "scrb_type IN ('MNO_PORT', 'MVNO_PORT', 'MNP')"),
    (Selectors(scrb="UPGRADE"), "scrb_type IN ('UPGRADE', 'UPG')"),
    (Selectors(scrb="NEW"), "scrb_type = 'NEW'"),
    (Selectors(channel="Retail"), "chnl_l = 'Retail'"),
    (Selectors(agree="Subsidy", b2c=True),
     "agree_type = 'Subsidy' AND hq IN (SELECT hq FROM hq_rules WHERE b2c)"),
]


def _by_group_sql(where: str, start: str, end: str) -> str:
    return ("WITH " + R._norm() + f""",
f AS (SELECT * FROM norm WHERE {where}),
g AS (SELECT DISTINCT device_group FROM f),
s AS (SELECT g.device_group,
             CAST(COALESCE((SELECT SUM(sales_cnt) FROM f WHERE f.device_group = g.device_group
                            AND f.exec_dt BETWEEN '{start}' AND '{end}'), 0) AS BIGINT) AS sales FROM g)
SELECT device_group, sales,
       CASE WHEN SUM(sales) OVER () = 0 THEN 0.0
            ELSE round_even(CAST(sales AS DOUBLE) / SUM(sales) OVER () * 100, 1) END AS share,
       device_group = 'SIMonly' AS is_sim_only,
       CAST(row_number() OVER (ORDER BY sales DESC, {R._GROUP_POS.format(c='device_group')}, device_group)
            AS INTEGER) AS rank
FROM s""")


@pytest.mark.parametrize("sel,where", CASES)
def test_by_group_under_selectors(spark, root_dir, sel, where):
    folder = os.path.join(root_dir, "odd")
    src = Sources(folder)
    start, end = "20260610", "20260725"
    rf = ReportFrame(normalised_mart(spark, src), hq_rules(spark, src),
                     ReportParams(start=start, end=end, selectors=sel))
    got = ov.by_group(rf).collect()
    want = duck(folder).execute(_by_group_sql(where, start, end)).fetchall()
    problem = diff(got, want)
    assert not problem, problem


def test_single_day_period_widens_chart(spark, root_dir):
    folder = os.path.join(root_dir, "sf0.001")
    src = Sources(folder)
    rf = ReportFrame(normalised_mart(spark, src), hq_rules(spark, src), ReportParams(start="20260615", end="20260616"))
    rows = ov.daily_series(rf).collect()
    assert rows and all(r.wstart == "20260518" and r.wend == "20260616" for r in rows)
    assert all("20260518" <= r.exec_dt <= "20260616" for r in rows)


def test_sku_scan_with_hq_and_subscription(spark, root_dir):
    from salesmart.config import SkuParams
    from salesmart.operators.sku import SkuFrame
    folder = os.path.join(root_dir, "odd")
    src = Sources(folder)
    params = SkuParams(group="Nova26", start="20260701", end="20260831", hq="Capital",
                       selectors=Selectors(scrb="UPGRADE"))
    got = SkuFrame(src.mart(spark), normalised_mart(spark, src), hq_rules(spark, src), params).R.collect()
    sql = (R._SKU_ROWS.format(group="Nova26")
           .replace("d.exec_dt BETWEEN '20260801' AND '20260831'", "d.exec_dt BETWEEN '20260701' AND '20260831'")
           + "\nSELECT * FROM r WHERE hq = 'Capital' AND scrb_type IN ('UPGRADE', 'UPG')")
    want = duck(folder).execute(sql).fetchall()
    assert want and not diff(got, want)
