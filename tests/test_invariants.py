"""Laws that tie the operators together, checked on the small test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators import build as bd
from salesmart.operators import overview as ov
from salesmart.operators import portfolio as pf
from salesmart.plans import queries as q
from salesmart.sources.tables import Sources


@pytest.fixture(scope="module")
def folder(root_dir):
    return os.path.join(root_dir, "sf0.001")


def test_mart_total_equals_eligible_source_total(spark, folder):
    inputs = bd.BuildInputs.from_sources(spark, Sources(folder))
    mart_total = bd.mart_build(inputs).agg(F.sum("sales_cnt")).first()[0]
    fact = inputs.fact
    source = bd.eligible_fact(fact).agg(F.sum(bd.source_totals(fact))).first()[0]
    assert mart_total == source


def test_grid_and_shares_add_up(spark, folder):
    rf = q.report_frame(spark, folder)
    total = ov.kpi_total(rf).first().total_sales
    assert sum(r.sales for r in ov.hq_group_stacked(rf).collect()) == total
    per_hq = {r.hq: r.hq_total for r in ov.hq_group_stacked(rf).collect()}
    assert sum(per_hq.values()) == total
    shares = [r.share for r in ov.by_group(rf).collect()]
    if total > 0:
        assert abs(sum(shares) - 100.0) < 0.1 * len(shares)
    by_group = {}
    for r in pf.group_by_hq(rf).collect():
        by_group.setdefault(r.device_group, []).append(r.share_of_group)
    for g, s in by_group.items():
        if any(x != 0 for x in s):
            assert abs(sum(s) - 100.0) < 0.1 * len(s), g


def test_comparison_window_keeps_length(spark, folder):
    from salesmart.functions.expr import days_between
    rf = q.report_frame(spark, folder)
    cs, ce = rf.compare_window
    assert days_between(cs, ce) == days_between(rf.start, rf.end)
    assert ce < rf.end


def test_composite_reports_hold_their_blocks(spark, folder):
    from salesmart.plans import reports as rp
    rf = q.report_frame(spark, folder)
    blocks = rp.report_overview(rf)
    counts = {r["block"]: r["count"] for r in rp.as_long(blocks).groupBy("block").count().collect()}
    for name, df in blocks.items():
        assert counts.get(name, 0) == df.count(), name
    sku = rp.report_sku(q.sku_frame(spark, folder))
    counts = {r["block"]: r["count"] for r in rp.as_long(sku).groupBy("block").count().collect()}
    for name, df in sku.items():
        assert counts.get(name, 0) == df.count(), name
