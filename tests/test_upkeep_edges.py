"""Upkeep and checks where a month is empty, a column is missing or a value is malformed."""

from __future__ import annotations

import pytest

from salesmart.functions.expr import date_parts
from salesmart.operators.build import BuildInputs
from salesmart.operators.normalise import mart_normalise
from salesmart.operators.quality import fill_rate
from salesmart.functions.rules import HqRules
from salesmart.plans.context import normalised_mart
from salesmart.plans.reports import quality_report
from salesmart.session import run_dir
from salesmart.sources.tables import Sources
from salesmart.streaming.fact_stream import Takeover, append_sums, open_daily_totals


@pytest.fixture()
def source(root_dir):
    return Sources(f"{root_dir}/sf0.001")


def test_two_streams_feeding_one_table_both_count(spark):
    table = open_daily_totals(spark, run_dir(spark, "two-streams"))
    rows = spark.createDataFrame([("20260801", "NEW", 5, 5, 0, "202608")], table.schema)
    for stream, batch in (("first", 0), ("second", 0), ("first", 0)):
        append_sums(table, rows, ["total", "ontime", "late"], stream, batch, Takeover.ADD)
    assert [r.total for r in table.read().collect()] == [10]


def test_mart_without_a_required_column_is_refused(spark, source):
    root = run_dir(spark, "no-sales")
    source.mart(spark).drop("sales_cnt").write.parquet(f"{root}/device_mart.parquet")
    rules = HqRules.from_df(source.read(spark, "hq_rules"))
    with pytest.raises(ValueError, match="sales_cnt"):
        mart_normalise(Sources(root).mart(spark), rules)


def test_fill_rate_rounds_after_multiplying(spark):
    rows = [("202608", "Flip", "256" if i < 23 else None, None) for i in range(80)]
    mart = spark.createDataFrame(rows, "exec_ym string, device_group string, storage string, ext_dim_1 string")
    assert fill_rate(mart).first().sto_pct == 28.8


def test_malformed_date_has_no_parts(spark):
    row = spark.createDataFrame([("2026/8/1",)], "d string").select(
        *[c.alias(n) for n, c in date_parts("d").items()]).first()
    assert (row.exec_month, row.exec_dow_idx) == (None, None)


def test_changed_rules_take_effect_in_the_same_session(spark, source):
    root = run_dir(spark, "rules")
    source.mart(spark).write.parquet(f"{root}/device_mart.parquet")
    rules = source.read(spark, "hq_rules")
    rules.write.parquet(f"{root}/hq_rules.parquet")
    all_hqs = {r.hq for r in normalised_mart(spark, Sources(root)).select("hq").distinct().collect()}
    [first] = rules.where("hq_rank = 1").select("hq").distinct().collect()
    rules.where("hq_rank > 1").write.mode("overwrite").parquet(f"{root}/hq_rules.parquet")
    left = {r.hq for r in normalised_mart(spark, Sources(root)).select("hq").distinct().collect()}
    assert left == all_hqs - {first.hq}
