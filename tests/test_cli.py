"""The command line runs the scheduled jobs end to end on the small tables."""

from __future__ import annotations

import os

from salesmart.__main__ import run
from salesmart.session import run_dir


def test_jobs_from_the_command_line(spark, root_dir):
    source = os.path.join(root_dir, "sf0.001")
    work = run_dir(spark, "cli")
    table = work + "/mart"
    first = run(spark, ["full-load", "--source", source, "--table", table])
    assert first["version"] == 1 and first["months"] > 0
    assert run(spark, ["refresh", "--source", source, "--table", table])["version"] == 2
    assert run(spark, ["compact", "--table", table])["version"] == 2      # nothing to compact
    assert run(spark, ["unused", "--table", table]) == {"job": "unused", "table": table, "snapshots": [], "folders": []}
    run(spark, ["quality", "--source", source, "--out", work + "/quality"])
    checks = spark.read.json(work + "/quality")
    assert checks.count() == 14 and checks.where("status = 'fail'").count() == 0
    run(spark, ["report", "--source", source, "--out", work + "/brief", "--kind", "brief"])
    blocks = {r.block for r in spark.read.json(work + "/brief").select("block").distinct().collect()}
    assert {"kpi", "by_group", "portfolio", "movers", "alerts"} <= blocks


def test_reports_follow_the_maintained_table(spark, root_dir):
    from salesmart.operators.context import ReportFrame
    from salesmart.operators.overview import kpi_total
    from salesmart.plans.context import hq_rules, normalised_mart
    from salesmart.sources.tables import Sources
    source = os.path.join(root_dir, "sf0.001")
    table = run_dir(spark, "cli_reports") + "/mart"
    run(spark, ["full-load", "--source", source, "--table", table])
    src = Sources(source, mart_table=table)
    first = normalised_mart(spark, src)
    built_total = kpi_total(ReportFrame(first, hq_rules(spark, src))).first().total_sales
    run(spark, ["refresh", "--source", source, "--table", table])
    second = normalised_mart(spark, src)
    assert second is not first          # a new snapshot is loaded afresh
    assert kpi_total(ReportFrame(second, hq_rules(spark, src))).first().total_sales == built_total
    run(spark, ["report", "--source", source, "--table", table, "--out", run_dir(spark, "cli_out")])
