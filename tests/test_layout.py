"""Month-partitioned storage of the raw fact: pruning applies and results do not change."""

from __future__ import annotations

import contextlib
import io
import os
from collections import Counter

from salesmart.operators import build as bd
from salesmart.session import run_dir
from salesmart.sources.tables import Sources


def test_partitioned_fact_prunes_months_and_builds_the_same_mart(spark, root_dir):
    flat = Sources(os.path.join(root_dir, "sf0.001"))
    layout = run_dir(spark, "layout")
    flat.fact(spark).write.partitionBy("proc_ym").parquet(f"{layout}/line_results.parquet")
    for name in ("model_master", "color_master", "color_codes", "storage_codes", "device_rules"):
        flat.read(spark, name).write.parquet(f"{layout}/{name}.parquet")
    parted = Sources(layout)

    months = ["202607", "202608"]
    scan = bd.activation_unpivot(parted.fact(spark), "202607", months)
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        scan.explain(mode="formatted")
    plan = printed.getvalue()
    assert "PartitionFilters: [isnotnull(proc_ym" in plan and "202608" in plan

    want = Counter(tuple(r) for r in bd.mart_build(bd.BuildInputs.from_sources(spark, flat), "202607", months).collect())
    got = Counter(tuple(r) for r in bd.mart_build(bd.BuildInputs.from_sources(spark, parted), "202607", months).collect())
    assert got == want and sum(want.values()) > 0
