"""Snapshot-committed tables and the streaming merge: atomicity, idempotence, restarts.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import run_dir
from salesmart.sources.store import CommitConflict, PartitionedTable, Unused
from salesmart.streaming import fact_stream as fs

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                       T.StructField("ym", T.StringType())])


def table(spark, name):
    return PartitionedTable(spark, run_dir(spark, name), SCHEMA, "ym")


def rows(t):
    return sorted(tuple(r) for r in t.read().collect())


def test_replace_partitions_keeps_untouched_and_drops_empty(spark):
    t = table(spark, "replace")
    t.replace_partitions(spark.createDataFrame([("a", 1, "202601"), ("b", 2, "202602"), ("c", 3, "202603")], SCHEMA),
                         values=None)
    before = t.snapshot()["partitions"]["202601"]
    t.replace_partitions(spark.createDataFrame([("x", 9, "202603")], SCHEMA), values=["202602", "202603"])
    assert rows(t) == [("a", 1, "202601"), ("x", 9, "202603")]
    assert t.snapshot()["partitions"]["202601"] == before   # untouched month keeps its folder


def test_failed_check_leaves_previous_table(spark):
    t = table(spark, "failed")
    t.replace_partitions(spark.createDataFrame([("a", 1, "202601")], SCHEMA), values=None)

    def refuse(_):
        raise RuntimeError("totals do not match")

    with pytest.raises(RuntimeError):
        t.replace_partitions(spark.createDataFrame([("z", 5, "202601")], SCHEMA), values=None, check=refuse)
    assert rows(t) == [("a", 1, "202601")]
    assert t.version() == 1


def test_rows_outside_the_replaced_months_are_refused(spark):
    t = table(spark, "stray")
    t.replace_partitions(spark.createDataFrame([("a", 1, "202601")], SCHEMA), values=None)
    with pytest.raises(ValueError):
        t.replace_partitions(spark.createDataFrame([("b", 1, "202605")], SCHEMA), values=["202601"])
    assert rows(t) == [("a", 1, "202601")]


def test_compaction_keeps_every_row(spark):
    t = table(spark, "compact")
    data = [("k%d" % (i % 7), i, "20260%d" % (1 + i % 3)) for i in range(300)] + [("dup", 1, "202601")] * 3
    run = t.new_run()
    months = t.write_run(spark.createDataFrame(data, SCHEMA).repartition(6), run)
    t.commit(t.snapshot(), {m: t.folder(run, m) for m in months})
    before = rows(t)
    t.compact()
    assert rows(t) == before
    for folder in t.snapshot()["partitions"].values():
        assert t.fs.file_count(f"{t.root}/{folder}") == 1


def changes(spark, *data):
    return spark.createDataFrame(list(data), SCHEMA)


def test_a_repeated_batch_is_a_no_op(spark):
    t = table(spark, "merge")
    for batch_id in (0, 0):
        fs.append_sums(t, changes(spark, ("a", 2, "202601"), ("b", -1, "202602")), ["v"], "s", batch_id)
    fs.append_sums(t, changes(spark, ("a", 3, "202601"), ("b", 1, "202602")), ["v"], "s", 1)
    assert rows(t) == [("a", 5, "202601"), ("b", 0, "202602")]   # a key netting to zero stays


def test_late_changes_rewrite_nothing_until_they_are_folded(spark):
    t = table(spark, "deltas")
    t.replace_partitions(changes(spark, ("a", 1, "202601"), ("c", 7, "202602")), values=None)
    folders = t.snapshot()["partitions"]
    for i in range(3):
        fs.append_sums(t, changes(spark, ("a", 10, "202601")), ["v"], "s", i, fs.Takeover.ADD, fold_after=4)
    assert t.snapshot()["partitions"] == folders and len(t.snapshot()["deltas"]["202601"]) == 3
    assert rows(t) == [("a", 31, "202601"), ("c", 7, "202602")] and rows(t)[:1] == sorted(map(tuple, t.read(["202601"]).collect()))
    fs.append_sums(t, changes(spark, ("b", 5, "202601")), ["v"], "s", 3, fold_after=4)
    assert "deltas" not in t.snapshot() and t.snapshot()["partitions"]["202602"] == folders["202602"]
    assert rows(t) == [("a", 31, "202601"), ("b", 5, "202601"), ("c", 7, "202602")]


def test_changes_appended_while_a_month_is_folded_stay(spark):
    t = table(spark, "fold")
    fs.append_sums(t, changes(spark, ("a", 1, "202601")), ["v"], "s", 0)
    before = t.snapshot()
    run = t.new_run()
    t.write_run(t.read(), run)
    fs.append_sums(t, changes(spark, ("a", 2, "202601")), ["v"], "s", 1)
    t.publish(before, {"202601": t.folder(run, "202601")}, same_rows=True)
    assert rows(t) == [("a", 3, "202601")]


def test_overlapping_jobs_both_land_unless_they_share_a_month(spark):
    t = table(spark, "overlap")
    t.replace_partitions(changes(spark, ("a", 1, "202601"), ("b", 2, "202602"), ("c", 3, "202603")), values=None)

    def meanwhile(month):
        return lambda _: t.replace_partitions(changes(spark, ("new", 9, month)), values=[month])

    t.replace_partitions(changes(spark, ("x", 5, "202601")), values=["202601"], check=meanwhile("202603"))
    assert rows(t) == [("b", 2, "202602"), ("new", 9, "202603"), ("x", 5, "202601")]
    with pytest.raises(CommitConflict):
        t.replace_partitions(changes(spark, ("y", 6, "202601")), values=["202601"], check=meanwhile("202601"))
    assert rows(t) == [("b", 2, "202602"), ("new", 9, "202601"), ("new", 9, "202603")]


def test_only_one_of_many_writers_gets_a_version(spark):
    from concurrent.futures import ThreadPoolExecutor
    t = table(spark, "race")
    target = f"{t.root}/_snapshots/000000000001.json"
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: (i, t.fs.create_exclusive(target, f'{{"writer": {i}}}')), range(16)))
    [winner] = [i for i, ok in won if ok]
    assert t.fs.read_text(target) == f'{{"writer": {winner}}}'
    assert t.fs.list_names(f"{t.root}/_snapshots") == ["000000000001.json"]


def test_cleanup_list_spares_running_loads_and_what_readers_need(spark):
    t = table(spark, "unused")
    for i in range(3):
        t.replace_partitions(changes(spark, ("a", i, "202601")), values=["202601"])
    t.replace_partitions(changes(spark, ("b", 1, "202602")), values=["202602"])
    failed, running = t.new_run(), t.new_run()
    for run in (failed, running):
        t.write_run(changes(spark, ("z", 1, "202607")), run)
    assert t.unused() == Unused([], [])

    def age(path):      # as if last changed nine days ago
        for p in [path, *[f"{path}/{n}" for n in t.fs.list_names(path) if not path.endswith(n)]]:
            t.fs.fs.setTimes(t.fs.path(p), int((time.time() - 9 * 86_400) * 1000), -1)

    folders = [t.snapshot(v)["partitions"]["202601"] for v in (1, 2, 3)]
    for version in (1, 2):
        age(t._snapshot_file(version))
    age(f"{t.root}/{t.folder(failed, '202607')}")
    assert t.unused() == Unused([t._snapshot_file(v) for v in (1, 2)],
                                sorted(f"{t.root}/{f}" for f in [*folders[:2], t.folder(failed, "202607")]))


def totals_source(spark, arrivals, i, n):
    from salesmart.schemas import FACT_SCHEMA
    base = {f.name: None for f in FACT_SCHEMA.fields}
    out = []
    for j in range(n):
        d = dict(base, rslt_id=i * 100 + j, proc_dt="20260105", proc_ym="202601", new_010_rslt_cnt=1,
                 data_shr_cd="1", spcl_eqp_cl_nm="1", tblt_exclsv_cl_cd="1", second_device_nm="1",
                 load_dtm=dt.datetime(2026, 1, 5 + i * 3))
        out.append(tuple(d[f.name] for f in FACT_SCHEMA.fields))
    spark.createDataFrame(out, FACT_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)


def test_a_new_checkpoint_neither_loses_nor_doubles_rows(spark):
    work = run_dir(spark, "takeover")
    arrivals, totals = work + "/arrivals", fs.open_daily_totals(spark, work + "/totals")

    def consume(checkpoint, **options):
        fs.daily_totals_from_stream(spark, fs.fact_stream(spark, arrivals, 1), totals, checkpoint, **options).awaitTermination()
        return sum(r.total for r in totals.read().collect())

    totals_source(spark, arrivals, 0, 4)
    assert consume(work + "/one") == 4
    totals_source(spark, arrivals, 1, 3)
    # The checkpoint is lost and made anew at the same path, or a second one reads the same files.
    files = totals.fs
    assert files.fs.rename(files.path(work + "/one"), files.path(work + "/lost"))
    for checkpoint in ("/one", "/two"):
        with pytest.raises(fs.UnknownStream):
            consume(work + checkpoint)
        assert sum(r.total for r in totals.read().collect()) == 4
    assert consume(work + "/lost") == 7     # the old checkpoint goes on, wherever it lies
    assert consume(work + "/one", takeover=fs.Takeover.START_OVER) == 7
    assert consume(work + "/one") == 7
    with pytest.raises(fs.UnknownStream):
        consume(work + "/lost")             # its rows are part of what the other stream read
    more = work + "/other_arrivals"
    totals_source(spark, more, 2, 5)
    fs.daily_totals_from_stream(spark, fs.fact_stream(spark, more), totals, work + "/three",
                                takeover=fs.Takeover.ADD).awaitTermination()
    assert consume(work + "/one") == 12


def test_stream_restart_counts_every_row_once(spark):
    work = run_dir(spark, "stream")
    arrivals = work + "/arrivals"

    def arrive(i, n):
        totals_source(spark, arrivals, i, n)

    totals = fs.open_daily_totals(spark, work + "/totals")
    arrive(0, 4)
    arrive(1, 3)
    fs.daily_totals_from_stream(spark, fs.fact_stream(spark, arrivals, 1), totals, work + "/ckpt").awaitTermination()
    arrive(2, 5)   # arrives after a stop; days long closed get late rows
    fs.daily_totals_from_stream(spark, fs.fact_stream(spark, arrivals, 1), totals, work + "/ckpt").awaitTermination()
    got = totals.read().collect()
    assert [(r.proc_dt, r.scrb_type, r.total, r.ontime, r.late) for r in got] == [("20260105", "NEW", 12, 4, 8)]


def test_stream_mart_restart_equals_batch_build(spark):
    from salesmart.operators import build as bd
    from salesmart.schemas import FACT_SCHEMA
    work = run_dir(spark, "stream_mart")
    arrivals = work + "/arrivals"
    base = {f.name: None for f in FACT_SCHEMA.fields}

    def fact_rows(i, specs):
        out = []
        for j, (day, model, series, cnt) in enumerate(specs):
            d = dict(base, rslt_id=i * 100 + j, proc_dt=day, proc_ym=day[:6], mkt_div_org_id="7",
                     mkt_div_org_nm="Capital Office", eqp_mdl_cd=model, eqp_mdl_petnm_2=series,
                     usim_indpnd_svc_yn="N", old_eqp_yn="N", eqp_chg_rslt_cnt=cnt, data_shr_cd="1",
                     spcl_eqp_cl_nm="1", tblt_exclsv_cl_cd="1", second_device_nm="1",
                     load_dtm=dt.datetime(2026, 1, 5 + i))
            out.append(tuple(d[f.name] for f in FACT_SCHEMA.fields))
        return out

    batches = [[("20260103", "M1", "Nova N26", 2), ("20260104", "M2", "Orbit 17", 1)],
               [("20260103", "M1", "Nova N26", -2), ("20251230", "M2", "Orbit 17", 4)],
               [("20260104", "M2", "Orbit 17", 3), ("20251230", "M1", "Nova N26", 1)]]
    masters = dict(
        model_master=spark.createDataFrame([("M1", "NV_256G", dt.datetime(2025, 1, 1), "N")],
                                           "eqp_mdl_cd string, eqp_mdl_nm string, audit_dtm timestamp, del_flag string"),
        color_master=spark.createDataFrame([("M1", "CL01", "N")], "eqp_mdl_cd string, color_cd string, del_flag string"),
        color_codes=spark.createDataFrame([("CL01", "Frost White")], "color_cd string, color_nm string"),
        storage_codes=spark.createDataFrame([], "eqp_mdl_cd string, storage string"),
        device_rules=spark.createDataFrame([(1, "Nova26", "eqp_mdl_petnm_2", "%N26%")],
                                           "rule_no int, device_group string, field string, pattern string"))
    table = fs.open_stream_mart(spark, work + "/mart")
    for i, b in enumerate(batches[:2]):
        spark.createDataFrame(fact_rows(i, b), FACT_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
    inputs = bd.BuildInputs(fact=fs.fact_stream(spark, arrivals, 1), **masters)
    fs.mart_from_stream(spark, inputs.fact, inputs, table, work + "/ckpt").awaitTermination()
    spark.createDataFrame(fact_rows(2, batches[2]), FACT_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
    fs.mart_from_stream(spark, fs.fact_stream(spark, arrivals, 1), inputs, table, work + "/ckpt").awaitTermination()

    everything = spark.createDataFrame([r for i, b in enumerate(batches) for r in fact_rows(i, b)], FACT_SCHEMA)
    want = Counter(tuple(r) for r in bd.mart_build(bd.BuildInputs(fact=everything, **masters)).collect())
    got = Counter(tuple(r) for r in table.read().collect())
    assert got == want
    zero = [r for r in table.read().collect() if r.exec_dt == "20260103"]
    assert len(zero) == 1 and zero[0].sales_cnt == 0   # a grain netting to zero stays
