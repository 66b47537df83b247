"""Saved state and streams: import/export round trips, the resume law, and
streams that must equal the batch jobs whatever the micro-batch cut and
across a stop and restart."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F
from bookpulse.operators.snapshots import snapshots
from bookpulse.operators.trades import dedupe_trades, trade_spikes as batch_spikes
from bookpulse.plans import books, logs, reports, state
from bookpulse.plans.health import evaluate
from bookpulse.sources.tables import Tables
from bookpulse.streaming import trades as st
from tests.compare import rows_of


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return (math.isinf(a) and a == b) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def _assert_same(got: dict, exp: dict, fields):
    assert set(got) == set(exp)
    bad = [(k, f, got[k][f], exp[k][f]) for k in exp for f in fields if not _same(got[k][f], exp[k][f])]
    assert not bad, bad[:5]


def test_state_import_reads_every_market(spark, data_root):
    d = f"{data_root}/sf0.01"
    files = spark.read.parquet(f"{d}/state_files.parquet").collect()
    got = {(r.path, r.symbol): r.asDict() for r in state.market_state_import(spark, d).collect()}
    n = 0
    for f in files:
        for sym, v in json.loads(f.body).items():
            n += 1
            g = got[(f.path, sym)]
            assert g["consecutive"] == v["consecutive"]
            assert g["stale_ob_count"] == v["stale_ob_count"]
            assert g["last_mid_price"] == v["last_mid_price"]
            snap = v["last_ob_snapshot"] or {}
            assert g["ba_p"] == snap.get("ba_p") and g["bb_a"] == snap.get("bb_a")
            assert (g["start_time"] is None) == (v["start_time"] is None)
    assert len(got) == n


def test_missing_state_file_is_empty(spark, scratch_dir):
    assert state.read_state_file(spark, f"{scratch_dir}/none.json", "2025-01-01 00:00:00").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resume_from_exported_state_equals_whole_history(spark, data_root, scratch_dir, folder):
    d = f"{data_root}/{folder}"
    t = Tables(spark, d)
    runs = sorted(r.check_ts for r in t.checks.collect())
    cut = runs[len(runs) // 2]
    prefix = t.captures.filter(F.col("check_ts") <= F.lit(cut))
    exported = state.final_state(evaluate(snapshots(prefix), t.roster_files))
    path = f"{scratch_dir}/state"
    state.write_state_file(exported, path)
    saved = state.read_state_file(spark, path, cut.isoformat(sep=" "))
    assert saved.count() == exported.count()
    resumed = state.resume(t.captures, t.roster_files, saved, cut)
    fields = ["status", "issues", "strikes", "streak_start", "stale_ob_count", "change_pct"]
    got = {(r.symbol, r.check_ts): r.asDict() for r in resumed.select("symbol", "check_ts", *fields).collect()}
    full = evaluate(snapshots(t.captures), t.roster_files).filter(F.col("check_ts") > F.lit(cut))
    from bookpulse.plans.health import present

    exp = {(r.symbol, r.check_ts): r.asDict() for r in present(full).select("symbol", "check_ts", *fields).collect()}
    _assert_same(got, exp, fields)


def test_snapshot_csv_round_trip(spark, data_root, scratch_dir):
    d = f"{data_root}/odd"
    snap = reports.latest_snapshot(spark, d)
    path = f"{scratch_dir}/snapshot"
    reports.write_snapshot_csv(snap, path)
    back = reports.read_snapshot_csv(spark, path)
    cols = [c for c in snap.columns if c != "issues"]
    assert rows_of(back, cols) == rows_of(snap, cols)
    # An empty issue string is written as an empty quoted cell and read back as such or as null.
    a = {r.symbol: r.issues or None for r in back.collect()}
    b = {r.symbol: r.issues or None for r in snap.collect()}
    assert a == b


def _write_chunks(df, folder, order_col, n):
    """Write ``df`` as ``n`` files in ``order_col`` order, one after another."""
    rows = df.withColumn("_k", F.ntile(n).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    for i in range(1, n + 1):
        rows.filter(F.col("_k") == i).drop("_k").coalesce(1).write.mode("append").parquet(folder)


def test_trade_ingest_equals_batch_dedupe(spark, data_root, scratch_dir):
    d = f"{data_root}/odd"
    trades = Tables(spark, d).trades
    src = f"{scratch_dir}/trades"
    _write_chunks(trades, src, "received_at", 4)
    table, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    st.run_ingest(spark, src, table, ckpt, files_per_trigger=3)
    st.run_ingest(spark, src, table, ckpt, files_per_trigger=1)
    got = st.read_trade_table(spark, table)
    exp = dedupe_trades(trades)
    assert rows_of(got) == rows_of(exp.select(*got.columns))


def test_stream_spikes_equal_batch(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.01"
    trades = Tables(spark, d).trades
    src = f"{scratch_dir}/trades"
    _write_chunks(trades, src, "received_at", 5)
    table, ckpt = f"{scratch_dir}/hours", f"{scratch_dir}/ckpt"
    st.run_spikes(spark, src, table, ckpt, files_per_trigger=2)
    got = st.read_spikes(spark, table)
    exp = batch_spikes(trades).drop("currency")
    assert rows_of(got) == rows_of(exp.select(*got.columns))


def test_health_job_outputs_and_rerun(spark, data_root, scratch_dir):
    from bookpulse.plans.jobs import run_health_job

    d = f"{data_root}/sf0.001"
    out = f"{scratch_dir}/out"
    first = run_health_job(spark, d, out)
    n = first.count()
    again = run_health_job(spark, d, out)
    assert again.count() == n == books.health_check_history(spark, d).count()
    assert spark.read.parquet(f"{out}/daily_log").count() == logs.daily_log_build(spark, d).count()
    st_rows = state.read_state_file(spark, f"{out}/state", "2100-01-01 00:00:00")
    assert st_rows.count() == state.market_state_export(spark, d).count()
    snap = reports.read_snapshot_csv(spark, f"{out}/latest_snapshot")
    assert snap.count() == reports.latest_snapshot(spark, d).count()


def test_resumed_job_exports_the_whole_history_state(spark, data_root, scratch_dir):
    d = f"{data_root}/odd"
    t = Tables(spark, d)
    runs = sorted(r.check_ts for r in t.checks.collect())
    cut = runs[len(runs) // 3]
    exported = state.final_state(evaluate(snapshots(t.captures.filter(F.col("check_ts") <= F.lit(cut))), t.roster_files))
    state.write_state_file(exported, f"{scratch_dir}/s0")
    state.run_resumed_job(spark, d, f"{scratch_dir}/s0", cut.isoformat(sep=" "), f"{scratch_dir}/out")
    back = state.read_state_file(spark, f"{scratch_dir}/out/state", "2100-01-01 00:00:00")
    cols = ["symbol", "consecutive", "start_time", "last_mid_price", "stale_ob_count", "ba_p", "ba_a", "bb_p", "bb_a"]
    assert rows_of(back, cols) == rows_of(state.market_state_export(spark, d), cols)
    missing = state.run_resumed_job(spark, d, f"{scratch_dir}/none", "2000-01-01 00:00:00", f"{scratch_dir}/out2")
    assert missing.count() == books.health_check_history(spark, d).count()
