"""Stream jobs end equal to the batch reports, across restarts and replayed batches."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.operators import reports as rp
from caseflow.operators import supply as sp
from caseflow.plans.streams import run_ledger_job, run_report_job
from caseflow.streaming.report_job import ReportBatchWriter, ReportTables
from caseflow.streaming.seen_offsets import add_offsets
from caseflow.streaming.supply_job import LedgerTables, add_to_ledger
from compare import normalized_rows


def _land(df, folder, cuts):
    """Append the topic to ``folder`` as one file per offset range."""
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col("offset") >= lo)
        if hi is not None:
            part = part.where(F.col("offset") < hi)
        part.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return normalized_rows([tuple(r) for r in a.collect()]) == normalized_rows([tuple(r) for r in b.collect()])


def test_report_stream_equals_batch_across_a_restart(spark, data_root, workdir):
    env = spark.read.parquet(f"{data_root}/sf0.001/report_messages.parquet")
    src = f"{workdir}/topic"
    _land(env.where(F.col("offset") < 100), src, [40])
    run_report_job(spark, src, f"{workdir}/job", max_files_per_trigger=1)
    _land(env.where(F.col("offset") >= 100), src, [160])
    tables = run_report_job(spark, src, f"{workdir}/job", max_files_per_trigger=1)

    decoded = rp.decode_reports(env)
    provinces, cities = rp.province_reports(decoded), rp.city_reports(decoded)
    snap = rp.province_snapshot(provinces)
    assert _same(tables.read("province_snapshot").drop(*rp.LATEST), snap.drop(*rp.LATEST))
    assert _same(tables.read("national_summary"), rp.national_summary(snap))
    assert _same(tables.read("national_trend"), rp.national_trend(rp.latest_history(rp.explode_history(provinces))))
    city_snap = rp.city_snapshot_all(cities)
    ranking = rp.imported_ranking(rp.imported_totals(rp.imported_cities(city_snap)))
    assert _same(tables.read("imported_ranking"), ranking)
    assert _same(tables.read("city_snapshot"),
                 rp.city_snapshot(cities).drop(*rp.LATEST, "pid"))
    assert tables.read("report_rejects").count() == rp.report_rejects(env).count()
    ends = {r.partition: r.offset for r in tables.read("offsets").collect()}
    assert ends == {r.partition: r.m + 1 for r in env.groupBy("partition").agg(F.max("offset").alias("m")).collect()}


def test_replaying_a_report_batch_changes_nothing(spark, data_root, workdir):
    env = spark.read.parquet(f"{data_root}/sf0.001/report_messages.parquet")
    tables = ReportTables(spark, f"{workdir}/tables")
    writer = ReportBatchWriter(tables)
    writer(env.where(F.col("offset") < 80), 0)
    writer(env.where(F.col("offset") >= 80), 1)
    before = {n: normalized_rows([tuple(r) for r in tables.read(n).collect()]) for n in tables.tables}
    writer(env.where(F.col("offset") >= 80), 1)
    after = {n: normalized_rows([tuple(r) for r in tables.read(n).collect()]) for n in tables.tables}
    assert before == after


def test_ledger_stream_equals_batch_across_a_restart(spark, data_root, workdir):
    env = spark.read.parquet(f"{data_root}/sf0.001/supply_messages.parquet")
    src = f"{workdir}/topic"
    _land(env.where(F.col("offset") < 600), src, [300])
    run_ledger_job(spark, src, f"{workdir}/job", max_files_per_trigger=1)
    # copies of already-consumed messages land again with the rest
    _land(env.where(F.col("offset") >= 500), src, [800])
    tables = run_ledger_job(spark, src, f"{workdir}/job", max_files_per_trigger=1)
    batch = sp.supply_ledger(sp.signed_movements(sp.decode_supply(env)))
    assert _same(tables.totals(), batch)
    assert tables.rejects.read().count() == sp.supply_rejects(env).count()


def test_replaying_a_ledger_batch_changes_nothing(spark, data_root, workdir):
    moves = sp.decode_supply(spark.read.parquet(f"{data_root}/sf0.001/supply_messages.parquet")).persist()
    tables = LedgerTables(spark, workdir)
    for batch, rows in ((0, "offset < 300"), (1, "offset between 300 and 600"), (1, "offset between 300 and 600"), (2, "offset > 600"), (2, "offset > 600")):
        add_to_ledger(tables.ledger, moves.where(rows), batch)
    assert _same(tables.totals(), sp.supply_ledger(sp.signed_movements(moves)))


def test_seen_offsets_grow_with_gaps_only():
    rng = np.random.default_rng(2)
    starts = ends = np.zeros(0, np.int64)
    seen = set()
    offsets = rng.permutation(np.delete(np.arange(5000), [7, 8, 4000]))
    for part in [*np.array_split(offsets, 40), offsets[:900], np.zeros(0, np.int64), np.array([8, 8, 3])]:
        new, starts, ends = add_offsets(starts, ends, part)
        for offset, is_new in zip(part.tolist(), new):
            assert is_new == (offset not in seen)
            seen.add(offset)
    assert list(zip(starts, ends)) == [(0, 7), (8, 4000), (4001, 5000)]


def test_tables_change_together_after_a_crash_between_writes(spark, data_root, workdir, monkeypatch):
    env = spark.read.parquet(f"{data_root}/sf0.001/report_messages.parquet")
    tables = ReportTables(spark, workdir)
    writer = ReportBatchWriter(tables, {"province", "summary"})
    writer(env.where(F.col("offset") < 80), 0)

    def consistent():
        seen = tables.read_all()
        return _same(seen["national_summary"], rp.national_summary(seen["province_snapshot"]))

    before = tables.read("province_snapshot").collect()
    with monkeypatch.context() as patch:
        patch.setattr(tables["national_summary"], "upsert", lambda rows: 1 / 0)  # after the snapshot, before the summary
        with pytest.raises(ZeroDivisionError):
            writer(env.where(F.col("offset") >= 80), 1)
    assert consistent() and sorted(tables.read("province_snapshot").collect()) == sorted(before)
    writer(env.where(F.col("offset") >= 80), 1)
    assert consistent() and tables.read("province_snapshot").count() > len(before)


def test_histories_of_a_batch_are_unfolded_once(spark, data_root, workdir, monkeypatch):
    days, unfold = spark.sparkContext.accumulator(0), rp.explode_history

    def counted(provinces):
        @F.udf("string")
        def day(value):
            days.add(1)
            return value
        return unfold(provinces).withColumn("dateId", day("dateId"))

    monkeypatch.setattr(rp, "explode_history", counted)
    env = spark.read.parquet(f"{data_root}/sf0.001/report_messages.parquet").where(F.col("offset") < 60)
    ReportBatchWriter(ReportTables(spark, f"{workdir}/tables"), {"history", "trend"})(env, 0)
    assert 0 < days.value == unfold(rp.province_reports(rp.decode_reports(env, dedupe=False))).count()
