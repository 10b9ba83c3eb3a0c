"""Streaming jobs against batch answers, plus restarts, late files and table upkeep."""

import os

import pyarrow.parquet as pq
import pytest

from fleetscope import schemas
from fleetscope.plans import reference_sql, streams
from fleetscope.sources import store, upkeep
from fleetscope.sources.tables import read_metrics
from fleetscope.streaming import archive, common, ingest
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.factories import AS_OF

COLS = schemas.NODE_METRIC_NAMES


def _split_table(src_dir, name, dest, parts):
    """Copy a table into ``dest`` as several files, to be picked up by a file stream."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(dest, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def test_archive_keeps_every_row_once(spark, sf001, tmp_path):
    out = str(tmp_path / "archive")
    got = streams.node_metrics_stream_archive(spark, sf001, path=out)
    expected = read_metrics(spark, sf001)
    assert got.count() == expected.count()
    assert got.select(*COLS).exceptAll(expected.select(*COLS)).count() == 0
    assert expected.select(*COLS).exceptAll(got.select(*COLS)).count() == 0


def test_archive_resumes_after_restart_without_duplicates(spark, sf001, tmp_path):
    landing = tmp_path / "landing" / "node_metrics"
    parts = _split_table(sf001, "node_metrics", str(landing), 3)
    out, ckpt = str(tmp_path / "archive"), str(tmp_path / "ckpt")
    pq.write_table(parts[0][1], parts[0][0])
    common.drain(archive.start_archive(common.table_stream(spark, str(tmp_path / "landing"), "node_metrics"),
                                       out, ckpt, available_now=True))
    first = spark.read.parquet(out).count()
    assert first == parts[0][1].num_rows
    for path, table in parts[1:]:
        pq.write_table(table, path)
    # a new query on the same checkpoint picks up only the new files
    common.drain(archive.start_archive(common.table_stream(spark, str(tmp_path / "landing"), "node_metrics"),
                                       out, ckpt, available_now=True))
    common.drain(archive.start_archive(common.table_stream(spark, str(tmp_path / "landing"), "node_metrics"),
                                       out, ckpt, available_now=True))
    assert spark.read.parquet(out).count() == sum(t.num_rows for _, t in parts)


def test_batch_ingest_replay_of_same_batch_overwrites(spark, sf001, tmp_path):
    from fleetscope.sources import otlp_intake
    from fleetscope.sources.tables import read_payloads
    root = str(tmp_path / "t")
    otlp_intake.ingest(read_payloads(spark, sf001), root, "b1")
    n = otlp_intake.ingested_rows(spark, root).count()
    otlp_intake.ingest(read_payloads(spark, sf001), root, "b1")
    assert otlp_intake.ingested_rows(spark, root).count() == n


def test_hot_window_holds_rows_within_fifteen_minutes_of_newest(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    got = streams.stream_hot_window(spark, sf001, root=str(tmp_path / "hw"))
    rows = read_metrics(spark, sf001)
    newest = rows.agg(F.max("ts")).first()[0]
    import datetime as dt
    expected = rows.where(F.col("ts") > F.lit(newest - dt.timedelta(minutes=15)))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_minute_rollup_stream_matches_sql_over_all_minutes(spark, sf001, tmp_path):
    got = streams.stream_minute_rollup(spark, sf001, root=str(tmp_path / "mr"))
    sql = reference_sql("minute_rollup").replace(
        "WHERE ts > TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 60 MINUTE AND ts <= TIMESTAMPTZ '2026-11-08 00:00:00+00'",
        "WHERE ts >= TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 7 DAY")
    assert "INTERVAL 7 DAY" in sql
    cols, expected = duck_rows(duck(sf001), sql)
    assert_same_rows(spark_rows(got.select(*cols)), expected, cols)


def test_health_stream_ends_at_batch_live_status(spark, sf001, tmp_path):
    got = streams.stream_health(spark, sf001, root=str(tmp_path / "h"))
    cols, expected = duck_rows(duck(sf001), reference_sql("live_status"))
    assert_same_rows(spark_rows(got.select(*cols)), expected, cols)


def test_retention_removes_only_expired_rows(spark, sf001):
    got = streams.retention_purge(spark, sf001).collect()[0]
    con = duck(sf001)
    removed, kept = con.execute(
        "SELECT count(*) FILTER (WHERE ts < TIMESTAMPTZ '2026-11-01 00:00:00+00'), "
        "count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-11-01 00:00:00+00') FROM node_metrics").fetchone()
    assert (got.rows_removed, got.rows_kept) == (removed, kept)


def test_retention_rewrites_the_store(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    root = str(tmp_path / "store")
    upkeep.import_rows(read_metrics(spark, sf001), root)
    upkeep.apply_retention(spark, root, AS_OF, 7).collect()
    kept = store.read_store(spark, root).select(*COLS)
    cutoff = F.lit("2026-11-01 00:00:00").cast("timestamp")
    expected = read_metrics(spark, sf001).where(F.col("ts") >= cutoff)
    assert kept.count() == expected.count() and kept.exceptAll(expected).count() == 0


def test_compaction_keeps_rows_and_reduces_files(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    rows = read_metrics(spark, sf001)
    for i, part in enumerate(rows.randomSplit([1.0] * 6, seed=7)):
        upkeep.import_rows(part.repartition(4), root, batch_id=f"b{i}")
    before = store.file_count(spark, root)
    got = streams.compact_node_metrics(spark, sf001, root=root)
    assert store.file_count(spark, root) < before
    assert got.count() == rows.count() and got.exceptAll(rows.select(*COLS)).count() == 0


def test_compacted_files_are_sorted_by_cluster_and_time(spark, sf001, tmp_path):
    import glob
    root = str(tmp_path / "store")
    upkeep.import_rows(read_metrics(spark, sf001).repartition(8), root)
    upkeep.compact(spark, root)
    versions = store.day_versions(spark, root)
    files = [f for day, version in versions.items() for f in glob.glob(os.path.join(root, "data", f"metric_date={day}", f"version={version}", "*", "*.parquet"))]
    assert len(files) >= len(store.days(spark, root)) > 1
    for f in files:
        t = pq.read_table(f, columns=["cluster_id", "ts"]).to_pylist()
        keys = [(r["cluster_id"], r["ts"]) for r in t]
        assert keys == sorted(keys)


@pytest.mark.parametrize("job", ["node_metrics_stream_archive", "stream_hot_window"])
def test_continuous_trigger_mode_drains(spark, sf0001, job, tmp_path):
    fn = getattr(streams, job)
    kwargs = {"path": str(tmp_path / "o")} if job == "node_metrics_stream_archive" else {"root": str(tmp_path / "o")}
    df = fn(spark, sf0001, trigger_seconds=1, continuous=True, **kwargs)
    assert df.count() > 0


def _late_files(src_dir, dest):
    """Two files: the second carries the 30 minutes before a split, delivered after the hour past it."""
    import datetime as dt
    import pyarrow.compute as pc
    table = pq.read_table(os.path.join(src_dir, "node_metrics.parquet"))
    ts = table.column("ts")
    # split at a sample past the middle that has another sample less than 30 minutes before it
    times = sorted(ts.to_pylist())
    i = next(k for k in range(len(times) * 3 // 5, len(times))
             if times[k] - times[k - 1] < dt.timedelta(minutes=30) and times[k] > times[k - 1])
    split = times[i]
    late_from = split - dt.timedelta(minutes=30)
    import pyarrow as pa
    lo, hi = pa.scalar(late_from, type=ts.type), pa.scalar(split, type=ts.type)
    soon = pa.scalar(split + dt.timedelta(hours=1), type=ts.type)
    early = table.filter(pc.less(ts, lo))
    late = table.filter(pc.and_(pc.greater_equal(ts, lo), pc.less(ts, hi)))
    next_hour = table.filter(pc.and_(pc.greater_equal(ts, hi), pc.less(ts, soon)))
    rest = table.filter(pc.greater_equal(ts, soon))
    assert late.num_rows > 0 and next_hour.num_rows > 0
    os.makedirs(dest, exist_ok=True)
    # the late rows arrive after the following hour: at most 90 minutes behind the newest row seen
    return [(os.path.join(dest, "part-000.parquet"), pa_concat([early, next_hour])),
            (os.path.join(dest, "part-001.parquet"), pa_concat([late, rest]))]


def pa_concat(tables):
    import pyarrow as pa
    return pa.concat_tables(tables)


def _close_minutes(spark, src, root):
    from pyspark.sql import functions as F
    from fleetscope.streaming import rollup
    rollup.tick(spark, root, spark.read.parquet(os.path.join(src, "node_metrics")).agg(F.max("ts")).first()[0])
    common.drain(rollup.start_minute_rollup(common.table_stream(spark, src, "node_metrics"), root, root + "_ckpt", AS_OF, available_now=True))


def test_rewrites_leave_old_versions_listed_for_clean_up(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    upkeep.import_rows(read_metrics(spark, sf0001), root)
    assert store.stale_versions(spark, root) == []
    upkeep.compact(spark, root)
    stale = store.stale_versions(spark, root)
    assert len(stale) == len(store.days(spark, root)) and all(s.endswith("version=0") for s in stale)


def test_well_packed_days_stay_untouched(spark, sf0001, tmp_path):
    root, rows = str(tmp_path / "store"), read_metrics(spark, sf0001)
    upkeep.import_rows(rows, root)
    assert upkeep.compact(spark, root) == sorted(store.days(spark, root))
    before = store.day_versions(spark, root)
    busy = rows.selectExpr("max(to_date(ts)) AS d").first().d
    for i in range(12):
        upkeep.import_rows(rows.where(f"to_date(ts) = '{busy}'").limit(3).coalesce(1), root, f"late-{i}")
    assert upkeep.compact(spark, root) == [busy.isoformat()]
    after = store.day_versions(spark, root)
    assert [day for day in before if before[day] != after[day]] == [busy.isoformat()]
    assert store.read_store(spark, root).count() == rows.count() + 36


def test_retention_rewrites_only_the_boundary_day(spark, sf001, tmp_path):
    root, rows = str(tmp_path / "store"), read_metrics(spark, sf001)
    upkeep.import_rows(rows, root)
    upkeep.apply_retention(spark, root, AS_OF, 7).collect()
    held = {day.partition("=")[2] for day in os.listdir(os.path.join(root, "data")) if day.startswith("metric_date=")}
    assert set(store.day_versions(spark, root)) == {day for day in held if day < "2026-11-01"} | {"2026-11-01"} < held
    upkeep.import_rows(rows.limit(5), root, "later")
    assert store.read_store(spark, root).where("source_batch = 'later'").count() == 5


def _as_folder(src_dir, name, dest, parts=3):
    for path, table in _split_table(src_dir, name, dest, parts):
        pq.write_table(table, path)


def test_payload_copies_in_any_order_equal_the_batch(spark, tmp_path):
    """A later copy, an earlier copy that arrives last, and a rejected copy followed by a good one."""
    from fleetscope.sources import otlp_intake
    import datetime as dt
    body = '{{"resourceMetrics":[{{"resource":{{"attributes":[]}},"scopeMetrics":[{{"metrics":[{{"name":"system.cpu.load_average.1m","gauge":{{"dataPoints":[{{"timeUnixNano":"{}","asDouble":{}}}]}}}}]}}]}}]}}'
    at = lambda minute: dt.datetime(2026, 11, 7, 12, minute)
    nanos = lambda day: (1_762_000_000 + 86_400 * day) * 10**9
    copies = [[("a", at(5), body.format(nanos(1), 1.0)), ("b", at(5), "cut off {"), ("far", at(1), body.format(10**25, 7.0))],
              [("a", at(9), body.format(nanos(2), 2.0)), ("b", at(6), body.format(nanos(1), 3.0)), ("c", at(9), "[]")],
              [("a", at(1), body.format(nanos(3), 4.0)), ("c", at(2), "\t" + body.format(nanos(1), 5.0) + "\n"), ("far", at(1), body.format(10**25, 7.0))]]
    frames = [spark.createDataFrame(rows, schemas.OTLP_PAYLOADS) for rows in copies]
    for i, frame in enumerate(frames):
        otlp_intake.ingest(frame, str(tmp_path / "pieces"), f"b{i}")
    otlp_intake.ingest(frames[0].union(frames[1]).union(frames[2]), str(tmp_path / "whole"), "b")
    for read in (otlp_intake.ingested_rows, lambda s, r: otlp_intake.read_quarantine(s, r).drop("batch_id")):
        pieces, whole = read(spark, str(tmp_path / "pieces")), read(spark, str(tmp_path / "whole"))
        assert sorted(map(str, pieces.collect())) == sorted(map(str, whole.collect()))
    assert sorted((r.payload_id, r.load_1m) for r in otlp_intake.ingested_rows(spark, str(tmp_path / "pieces")).collect()) == [("a", 4.0), ("c", 5.0), ("far", 7.0)]
    assert [r.payload_id for r in otlp_intake.read_quarantine(spark, str(tmp_path / "pieces")).collect()] == ["b"]


def test_rows_appended_during_a_rewrite_survive(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    rows = read_metrics(spark, sf0001)
    upkeep.import_rows(rows, root, "first")

    def change(content):
        upkeep.import_rows(rows.limit(10), root, "meanwhile")
        return content

    store.replace_days(spark, root, dict.fromkeys(store.days(spark, root), change))
    assert store.read_store(spark, root).count() == rows.count() + 10


def test_an_append_that_a_rewrite_did_not_see_is_repeated(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    rows = read_metrics(spark, sf0001)
    upkeep.import_rows(rows, root, "first")
    store.replace_days(spark, root, dict.fromkeys(store.days(spark, root), lambda content: content))
    now, asked = store.day_versions, []

    def first_without_the_rewrite(*args):  # the writer started before the rewrite was published
        asked.append(args)
        return {} if len(asked) == 1 else now(*args)

    monkeypatch.setattr(store, "day_versions", first_without_the_rewrite)
    upkeep.import_rows(rows.limit(10), root, "late")
    assert store.read_store(spark, root).count() == rows.count() + 10


def test_retention_counts_every_row(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F
    root = str(tmp_path / "store")
    rows = read_metrics(spark, sf0001)
    upkeep.import_rows(rows.unionByName(rows.limit(5).withColumn("ts", F.lit(None).cast("timestamp"))), root)
    counts = upkeep.apply_retention(spark, root, AS_OF, 7).first()
    assert counts.rows_removed + counts.rows_kept == rows.count() + 5
    assert store.read_store(spark, root).count() == counts.rows_kept


def test_two_streams_share_a_table(spark, sf0001, tmp_path):
    from fleetscope.streaming import health
    root = str(tmp_path / "h")
    for i in range(2):
        common.drain(health.start_health(common.table_stream(spark, sf0001, "node_metrics"), root, str(tmp_path / f"ckpt{i}"), AS_OF, available_now=True))
    assert store.read_store(spark, f"{root}/telemetry").count() == 2 * read_metrics(spark, sf0001).count()


def test_replayed_batch_gives_the_same_window(spark, sf0001, tmp_path):
    """The batch ran, but its commit was lost: after a restart it runs again."""
    import shutil
    from fleetscope.streaming import hot_window
    src, root, ckpt = str(tmp_path / "landing"), str(tmp_path / "hw"), str(tmp_path / "ckpt")
    files = _late_files(sf0001, os.path.join(src, "node_metrics"))
    start = lambda: common.drain(hot_window.start_hot_window(common.table_stream(spark, src, "node_metrics"), root, ckpt, available_now=True))
    for path, table in files:
        pq.write_table(table, path)
        start()
    want = sorted(map(str, hot_window.read_window(spark, root).collect()))
    last = max(int(name) for name in os.listdir(os.path.join(ckpt, "commits")) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        shutil.move(os.path.join(ckpt, "commits", name), str(tmp_path / f"lost{name}"))
    start()
    assert sorted(map(str, hot_window.read_window(spark, root).collect())) == want


def test_the_ledger_is_not_shuffled(spark, sf001, tmp_path):
    from fleetscope.sources import otlp_intake
    from fleetscope.sources.tables import read_payloads
    payloads = read_payloads(spark, sf001)
    otlp_intake.ingest(payloads, str(tmp_path / "t"), "history")
    known = otlp_intake._known_copies(payloads.limit(5), str(tmp_path / "t"), "next")
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert 0 < known.count() <= 5
