"""Streaming and incremental loads: results equal the batch answer across restarts.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tastemap.operators import activity
from tastemap.plans import common, ingest, ledger
from tastemap.sources.files import listed_files
from tastemap.streaming import jobs

T0 = dt.datetime(2025, 3, 3, 12, 0, 0)  # a Monday


def ts(days, hours=0.0):
    return T0 + dt.timedelta(days=days, hours=hours)


# user, artist, count, reported, received
DELIVERIES = [
    [(1, 10, 5, ts(0), ts(0, 1)), (1, 10, 5, ts(0), ts(0, 1)), (2, 11, 3, ts(0, 2), ts(0, 3)),
     (3, 50, 1, None, ts(0, 4)), (2, None, 4, ts(0), ts(0, 5))],
    [(1, 12, 2, ts(-7), ts(0, 6)), (4, 10, 9, ts(-8), ts(1)), (2, 11, None, ts(1), ts(1, 1)),
     (5, 10, 1, ts(3), ts(1, 2))],
    [(3, 10, 7, ts(2), ts(2)), (1, 11, 1, ts(2), ts(2, 1)), (1, 11, 1, ts(2), ts(2, 1))],
]
SCHEMA = ("user_id bigint, artist_id bigint, play_count bigint, reported_at timestamp, "
          "received_at timestamp")


@pytest.fixture
def source(spark):
    folder = tempfile.mkdtemp(prefix="deliveries-")

    def deliver(i):
        spark.createDataFrame(DELIVERIES[i], SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"d{i}"))
    return folder, deliver


def all_rows(spark, upto):
    rows = [r for d in DELIVERIES[:upto] for r in d]
    return spark.createDataFrame(rows, SCHEMA)


def stream_dir(folder):
    return os.path.join(folder, "*")


def test_user_totals_and_top_across_restart(spark, source, tmp_out):
    folder, deliver = source
    deliver(0)
    deliver(1)
    jobs.run_user_totals(spark, stream_dir(folder), tmp_out)
    deliver(2)
    jobs.run_user_totals(spark, stream_dir(folder), tmp_out)
    jobs.run_user_totals(spark, stream_dir(folder), tmp_out)  # nothing new: no change
    got = {r.user_id: (r.total_plays, r.n_rows) for r in jobs.read_user_totals(spark, tmp_out).collect()}
    plays = all_rows(spark, 3).where("artist_id IS NOT NULL AND play_count IS NOT NULL")
    want = {r.user_id: (r.total_plays, r.n_rows) for r in activity.user_stats(plays).collect()}
    assert got == want
    top = [(r.position, r.user_id) for r in jobs.read_top_listeners(spark, tmp_out).orderBy("position").collect()]
    assert top == [(1, 1), (2, 4), (3, 3)]


def test_dedupe_and_late_rows(spark, source, tmp_out):
    folder, deliver = source
    for i in range(3):
        deliver(i)
        jobs.run_dedupe(spark, stream_dir(folder), os.path.join(tmp_out, "dedupe"))
        jobs.run_late_rows(spark, stream_dir(folder), os.path.join(tmp_out, "late"))
    distinct = jobs.read_dedupe(spark, os.path.join(tmp_out, "dedupe"))
    assert distinct.count() == all_rows(spark, 3).distinct().count() == 10
    late = {(r.user_id, r.artist_id): r.lateness_seconds
            for r in jobs.read_late_rows(spark, os.path.join(tmp_out, "late")).collect()}
    # 7 days and 6 hours late, 9 days late, and a missing report time.
    assert late == {(1, 12): 7 * 86400 + 6 * 3600, (4, 10): 9 * 86400, (3, 50): None}


def test_weekly_artist_plays_match_batch(spark, source, tmp_out):
    folder, deliver = source
    aliases = spark.createDataFrame([(11, 10)], "alias_id bigint, canonical_id bigint")
    deliver(0)
    jobs.run_weekly_artist_plays(spark, stream_dir(folder), aliases, tmp_out)
    deliver(1)
    deliver(2)
    jobs.run_weekly_artist_plays(spark, stream_dir(folder), aliases, tmp_out)
    got = {(r.week_start, r.artist_id): (r.plays, r.n_rows, r.listeners)
           for r in jobs.read_weekly_artist_plays(spark, tmp_out).collect()}
    # Week of T0: 10 <- 5+5 (user 1), 11->10: 3 (user 2), 7 (user 3), 1+1 (user 1); 10: 1 (user 5).
    # Rows more than seven days late (users 1 and 4 in delivery two) are left out.
    monday = dt.datetime(2025, 3, 3)
    assert got == {(monday, 10): (23, 7, 4)}


def test_a_report_dated_far_ahead_costs_no_other_row(spark, tmp_out):
    """Made-up plays of one listener; the second is dated years ahead."""
    source = os.path.join(tmp_out, "in")
    aliases = spark.createDataFrame([], "alias_id bigint, canonical_id bigint")
    deliveries = [[(1, 10, 1, ts(0), ts(0)), (1, 10, 2, ts(4000), ts(0))], [(1, 10, 4, ts(1), ts(2))],
                  [(1, 10, 8, ts(6), ts(13)), (1, 10, 16, ts(7), ts(13.4))], [(1, None, 1, ts(13.5), ts(13.5))]]
    closed = []
    for rows in deliveries:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        jobs.run_weekly_artist_plays(spark, source, aliases, os.path.join(tmp_out, "out"))
        closed.append([(r.week_start, r.plays) for r in jobs.read_closed_weeks(spark, os.path.join(tmp_out, "out")).collect()])
    found = {r.week_start: (r.plays, r.n_rows, r.listeners)
             for r in jobs.read_weekly_artist_plays(spark, os.path.join(tmp_out, "out")).collect()}
    monday = dt.datetime(2025, 3, 3)
    assert found == {monday: (13, 3, 1), monday + dt.timedelta(7): (16, 1, 1), monday + dt.timedelta(3997): (2, 1, 1)}
    assert closed == [[], [], [], [(monday, 13)]]


def test_requests_are_handled_once_and_never_too_late(spark, tmp_out):
    """Made-up requests: a copy in a later delivery, and a first delivery weeks behind."""
    source, out = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "out")

    def answer(requests):
        requests = requests.dropDuplicates(["request_id"])
        return requests.where("user_id is not null"), requests.where("user_id is null")

    for rows in [[(1, 7, ts(30), 5), (1, 7, ts(30), 5), (2, None, ts(30), 5)],
                 [(1, 7, ts(30), 5), (2, None, ts(30), 5), (3, 8, ts(0), 5), (4, None, ts(0), 5)]]:
        spark.createDataFrame(rows, jobs.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        jobs.run_serve_requests(spark, source, out, answer)
    assert sorted(r.request_id for r in jobs.read_served(spark, out).collect()) == [1, 3]
    assert sorted(r.request_id for r in jobs.read_unanswered(spark, out).collect()) == [2, 4]


def test_new_listeners_daily(spark, source, tmp_out):
    folder, deliver = source
    deliver(0)
    jobs.run_new_listeners(spark, stream_dir(folder), tmp_out)
    deliver(1)
    deliver(2)
    jobs.run_new_listeners(spark, stream_dir(folder), tmp_out)
    got = {str(r.arrival_date): (r.new_listeners, r.active_listeners)
           for r in jobs.read_new_listeners(spark, tmp_out).collect()}
    assert got == {"2025-03-03": (3, 3), "2025-03-04": (2, 3), "2025-03-05": (0, 2)}


def test_listeners_count_on_their_day_however_late_it_arrives(spark, tmp_out):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    for i, rows in enumerate([[(1, 10, 1, ts(0), ts(9)), (2, 10, 1, ts(0), ts(9))], [(3, 10, 1, ts(9), ts(10))],
                              [(1, 10, 1, ts(0), ts(2)), (1, 11, 1, ts(0), ts(2))]]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"d{i}"))
        jobs.run_new_listeners(spark, stream_dir(folder), tmp_out)
    got = {str(r.arrival_date): (r.new_listeners, r.active_listeners)
           for r in jobs.read_new_listeners(spark, tmp_out).collect()}
    assert got == {"2025-03-05": (1, 1), "2025-03-12": (1, 2), "2025-03-13": (1, 1)}


def test_line_ingest_resumes_without_repeats(spark, tmp_out):
    lines = spark.createDataFrame(
        [("a.txt", 1, "1 10 5"), ("a.txt", 2, "bad line"), ("b.txt", 1, "2 20 1"),
         ("b.txt", 2, "3 30 2 extra"), ("c.txt", 1, "")],
        "file_name string, line_no bigint, line string")
    first = lines.where("file_name = 'a.txt'")
    ingest.load_play_count_lines(spark, first, tmp_out)
    # A stop after writing b.txt but before recording it: its rows are
    # written again on the rerun, replacing the partial copy.
    ingest.load_play_count_lines(spark, lines.where("file_name <> 'c.txt'"), tmp_out + "-tmp")
    ingest.load_play_count_lines(spark, lines, tmp_out)
    ingest.load_play_count_lines(spark, lines, tmp_out)
    typed = ingest.read_loaded(spark, tmp_out, "typed")
    assert sorted((r.file_name, r.line_no) for r in typed.collect()) == \
        [("a.txt", 1), ("b.txt", 1), ("b.txt", 2)]
    held = ingest.read_loaded(spark, tmp_out, "quarantine")
    assert sorted((r.file_name, r.reason) for r in held.collect()) == \
        [("a.txt", "too_few_fields"), ("c.txt", "empty_line")]


def test_alias_upserts_in_file_order(spark, tmp_out):
    lines = spark.createDataFrame(
        [("f1.txt", 1, "5\t6"), ("f1.txt", 2, "7\t8"), ("f2.txt", 1, "5\t9"),
         ("f2.txt", 2, "x\t1"), ("f3.txt", 1, "7\t8\r")],
        "file_name string, line_no bigint, line string")
    ingest.apply_alias_files(spark, lines.where("file_name = 'f1.txt'"), tmp_out)
    path = ingest.apply_alias_files(spark, lines, tmp_out, files_per_commit=1)
    path = ingest.apply_alias_files(spark, lines, tmp_out)  # already applied: no change
    got = {r.alias_id: (r.canonical_id, r.source_file, r.n_updates)
           for r in spark.read.parquet(path).collect()}
    assert got == {5: (9, "f2.txt", 2), 7: (8, "f3.txt", 2)}
    assert [r.line for r in ingest.quarantined_alias_lines(spark, tmp_out).collect()] == ["x\t1"]


def test_daily_append_is_idempotent(spark, tmp_out):
    rows = all_rows(spark, 3)
    ingest.append_by_arrival_day(spark, rows.where(F.col("received_at") < ts(1)), tmp_out)
    ingest.append_by_arrival_day(spark, rows, tmp_out)
    got = ingest.append_by_arrival_day(spark, rows, tmp_out)
    assert got.count() == rows.count() == 12
    assert got.where("arrival_date = DATE'2025-03-03'").count() == 6


def test_validation_writes_quarantine_and_clean(spark, small_dir, tmp_out):
    from tastemap.plans import quality

    counts = {r.rule: r.n_rows for r in quality.validate_play_counts(spark, small_dir, tmp_out).collect()}
    held = spark.read.parquet(os.path.join(tmp_out, "quarantine"))
    clean = spark.read.parquet(os.path.join(tmp_out, "clean"))
    total = spark.read.parquet(os.path.join(small_dir, "play_counts.parquet")).count()
    assert held.count() + clean.count() == total
    assert held.where(F.array_contains("rules", "null_artist")).count() == counts["null_artist"]


def _plays(spark, days):
    """Made-up plays: for each day, (user, artist, count) rows received at noon."""
    return spark.createDataFrame(
        [(u, a, n, f"{day} 11:00:00", f"{day} 12:00:00") for day, rows in days for u, a, n in rows],
        "user_id long, artist_id long, play_count long, reported_at string, received_at string"
    ).withColumns({c: F.col(c).cast("timestamp") for c in ("reported_at", "received_at")})


def test_daily_append_takes_rows_that_come_after_a_day_was_loaded(spark, tmp_out):
    first = _plays(spark, [("2024-03-01", [(1, 1, 1), (1, 1, 1)]), ("2024-03-02", [(2, 1, 1)])])
    later = _plays(spark, [("2024-03-01", [(1, 1, 1), (3, 1, 9)]), ("2024-03-04", [(2, 2, 2)])])
    ingest.append_by_arrival_day(spark, first, tmp_out)
    for _ in range(2):
        found = ingest.append_by_arrival_day(spark, first.union(later), tmp_out).drop("arrival_date")
        assert sorted(found.collect()) == sorted(first.union(later).collect())


def test_a_stop_between_two_days_keeps_the_first(spark, tmp_out, monkeypatch):
    rows = _plays(spark, [(f"2024-03-0{day}", [(u, day, 1) for u in range(3)]) for day in (1, 2, 3)])
    mark = ledger.mark

    def stop_on_the_second(spark, folder, name):
        if name.startswith("2024-03-02"):
            raise InterruptedError
        mark(spark, folder, name)

    monkeypatch.setattr(ledger, "mark", stop_on_the_second)
    with pytest.raises(InterruptedError):
        ingest.append_by_arrival_day(spark, rows, tmp_out)
    monkeypatch.undo()
    first, = ledger.marked(spark, os.path.join(tmp_out, "_days"))
    found = ingest.append_by_arrival_day(spark, rows, tmp_out)
    assert sorted(found.drop("arrival_date").collect()) == sorted(rows.collect())
    days = ledger.marked(spark, os.path.join(tmp_out, "_days"))
    assert first in days and len(days) == 3


def test_thousands_of_files_are_listed_at_once(spark, tmp_out):
    for i in range(3000):
        os.makedirs(f"{tmp_out}/day={i % 5}", exist_ok=True)
        with open(f"{tmp_out}/day={i % 5}/{i}.parquet", "w") as file:
            file.write("x" * (i % 7))
    started = time.monotonic()
    files = listed_files(spark, tmp_out)
    assert time.monotonic() - started < 2
    assert len(files) == 3000 and files == sorted(files)
    assert sum(int(entry.split("|")[1]) for entry in files) == sum(i % 7 for i in range(3000))


def test_stored_results_follow_added_files(spark, tmp_out):
    table = os.path.join(tmp_out, "play_counts.parquet")
    _plays(spark, [("2024-03-01", [(u, u % 3, 1) for u in range(20)])]).write.parquet(table)
    assert common.stored_splits(spark, tmp_out).count() == 20
    _plays(spark, [("2024-03-02", [(u, 7, 1) for u in range(5)])]).write.mode("append").parquet(table)
    assert common.stored_splits(spark, tmp_out).count() == 25
