"""Erasing listeners.  All plays, lines and requests are made up for the tests."""

import os
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tastemap.operators.training import AlsParams
from tastemap.plans import erasure

PARAMS = AlsParams(max_iter=1, num_user_blocks=2, num_item_blocks=2)
TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
LINES = ["1 5 3", "1\t5", " \t+1 x", "001", "1\r", "-1 5 3", "1,5", "12 5 3", "x 1", "", None, "9" * 30 + " 1", "2 1 1"]


@pytest.fixture
def data(spark, tmp_path):
    folder = str(tmp_path / "data")
    plays = [(user, artist, 1 + (user == 1), TIME, TIME, "extra") for user in range(1, 9) for artist in range(9)] * 2
    tables = {
        "play_counts": (plays + [(None, 1, 1, TIME, TIME, None)],
                        "user_id long, artist_id long, play_count long, reported_at timestamp, received_at timestamp, note string"),
        "play_count_lines": ([("f", i, line) for i, line in enumerate(LINES)], "file_name string, line_no long, line string"),
        "rec_requests": ([(1, 1, TIME, 3), (1, 1, TIME, 3), (2, None, TIME, 3), (3, 2, TIME, None)],
                         "request_id long, user_id long, requested_at timestamp, n_items int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, name + ".parquet"))
    return folder


def rows_of(spark, folder):
    return {name: Counter(map(tuple, spark.read.parquet(os.path.join(folder, name + ".parquet")).collect()))
            for name in erasure.ERASED_TABLES}


def counted(report):
    return {r["table_name"]: (r["n_before"], r["n_erased"], r["n_left"]) for r in report.collect()}


def test_only_the_listeners_rows_go(spark, data, tmp_path):
    out = str(tmp_path / "out")
    report = counted(erasure.erase_listeners(spark, data, [1], out, PARAMS))
    assert report == {"play_counts": (145, 18, 127), "play_count_lines": (13, 5, 8), "rec_requests": (4, 2, 2)}
    before, left = rows_of(spark, data), rows_of(spark, erasure.current_folder(spark, out))
    assert left["play_counts"] == Counter({r: n for r, n in before["play_counts"].items() if r[0] != 1})
    assert {r[2] for r in left["play_count_lines"]} == set(LINES[5:])
    users = {r["id"] for r in erasure.current_model(spark, out, PARAMS).user_factors.collect()}
    assert users == set(range(2, 9))


def test_erasing_again_and_in_turn(spark, data, tmp_path):
    first = erasure.erase_from(spark, data, [1], str(tmp_path / "a"), PARAMS)
    assert all(erased == 0 for _, erased, _ in counted(
        erasure.erase_listeners(spark, first, [1], str(tmp_path / "a"), PARAMS)).values())
    in_turn = erasure.erase_from(spark, first, [2, 77], str(tmp_path / "a"), PARAMS)
    at_once = erasure.erase_from(spark, data, [77, 2, 1], str(tmp_path / "b"), PARAMS)
    assert rows_of(spark, in_turn) == rows_of(spark, at_once)
    receipt = spark.read.parquet(os.path.join(in_turn, "receipt")).where(F.col("user_id") == 77)
    assert [r["n_erased"] for r in receipt.collect()] == [0, 0, 0]


def test_a_stopped_erasure_is_finished_by_the_next_run(spark, data, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        patch.setattr(erasure, "train_split_model", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_from(spark, data, [1], out, PARAMS)
    assert erasure.current_folder(spark, out) is None
    with monkeypatch.context() as patch:
        patch.setattr(erasure, "write_without", lambda *_: 1 / 0)
        assert erasure.erase_from(spark, data, [1], out, PARAMS) == erasure.current_folder(spark, out)


def test_everyone_can_be_erased(spark, data, tmp_path):
    report = counted(erasure.erase_listeners(spark, data, range(20), str(tmp_path / "out"), PARAMS))
    assert report["play_counts"] == (145, 144, 1)
