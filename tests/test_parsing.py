"""Strict parsing of the raw text deliveries.

All lines below are made up for the tests, including the malformed ones.
"""

from tastemap.sources.text import parse_alias_lines, parse_artist_lines, parse_play_count_lines


def _lines(spark, lines):
    return spark.createDataFrame([("f.txt", i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_play_count_lines(spark):
    lines = ["1 10 5", "1 10 5 extra", "1 10", "1 x 5", "1 10 1.5", "1  10 5", "",
             "1\t10\t5", "7 8 9\r", "7 8 9\r\r", "-3 +4 -5", "1 99999999999999999999 2",
             "user_id artist_id play_count", " 1 2 3", "5 6 0"]
    got = {r["line_no"]: r for r in parse_play_count_lines(_lines(spark, lines)).collect()}
    valid = {n: (r["user_id"], r["artist_id"], r["play_count"]) for n, r in got.items() if r["valid"]}
    assert valid == {1: (1, 10, 5), 2: (1, 10, 5), 9: (7, 8, 9), 11: (-3, 4, -5), 15: (5, 6, 0)}
    assert got[2]["n_fields"] == 4
    assert got[7]["reason"] == "empty_line"
    assert got[12]["reason"] == "out_of_range"


def test_alias_lines(spark):
    lines = ["11\t10", "\t10", "12\tn/a", "13\t14\t3", " 15 \t 16 ", "17\t18\r", "", "19"]
    got = {r["line_no"]: r for r in parse_alias_lines(_lines(spark, lines)).collect()}
    valid = {n: (r["alias_id"], r["canonical_id"]) for n, r in got.items() if r["valid"]}
    assert valid == {1: (11, 10), 4: (13, 14), 5: (15, 16), 6: (17, 18)}
    assert got[2]["reason"] == "missing_alias_id"


def test_artist_lines(spark):
    lines = ['1\t"Quoted"', "2\tA\tB", "3\t", "4", "5 Spaced", "x6\tBad", " 7 \t  Pad  ", "8\tCR\r"]
    got = {r["line_no"]: r for r in parse_artist_lines(_lines(spark, lines)).collect()}
    valid = {n: (r["artist_id"], r["name"]) for n, r in got.items() if r["valid"]}
    assert valid == {1: (1, '"Quoted"'), 2: (2, "A"), 3: (3, ""), 7: (7, "  Pad  "), 8: (8, "CR")}
