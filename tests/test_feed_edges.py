"""First runs, empty batches, replays and text that looks like a null."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StructType
from lotwise.sources import csv_files


def test_csv_keeps_text_that_looks_like_a_null(spark, tmp_path):
    rows = [(1, "NA", None), (2, "", "x"), (3, None, 'a "b", c\nd'), (4, '"', ","), (5, "NA ", "\r\n"), (6, "é", '""')]
    written = spark.createDataFrame(rows, "n int, a string, b string").repartition(3)
    csv_files.write_csv(written, str(tmp_path / "out"))
    back = csv_files.read_csv(spark, str(tmp_path / "out"), written.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows, key=lambda r: r[0])
    for part in (tmp_path / "out").glob("part-*"):
        assert not part.stat().st_size or part.read_text().startswith("n,a,b\n")


def test_csv_part_files_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_RECORDS", 3)
    written = spark.range(8).selectExpr("id", "concat('a\n', id) AS a").coalesce(1)
    csv_files.write_csv(written, str(tmp_path / "out"))
    parts = [p.read_text() for p in (tmp_path / "out").glob("part-*")]
    assert sorted(p.count('"a\n') for p in parts) == [2, 3, 3] and all(p.startswith("id,a\n") for p in parts)
    back = csv_files.read_csv(spark, str(tmp_path / "out"), written.schema)
    assert sorted(back.collect()) == sorted(written.collect())


def test_csv_quotes_next_to_null_texts(spark, tmp_path):
    texts = ["NA", '"NA"', ',"NA",', 'NA",x', 'x,"NA', "NA,NA", "\nNA\n", " NA", "", '""', "\\", '\\"', "#a", "a\rb", "x" * 100_000 + "\n,NA,", None]
    written = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    csv_files.verify_round_trip(written, csv_files.export_csv(written, str(tmp_path / "out")))


def test_csv_record_of_another_width_is_an_error(spark, tmp_path):
    csv_files.write_csv(spark.range(3).selectExpr("id", "id AS a"), str(tmp_path / "out"))
    with pytest.raises(Exception, match="(?i)malformed"):
        csv_files.read_csv(spark, str(tmp_path / "out"), StructType().add("id", "long").add("a", "long").add("b", "long")).collect()


def test_round_trip_check_shuffles_no_whole_rows(spark, capsys):
    rows = spark.sql("SELECT * FROM VALUES (1, 'a', null, timestamp '2026-01-01 00:00:00.000001'), (1, null, 'a', null) AS t(n, x, y, at)")
    csv_files.verify_round_trip(rows, rows.repartition(3))
    twice, swapped = rows.union(rows.limit(1)), rows.selectExpr("n", "y AS x", "x AS y", "at")
    later = rows.selectExpr("n", "x", "y", "at + interval 1 microsecond AS at")
    for other in (twice, swapped, later):
        for pair in ((rows, other), (other, rows)):
            with pytest.raises(ValueError):
                csv_files.verify_round_trip(*pair)
    csv_files._digest(rows).groupBy("digest").count().explain()
    assert "hashpartitioning(digest" in capsys.readouterr().out
