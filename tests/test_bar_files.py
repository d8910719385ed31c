"""Bar-file parsing, CSV round trips and generated bars."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crossbar.sources import csv_files, synthetic

LINES = "file_name string, line_no long, line string"


def test_parse_rules(spark):
    # Made-up lines for the test, covering the dirty forms bar files carry.
    lines = [
        ("f", 1, "Date,Open,High,Low,Close,Volume,Name,,,"),
        ("f", 2, "1500000000,1.5,2,1,1.75,100,ABC,,,2017-07-14"),
        ("f", 3, "1500086400, 1.5 ,2,1, 12.25 ,1.2e+05,abc ,,,7/15/2017\r"),
        ("f", 4, "1500172800,1.5,2,1,NaN,100,ABC"),
        ("f", 5, "1500259200,1,234.5,2,1,1.75,100,ABC"),
        ("f", 6, "1500345600,1.5"),
        ("f", 7, ""),
        ("f", 8, " Date ,x"),
        ("f", 9, "1500432000,1.5,2,1,-inf,100,,,,2017-02-30"),
        ("f", 10, "1500518400,1.,2,1,.5,100,ABC"),
    ]
    df = spark.createDataFrame(lines, LINES)
    parsed = {r["line_no"]: r for r in csv_files.parse_bar_lines(df).collect()}
    assert parsed[1]["date"] is None and parsed[1]["name"] == "Name" and parsed[1]["n_fields"] == 10
    assert parsed[2]["date"] == 1500000000 and parsed[2]["close"] == 1.75 and parsed[2]["high"] == 2.0
    assert parsed[3]["open"] == 1.5 and parsed[3]["close"] == 12.25 and parsed[3]["volume"] is None
    assert parsed[3]["name"] == "abc " and parsed[3]["n_fields"] == 10
    assert parsed[4]["close"] is None
    assert parsed[5]["high"] == 234.5 and parsed[5]["close"] == 1.0 and parsed[5]["volume"] is None and parsed[5]["name"] == "100"
    assert parsed[6]["close"] is None and parsed[6]["name"] is None and parsed[6]["n_fields"] == 2
    assert parsed[7]["n_fields"] == 1
    assert parsed[9]["close"] is None and parsed[9]["name"] is None
    assert parsed[10]["open"] is None and parsed[10]["close"] is None
    scanned = sorted(r["line_no"] for r in csv_files.scan_bar_lines(df).collect())
    assert scanned == [2, 3, 4, 5, 6, 9, 10]
    dates = {r["line_no"]: (r["text"], r["ts"]) for r in csv_files.tenth_field_dates(csv_files.scan_bar_lines(df)).collect()}
    assert dates[2][1] is not None and dates[2][1].strftime("%Y-%m-%d %H:%M") == "2017-07-14 00:00"
    assert dates[3] == ("7/15/2017", None)
    assert dates[9] == ("2017-02-30", None)
    loaded, rejected = csv_files.split_quarantine(csv_files.scan_bar_lines(df))
    assert sorted(r["line_no"] for r in rejected.collect()) == [4, 6, 9, 10]
    assert sorted(r["line_no"] for r in loaded.collect()) == [2, 3, 5]


def test_csv_round_trip(spark, tmp_path):
    rows = [
        (1, 0.1, 2.0, float("nan"), 1e-7, 5, " spaced "),
        (2, None, float("inf"), -1.5, 123456.789, None, "lower"),
        (3, 3.0, 3.0, 3.0, 3.0, 7, None),
    ]
    df = spark.createDataFrame(rows, "date long, open double, high double, low double, close double, volume long, name string")
    csv_files.write_bar_csv(df, str(tmp_path / "out"))
    back = {r["date"]: tuple(r) for r in csv_files.read_bar_csv(spark, str(tmp_path / "out")).collect()}
    for row in rows:
        got = back[row[0]]
        for a, b in zip(got, row):
            assert (a is None and b is None) or (isinstance(b, float) and math.isnan(b) and math.isnan(a)) or a == b
    header = next(p for p in (tmp_path / "out").iterdir() if p.name.endswith(".csv")).read_text().splitlines()[0]
    assert header == "Date,Open,High,Low,Close,Volume,Name"


def test_synthetic_bars(spark):
    names = spark.createDataFrame([("A",), ("B",), ("C",)], "name string")
    a = synthetic.synthetic_bars(names, 3000, seed=1, slice_rows=700)
    b = synthetic.synthetic_bars(names.repartition(3), 3000, seed=1, slice_rows=1000)
    key = ["name", "date"]
    assert a.count() == 9000 and a.select(*key).distinct().count() == 9000
    assert sorted(map(tuple, a.orderBy(*key).collect())) == sorted(map(tuple, b.orderBy(*key).collect()))
    steps = a.select(*[((F.col(c) - 10) * 1499 / 15).alias(c) for c in ("open", "high", "low", "close")])
    off_grid = steps.where(
        " OR ".join(f"abs({c} - round({c})) > 1e-6 OR {c} < 0 OR {c} > 1499" for c in ("open", "high", "low", "close"))
    ).count()
    assert off_grid == 0
    stats = a.agg(F.avg("close"), F.corr("open", "close"), F.count(F.when(F.col("high") < F.col("low"), 1))).first()
    assert abs(stats[0] - 17.5) < 0.3 and abs(stats[1]) < 0.05 and stats[2] > 0
    assert a.where(F.col("volume") != 100000).count() == 0


def test_read_lines_from_files(spark, tmp_path):
    # Made-up bar files: one with Windows line ends, one empty, one without a final line break.
    (tmp_path / "a.csv").write_bytes(b"Date,Open,High,Low,Close,Volume,Name\r\n1,2,3,1,2.5,10,A\r\n")
    (tmp_path / "b.csv").write_bytes(b"")
    (tmp_path / "c.csv").write_bytes(b"Date,Open\n\n5,1,1,1,1.25,7,C")
    lines = sorted(tuple(r) for r in csv_files.read_lines(spark, str(tmp_path)).collect())
    assert lines == [
        ("a.csv", 1, "Date,Open,High,Low,Close,Volume,Name\r"),
        ("a.csv", 2, "1,2,3,1,2.5,10,A\r"),
        ("c.csv", 1, "Date,Open"),
        ("c.csv", 2, ""),
        ("c.csv", 3, "5,1,1,1,1.25,7,C"),
    ]
    bars = sorted((r["file_name"], r["close"]) for r in csv_files.scan_bar_lines(csv_files.read_lines(spark, str(tmp_path))).collect())
    assert bars == [("a.csv", 2.5), ("c.csv", 1.25)]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    """Every split size gives the same rows, and a large file is read by many tasks."""
    lines = [f"row {i}" + "x" * (i % 37) + ("\r" if i % 5 == 0 else "") for i in range(900)] + ["", "end"]
    (tmp_path / "a+b %20=1.csv").write_bytes("\n".join(lines).encode() + b"\n")
    (tmp_path / "small.csv").write_bytes(b"\n\nlast")
    (tmp_path / "empty.csv").write_bytes(b"")
    want = sorted([("a+b %20=1.csv", i + 1, x) for i, x in enumerate(lines)] + [("small.csv", 1, ""), ("small.csv", 2, ""), ("small.csv", 3, "last")])
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700", "4096", default):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            read = csv_files.read_lines(spark, str(tmp_path))
            assert sorted(map(tuple, read.collect())) == want
            if size == "700":
                per_task = read.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
                assert per_task < len(lines) / 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
