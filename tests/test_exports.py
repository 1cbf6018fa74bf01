"""Delimited exports come back unchanged. All rows are made up for the test."""

import datetime as dt
import math

import pandas as pd
import pytest

from staycast.plans import import_jobs, panel_jobs
from staycast.sources import records, tables
from staycast.sources.schemas import TABLES
from staycast.sources.tables import read_delimited, read_table

TEXTS = ['say "hi", ok', '"', '""', 'a,b', "two\nlines", "win\r\nlines", "old\rmac", "\n", "back\\slash", "\\", '\\"', '\\",x', "NA", "null", "NaN",
         "  spaces  ", "\ttab\t", "é 日本 🏖", "'single'", "#comment", "x" * 50_000, " ", ",", "a\n\nb,\"c\"\n"]


def bookings():
    rows = []
    for i, text in enumerate(TEXTS):
        rows.append((2**60 + i, "DE-0000001-01", text, dt.date(2019, 7, 1 + i), None if i % 3 else dt.date(2019, 8, 1), dt.date(1970, 1, 1),
                     [0.1 + 0.2, -0.0, 1e-300, 1234567.891, None][i % 5], "web", None if i % 2 else i, "NA", dt.datetime(2019, 1, 1, 0, 0, 0, i),
                     dt.datetime(2019, 1, 1, 23, 59, 59, 999999), text))
    return rows


def same(a, b):
    return a == b and (not isinstance(a, float) or math.copysign(1, a) == math.copysign(1, b))


def test_values_of_a_pandas_export_are_unchanged(spark, tmp_path):
    """Frames saved with their index, as the exporting side does it; whole numbers beside gaps are saved as 3.0."""
    schema = TABLES["bookings"]
    frame = pd.DataFrame(bookings(), columns=schema.fieldNames())
    assert frame["guests"].dtype == float
    frame.to_csv(tmp_path / "bookings.csv")
    got = sorted(map(tuple, read_delimited(spark, str(tmp_path / "bookings.csv"), schema).collect()))
    assert len(got) == len(TEXTS)
    for row, want in zip(got, bookings(), strict=True):
        assert all(map(same, row, want)), (row, want)


def test_header_names_gaps_and_misfits(spark, tmp_path):
    path = tmp_path / "availability.csv"
    path.write_text('Week,"",Accommodation Code,extra\n3.0,0,"DE-1-1",x\n3.5,1,,y\nabc,2,"",\n')
    got = [tuple(r) for r in read_delimited(spark, str(path), TABLES["availability"]).collect()]
    assert got == [("DE-1-1", None, 3, None), (None, None, None, None), (None, None, None, None)]


def test_imported_tables_feed_other_jobs(spark, tmp_path, odd):
    """All four exports, also as folders of several files, are stored under the names that jobs read."""
    for name in import_jobs.EXPORTED:
        frame = read_table(spark, odd, name).toPandas()
        (tmp_path / "in" / f"{name}.csv").mkdir(parents=True)
        for part in range(3):
            frame.iloc[part::3].to_csv(tmp_path / "in" / f"{name}.csv" / f"{part}.csv")
    import_jobs.import_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    for name in import_jobs.EXPORTED:
        text = {f.name for f in TABLES[name].fields if f.dataType.simpleString() == "string"}
        want = read_table(spark, odd, name).replace("", None, subset=sorted(text)) if text else read_table(spark, odd, name)
        got = read_table(spark, str(tmp_path / "out"), name)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0, name
    facts, want = (panel_jobs.weekly_booking_facts(spark, d) for d in (str(tmp_path / "out"), odd))
    assert sorted(map(tuple, facts.collect())) == sorted(map(tuple, want.collect()))


@pytest.fixture
def tiny_parts(spark, monkeypatch):
    """Files of any size count as large, and are cut into splits of 300 bytes and parts of 3 lines."""
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 0)
    monkeypatch.setattr(records, "LINES_PER_PART", 3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_records_of_a_large_file_are_read_by_many_tasks(spark, tmp_path, tiny_parts):
    """Values with line breaks, quotes and separators are whole wherever the file is cut."""
    schema = TABLES["bookings"]
    frame = pd.DataFrame([r for r in bookings() if len(r[2]) < 1000] * 3, columns=schema.fieldNames())
    (tmp_path / "bookings.csv").mkdir()
    for name, part in (("a", frame.iloc[:40]), ("b", frame.iloc[40:]), ("none", frame.iloc[:0])):
        part.to_csv(tmp_path / "bookings.csv" / f"{name}.csv")
    got = sorted(map(repr, map(tuple, read_delimited(spark, str(tmp_path / "bookings.csv"), schema).collect())))
    assert got == sorted(repr(r) for r in bookings() if len(r[2]) < 1000 for _ in range(3))
    assert spark.read.text(str(tmp_path / "bookings.csv")).rdd.getNumPartitions() > 10


@pytest.mark.parametrize("sep", [",", "\t", "|", "^"])
def test_large_and_small_files_are_read_alike(spark, tmp_path, monkeypatch, tiny_parts, sep):
    """Also where quotes stand in plain text, records are short or long, and lines are empty or end in a carriage return."""
    lines = ["", "name,note,size", 'a,5" pipe,1', 'b,"two', "", 'lines ""quoted""",2', "", 'c,"closed" early,3', "d", 'e,"x",4,more', 'f,"',
             '",5', 'g,"""",6', 'h,"a,b"', ',"",', 'i,plain "text" here,7', "j,carriage,8\r", 'k,"end"\r', " ", 'l,"a\r', 'b",9', 'm,last "', 'n,"never closed', "o,p,1"]
    (tmp_path / "x.csv").write_bytes("\n".join(lines).replace(",", sep).encode())
    schema = "name string, note string, size string"
    kind = spark.createDataFrame([], schema).schema
    large = [tuple(r) for r in read_delimited(spark, str(tmp_path / "x.csv"), kind, sep).collect()]
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 10**9)
    small = [tuple(r) for r in read_delimited(spark, str(tmp_path / "x.csv"), kind, sep).collect()]
    assert sorted(map(repr, large)) == sorted(map(repr, small))
