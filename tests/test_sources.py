"""Archives and index pages, checked on small inputs built by the test."""

from __future__ import annotations

import hashlib
import io
import zipfile
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import functions as F
from harmonia.sources.splitting import split_csv_files


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def archives_df(spark):
    now = datetime(2024, 1, 1, tzinfo=timezone.utc)
    big, small = b"h\n" + b"x,y\n" * 500, b"a,b\n"
    rows = [
        ("raw/survey-2019.zip", make_zip({"results.csv": big, "schema.csv": small, "doc.pdf": b"p" * 9000})),
        ("raw/survey-2019-b.zip", make_zip({"sub/deep.csv": small, "UPPER.CSV": big})),
        ("raw/survey-2020.zip", make_zip({"readme.txt": b"no csv"})),
        ("raw/latest.zip", make_zip({"a.csv": small})),
        ("raw/notes.txt", b"not an archive"),
    ]
    return spark.createDataFrame(
        [(p, now, len(c), c) for p, c in rows],
        "path string, modification_time timestamp, length bigint, content binary",
    ), big, small


def test_landed_records_keep_quoted_line_breaks(spark, tmp_path: Path):
    path = tmp_path / "f.csv"
    path.write_bytes(b'a,b\r\n1,"two\nlines"\r\n3,""""\r\n')
    got = split_csv_files(spark, [str(path)], F.lit("f.csv"))
    assert [r.record for r in got.orderBy("record_no").collect()] == ["a,b", '1,"two\nlines"', '3,""""']


def test_raw_csv_reader_and_union_by_name(spark, tmp_path: Path):
    from harmonia.operators.frames import combine_years
    from harmonia.sources.tables import load_years, read_raw_csv

    path = tmp_path / "2019.csv"
    path.write_text("Country,Age,Age\nChile,31,x\n,NA,y\n")
    df = read_raw_csv(spark, str(path))
    assert df.columns == ["Country", "Age1", "Age2"]  # repeated names get their position
    assert [r.Country for r in df.collect()] == ["Chile", None]

    root = tmp_path / "tables"
    spark.createDataFrame([(1, "a")], "year int, country string").write.parquet(str(root / "2011_survey"))
    spark.createDataFrame([(2, "b", "x")], "year int, country string, sex string").write.parquet(
        str(root / "2013_survey"))
    loaded = load_years(spark, str(root), 2011, 2013)
    assert [y for y, _ in loaded] == [2011, 2013]  # 2012 is missing and skipped
    rows = {r.survey_year: r for r in combine_years(loaded).collect()}
    assert rows[2011].sex is None and rows[2013].sex == "x"
    assert combine_years([]) is None
