"""CSV import of a small file with awkward text, made up for the test."""

from __future__ import annotations

from pyspark.sql import types as T

from riskloom.sources.csv_files import read_csv


def test_awkward_fields(spark, tmp_path):
    path = tmp_path / "t.csv"
    lines = ['k,s,x,t', '1,"a ""b"", c\\",0.1,2025-01-01 00:00:00.000001', '2," two\nlines ",NaN,no time', '3,NA,1e300,', '4,"",,']
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("x", T.DoubleType()), T.StructField("t", T.TimestampNTZType())])
    got = [tuple(r) for r in read_csv(spark, str(path), schema).orderBy("k").collect()]
    assert [r[:3] for r in got] == [(1, 'a "b", c\\', 0.1), (2, " two\nlines ", None), (3, "NA", 1e300), (4, None, None)]
    assert got[0][3].microsecond == 1 and [r[3] for r in got[1:]] == [None] * 3
