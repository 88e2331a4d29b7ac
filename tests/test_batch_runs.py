"""Runs that go on from stored copies: the people batch run and the daily catalogue run."""

import pytest
from reelspark.sources import read_tsv, write_tsv


def test_columns_are_found_by_name(spark, tmp_path):
    out = str(tmp_path / "t")
    write_tsv(spark.createDataFrame([("x", None, 3), ("y", "b", 4)], "more string, name string, n int"), out)
    schema = spark.createDataFrame([], "n int, name string").schema
    assert sorted(tuple(r) for r in read_tsv(spark, out, schema, by_name=True).collect()) == [(3, None), (4, "b")]
    with pytest.raises(ValueError, match="year"):
        read_tsv(spark, out, spark.createDataFrame([], "n int, year int").schema, by_name=True)
