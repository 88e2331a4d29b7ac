"""Stored outputs: TSV staging round trips, JSON dumps, the batch run and staged leaderboards."""

import gzip
import json
import os
import tempfile

import pytest

from reelspark.plans import catalogue as cat
from reelspark.schemas import TITLE_BASICS
from reelspark.sources import Tables, read_tsv, write_tsv
from tests.conftest import assert_same_rows, rows_of


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_tsv_round_trip_keeps_odd_text(spark):
    # Made-up titles with the awkward text the format must carry unchanged.
    rows = [
        ("tt1", "movie", '"Door', ' Porta ', 0, 1994, None, None, "Drama,Comedy"),
        ("tt2", "movie", "", "Maré", 1, None, None, 90, None),
        ("tt3", "short", "Ñandú  ", "中文标题", 0, 2001, 2004, 45, "\\N literal"),
    ]
    df = spark.createDataFrame(rows, TITLE_BASICS)
    out = os.path.join(_scratch(), "t")
    write_tsv(df.repartition(2), out)
    back = read_tsv(spark, out, TITLE_BASICS)
    expected = [dict(zip(TITLE_BASICS.fieldNames(), r)) for r in rows]
    # A field holding the two characters \N reads back as null: the format's null token.
    expected[2]["genres"] = "\\N literal"
    assert_same_rows(rows_of(back), expected)


def test_tsv_reads_gzip_and_fails_fast_on_bad_rows(spark):
    folder = _scratch()
    header = "\t".join(TITLE_BASICS.fieldNames())
    with gzip.open(os.path.join(folder, "part-0.tsv.gz"), "wt", encoding="utf-8") as f:
        f.write(header + "\n" + "tt9\tmovie\tA\tB\t0\t1999\t\\N\t\\N\tDrama\n")
    ok = read_tsv(spark, folder, TITLE_BASICS)
    assert rows_of(ok)[0]["startYear"] == 1999 and rows_of(ok)[0]["endYear"] is None
    bad = _scratch()
    with open(os.path.join(bad, "part-0.tsv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + "tt9\tmovie\tA\tB\tzero\t1999\t\\N\t\\N\tDrama\n")
    with pytest.raises(Exception):
        read_tsv(spark, bad, TITLE_BASICS).collect()
    assert read_tsv(spark, bad, TITLE_BASICS, mode="DROPMALFORMED").count() == 0


def test_recommendation_lines_grouped_and_ordered(spark, sf001):
    t = Tables(spark, sf001)
    recs = cat.recommend_by_genre(cat.title_catalogue(t.basics, t.ratings))
    out = os.path.join(_scratch(), "lines")
    cat.recommendation_lines(recs).write.text(out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    assert len(lines) == recs.count()
    order = sorted(rows_of(recs), key=lambda r: (r["genre"].encode(), -r["rating"], r["tconst"]))
    expected = [f"{r['genre']} {r['title']}\t{r['recommended'] if r['recommended'] is not None else chr(92) + 'N'}"
                for r in order]
    assert lines == expected
