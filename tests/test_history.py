"""The stored rating history and the taking over of releases."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from reelspark.plans import feed as fq
from reelspark.plans import history, releases
from reelspark.schemas import RATINGS_FEED
from reelspark.sources import Tables
from tests.conftest import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_one_run_matches_sql(spark, request, root_name, tmp_path):
    root = request.getfixturevalue(root_name)
    t = Tables(spark, root)
    out = rows_of(history.update_rating_periods(spark, t.ratings, t.feed, str(tmp_path / "h")))
    assert_same_rows(out, duck(root, history.RATING_PERIODS_SQL))
    upserted = {(r["tconst"], r["averageRating"], r["numVotes"]) for r in duck(root, fq.RATINGS_FEED_UPSERT_SQL)}
    assert {(r["tconst"], r["averageRating"], r["numVotes"]) for r in out if r["valid_to"] is None} == upserted


def test_any_order_of_files_gives_the_same_history(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    expected = duck(sf001, history.RATING_PERIODS_SQL)
    part = F.pmod(F.hash("file_name"), F.lit(3))
    store = str(tmp_path / "h")
    # The first run has no file at all, the others bring files of mixed dates.
    for arrived in (F.lit(False), part == 1, part != 0, F.lit(True), F.lit(True)):
        out = history.update_rating_periods(spark, t.ratings, t.feed.where(arrived), store)
    assert_same_rows(rows_of(out), expected)
    assert fq.FeedStore(spark, store).version() == 3


def test_a_stopped_update_is_done_again(spark, sf001, tmp_path, monkeypatch):
    t = Tables(spark, sf001)
    early = t.feed.where(F.pmod(F.hash("file_name"), F.lit(2)) == 0)
    done = str(tmp_path / "done")
    before = rows_of(history.update_rating_periods(spark, t.ratings, early, done))
    history.update_rating_periods(spark, t.ratings, t.feed, done)
    # Everything of the second version but its log entry, as a run stopped just before the end leaves it.
    stopped = str(tmp_path / "stopped")
    shutil.copytree(done, stopped, ignore=lambda folder, names: ["v=1"] if folder.endswith("/log") else [])
    assert_same_rows(rows_of(history.stored_periods(spark, stopped)), before)
    monkeypatch.setattr(history, "WHOLE_EVERY", 1)
    out = history.update_rating_periods(spark, t.ratings, t.feed, stopped)
    assert_same_rows(rows_of(out), duck(sf001, history.RATING_PERIODS_SQL))


def test_late_files_split_join_and_move_periods(spark, tmp_path):
    # Made-up files of one title, for the test.
    def day(n, *lines):
        name = f"title.ratings.2026-01-{n:02}.000.tsv"
        return spark.createDataFrame([(n, name, i, x, dt.datetime(2026, 2, 1)) for i, x in enumerate(lines, 2)], RATINGS_FEED)

    base = spark.createDataFrame([("tt1", 5)], "tconst string, numVotes int").withColumn("averageRating", F.lit("7.0").cast("decimal(3,1)"))
    store, seen = str(tmp_path / "h"), None

    def apply(files):
        nonlocal seen
        seen = files if seen is None else seen.unionByName(files)
        out = history.update_rating_periods(spark, base, seen, store)
        return sorted((r["valid_from"].day if r["valid_from"] else 0, r["valid_to"].day if r["valid_to"] else 99, r["numVotes"])
                      for r in rows_of(out))

    assert apply(day(10, "tt1\t7.0\t6")) == [(0, 10, 5), (10, 99, 6)]
    assert apply(day(20, "tt1\t7.0\t6")) == [(0, 10, 5), (10, 99, 6)]
    assert apply(day(15, "tt1\t7.0\t8", "bad", "tt1\t7.0\t7")) == [(0, 10, 5), (10, 15, 6), (15, 20, 7), (20, 99, 6)]
    assert apply(day(5, "tt1\t7.0\t6")) == [(0, 5, 5), (5, 15, 6), (15, 20, 7), (20, 99, 6)]
    on = history.ratings_on(history.stored_periods(spark, store), dt.date(2026, 1, 19))
    assert [r["numVotes"] for r in rows_of(on)] == [7]


RELEASE = "id string, name string, year int, tags array<string>"


def test_releases_compare_by_column(spark):
    old = spark.createDataFrame([("a", "x", 1, ["p"]), ("b", None, 2, None), ("c", "Élan", 3, []), ("d", "x", 4, [])], RELEASE)
    new = spark.createDataFrame([("a", "x", 1, ["p"]), ("b", "", None, None), ("c", "Élan", 3, ["q"]), ("e", None, None, None)], RELEASE)
    found = {r["id"]: (r["change"], r["changed_columns"]) for r in rows_of(releases.compare_releases(old, new, "id"))}
    assert found == {"b": ("changed", ["name", "year"]), "c": ("changed", ["name", "tags"]), "d": ("removed", []), "e": ("added", [])}
    assert rows_of(releases.compare_releases(new, new, "id")) == []
    more = new.withColumn("extra", F.when(F.col("id") == "a", 1))
    assert [r["changed_columns"] for r in rows_of(releases.compare_releases(new, more, "id"))] == [["extra"]]


def test_a_stopped_take_over_leaves_the_stored_copy_whole(spark, sf0001, tmp_path):
    new = Tables(spark, sf0001).basics
    old = new.where("startYear is not null").withColumn("genres", F.lit("Drama"))
    done = str(tmp_path / "done")
    assert releases.stored_release(spark, done) is None
    first = releases.take_over(spark, old, "tconst", done)
    assert first.where("change = 'added'").count() == first.count() == old.count()
    expected = rows_of(releases.take_over(spark, new, "tconst", done))
    for last in ("changes", "release", "current"):
        stopped = str(tmp_path / last)
        order = ["changes", "release", "current"]
        missing = [f"{stopped}/{n}" for n in order[order.index(last):]]
        shutil.copytree(done, stopped, ignore=lambda folder, names: ["v=1"] if folder.replace(done, stopped) in missing else [])
        assert_same_rows(rows_of(releases.stored_release(spark, stopped)), rows_of(old))
        assert_same_rows(rows_of(releases.take_over(spark, new, "tconst", stopped)), expected)
        assert_same_rows(rows_of(releases.stored_release(spark, stopped)), rows_of(new))
    assert releases.take_over(spark, new, "tconst", done).count() == 0
