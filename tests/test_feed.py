"""Rating feed jobs: parse and quarantine rules, audits, and restartable merges."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelspark.plans import catalogue as cat
from reelspark.plans import feed as fq
from reelspark.schemas import RATINGS_FEED
from reelspark.sources import Tables
from tests.conftest import assert_same_rows, duck, rows_of

CASES = {
    "parse_feed": (("feed",), fq.RATINGS_FEED_PARSE_SQL),
    "feed_rejects": (("feed",), fq.RATINGS_FEED_REJECTS_SQL),
    "feed_delivery_audit": (("feed",), fq.FEED_DELIVERY_AUDIT_SQL),
    "daily_vote_movers": (("ratings", "feed"), fq.DAILY_VOTE_MOVERS_SQL),
    "rating_change_history": (("feed",), fq.RATING_CHANGE_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_matches_sql(spark, request, root_name, name):
    root = request.getfixturevalue(root_name)
    t = Tables(spark, root)
    args, sql = CASES[name]
    out = getattr(fq, name)(*[getattr(t, a) for a in args])
    assert_same_rows(rows_of(out), duck(root, sql))


def test_line_rules(spark):
    # Made-up feed lines, one per rule, for the test.
    ts = dt.datetime(2026, 1, 2, 3, 4, 5)
    lines = [
        (1, "title.ratings.2026-01-01.000.tsv", 1, "\ufefftconst\taverageRating\tnumVotes", ts),
        (1, "title.ratings.2026-01-01.000.tsv", 2, "tt0001\t7.5\t12", None),
        (1, "title.ratings.2026-01-01.000.tsv", 3, "", None),
        (1, "title.ratings.2026-01-01.000.tsv", 4, "tt0001\t7.5", None),
        (1, "title.ratings.2026-01-01.000.tsv", 5, "TT0001\t7.5\t12", None),
        (1, "title.ratings.2026-01-01.000.tsv", 6, "tt0001\t7,5\t12", None),
        (1, "title.ratings.2026-01-01.000.tsv", 7, "tt0001\t10.1\t12", None),
        (1, "title.ratings.2026-01-01.000.tsv", 8, "tt0001\t7.5\t-3", None),
        (1, "title.ratings.2026-01-01.000.tsv", 9, "tt0001\t7.5\t12\r", None),
        (1, "title.ratings.2026-01-01.000.tsv", 10, " tt0001\t7.5\t12", None),
        (1, "title.ratings.2026-01-01.000.tsv", 11, "tt0001\t7.5\t2147483648", None),
        (1, "title.ratings.2026-01-01.000.tsv", 12, "tt0001\t10.0\t0002147483647", None),
        (1, "title.ratings.2026-01-01.000.tsv", 13, "tt0001\t7.5\t\\N", None),
        (1, "title.ratings.2026-01-01.000.tsv", 14, "tt0001\t7.5\t12\t", None),
        (1, "title.ratings.2026-01-01.000.tsv", 14, "tt0001\t7.5\t12\t", None),
    ]
    df = spark.createDataFrame([(d, f, n, l, t or ts) for d, f, n, l, t in lines], RATINGS_FEED)
    reasons = {r["line_no"]: r["reason"] for r in rows_of(fq.feed_rejects(df))}
    assert reasons == {3: "empty", 4: "field_count", 5: "tconst", 6: "rating", 7: "rating", 8: "votes",
                       9: "votes", 10: "tconst", 11: "votes", 13: "votes", 14: "field_count"}
    valid = rows_of(fq.parse_feed(df))
    assert sorted((r["line_no"], r["numVotes"]) for r in valid) == [(2, 12), (12, 2147483647)]
    assert all(r["business_date"] == dt.date(2026, 1, 1) for r in valid)


def _split_by_arrival(feed, fraction):
    firsts = feed.groupBy("delivery_id").agg(F.min("received_at").alias("t"))
    ordered = sorted(rows_of(firsts), key=lambda r: (r["t"], r["delivery_id"]))
    early = {r["delivery_id"] for r in ordered[: int(len(ordered) * fraction)]}
    return feed.where(F.col("delivery_id").isin(list(early))), feed


def test_upsert_restart_and_redelivery(spark, sf001):
    t = Tables(spark, sf001)
    expected = duck(sf001, fq.RATINGS_FEED_UPSERT_SQL)
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "ratings")
    early, everything = _split_by_arrival(t.feed, 0.5)
    fq.upsert_ratings(spark, t.ratings, early, store)
    out = fq.upsert_ratings(spark, t.ratings, everything, store)
    assert_same_rows(rows_of(out), expected)
    # Applying the same deliveries again changes nothing.
    again = fq.upsert_ratings(spark, t.ratings, everything, store)
    assert_same_rows(rows_of(again), expected)
    one_shot = fq.upsert_ratings(spark, t.ratings, everything, os.path.join(tempfile.mkdtemp(prefix="run-"), "r"))
    assert_same_rows(rows_of(one_shot), expected)


def test_catalogue_refresh_restart(spark, sf001):
    t = Tables(spark, sf001)
    expected = duck(sf001, fq.CATALOGUE_FEED_REFRESH_SQL)
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "catalogue")
    base = cat.title_catalogue(t.basics, t.ratings)
    early, everything = _split_by_arrival(t.feed, 0.3)
    fq.refresh_catalogue(spark, base, early, store)
    out = fq.refresh_catalogue(spark, base, everything, store)
    assert out.count() == t.basics.count()
    assert_same_rows(rows_of(out), expected)


def test_merges_quarantine_each_applied_file_once(spark, sf001):
    t = Tables(spark, sf001)
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "ratings")
    early, everything = _split_by_arrival(t.feed, 0.5)
    fq.upsert_ratings(spark, t.ratings, early, store)
    fq.upsert_ratings(spark, t.ratings, everything, store)
    fq.upsert_ratings(spark, t.ratings, everything, store)
    quarantined = fq.FeedStore(spark, store).quarantine()
    per_file = {(r["file_name"], r["line_no"]): r["reason"] for r in rows_of(quarantined)}
    expected = {(r["file_name"], r["line_no"]): r["reason"] for r in duck(sf001, fq.RATINGS_FEED_REJECTS_SQL)}
    # Each file is applied once, from whichever delivery came first, so its bad lines appear once.
    assert per_file == expected
    assert quarantined.count() == len(per_file)
