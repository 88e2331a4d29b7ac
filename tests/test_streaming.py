"""Streaming feed jobs: restart on the same checkpoint, late files and redeliveries."""

import datetime as dt
import os
import tempfile

from reelspark.schemas import RATINGS_FEED
from reelspark.streaming import feed_streams as fs
from tests.conftest import rows_of

HEADER = "tconst\taverageRating\tnumVotes"


def _file(name, delivery, lines, received):
    # Made-up feed files for the test: (file_name, delivery_id, data lines, arrival time).
    rows = [(delivery, name, 1, HEADER, received)]
    rows += [(delivery, name, i + 2, line, received + dt.timedelta(seconds=i)) for i, line in enumerate(lines)]
    return rows


DAY1 = _file("title.ratings.2026-01-01.000.tsv", 1, ["tt01\t5.0\t10", "tt02\t6.0\t20", "tt01\t5.5\t11"],
             dt.datetime(2026, 1, 1, 6))
DAY3 = _file("title.ratings.2026-01-03.000.tsv", 2, ["tt01\t7.0\t30", "bad line", "tt03\t8.0\t5"],
             dt.datetime(2026, 1, 3, 6))
# Day 2 arrives after day 3 (late), then day 1 is delivered again.
DAY2_LATE = _file("title.ratings.2026-01-02.000.tsv", 3, ["tt01\t6.5\t25", "tt02\t6.1\t21", "tt02\t6.1\t21"],
                  dt.datetime(2026, 1, 4, 6))
DAY1_AGAIN = _file("title.ratings.2026-01-01.000.tsv", 4, ["tt01\t5.0\t10", "tt02\t6.0\t20", "tt01\t5.5\t11"],
                   dt.datetime(2026, 1, 5, 6))


def _land(spark, folder, i, rows):
    spark.createDataFrame(rows, RATINGS_FEED).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"arrival-{i}"))


def test_latest_ratings_resume_and_late_files(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    _land(spark, landing, 0, DAY1)
    _land(spark, landing, 1, DAY3)
    # Streaming sources see new files in sub-folders only when globbed; read them by pattern.
    pattern = os.path.join(landing, "arrival-*")
    fs.latest_ratings(fs.feed_stream(spark, pattern), f"{work}/cp", f"{work}/out")
    first = {r["tconst"]: (float(r["averageRating"]), r["numVotes"])
             for r in rows_of(fs.read_latest_ratings(spark, f"{work}/out"))}
    assert first == {"tt01": (7.0, 30), "tt02": (6.0, 20), "tt03": (8.0, 5)}
    _land(spark, landing, 2, DAY2_LATE)
    _land(spark, landing, 3, DAY1_AGAIN)
    fs.latest_ratings(fs.feed_stream(spark, pattern), f"{work}/cp", f"{work}/out")
    final = {r["tconst"]: (float(r["averageRating"]), r["numVotes"], r["business_date"])
             for r in rows_of(fs.read_latest_ratings(spark, f"{work}/out"))}
    # The late day-2 value for tt01 must not replace the newer day-3 value.
    assert final == {"tt01": (7.0, 30, dt.date(2026, 1, 3)), "tt02": (6.1, 21, dt.date(2026, 1, 2)),
                     "tt03": (8.0, 5, dt.date(2026, 1, 3))}


def test_distinct_counts_resume_without_double_counting(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    pattern = os.path.join(landing, "arrival-*")
    _land(spark, landing, 0, DAY1)
    _land(spark, landing, 1, DAY3)
    volume = fs.feed_daily_volume(spark, pattern, f"{work}/volume")
    assert {(r["business_date"].day, r["updates"], r["titles"]) for r in rows_of(volume)} == {(1, 3, 2), (3, 2, 2)}
    _land(spark, landing, 2, DAY2_LATE)
    _land(spark, landing, 3, DAY1_AGAIN)
    volume = fs.feed_daily_volume(spark, pattern, f"{work}/volume")
    assert {(r["business_date"].day, r["updates"], r["titles"]) for r in rows_of(volume)} == {
        (1, 3, 2), (2, 3, 2), (3, 2, 2)}
    quality = fs.feed_quality(spark, pattern, f"{work}/quality")
    got = {r["file_name"][14:24]: (r["valid_lines"], r["invalid_lines"], r["deliveries"]) for r in rows_of(quality)}
    assert got == {"2026-01-01": (3, 0, 2), "2026-01-03": (2, 1, 1), "2026-01-02": (3, 0, 1)}
    assert not os.path.exists(f"{work}/quality/cp_lines/state")


def test_bounded_state_gives_the_same_counts(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    pattern = os.path.join(landing, "arrival-*")
    for i, rows in enumerate((DAY1, DAY3, DAY2_LATE, DAY1_AGAIN)):
        _land(spark, landing, i, rows)
    volume = fs.feed_daily_volume(spark, pattern, f"{work}/volume", horizon="30 days")
    assert {(r["business_date"].day, r["updates"], r["titles"]) for r in rows_of(volume)} == {
        (1, 3, 2), (2, 3, 2), (3, 2, 2)}
    quality = fs.feed_quality(spark, pattern, f"{work}/quality", horizon="30 days")
    got = {r["file_name"][14:24]: (r["valid_lines"], r["invalid_lines"], r["deliveries"]) for r in rows_of(quality)}
    assert got == {"2026-01-01": (3, 0, 2), "2026-01-03": (2, 1, 1), "2026-01-02": (3, 0, 1)}


def test_small_files_share_a_batch(spark):
    work = tempfile.mkdtemp(prefix="run-")
    for i, rows in enumerate((DAY1, DAY3, DAY2_LATE, DAY1_AGAIN)):
        _land(spark, f"{work}/landing", i, rows)
    latest = fs.ratings_latest(spark, f"{work}/landing/arrival-*", work, max_bytes_per_trigger=1 << 20)
    assert {(r["tconst"], r["numVotes"]) for r in rows_of(latest)} == {("tt01", 30), ("tt02", 21), ("tt03", 5)}
    assert [x for x in os.listdir(f"{work}/latest") if x.startswith("batch_id=")] == ["batch_id=0"]


def test_daily_volume_tells_all_ids_apart_without_state(spark):
    # Made-up ids that differ in leading zeros or early digits only.
    ids = ["tt1", "tt01", "tt001234567890", "tt1234567890", "tt2234567890", "tt000000000", "tt1"]
    work = tempfile.mkdtemp(prefix="run-")
    _land(spark, f"{work}/landing", 0, _file("title.ratings.2026-01-01.000.tsv", 1, [f"{x}\t5.0\t10" for x in ids], dt.datetime(2026, 1, 1, 6)))
    volume = fs.feed_daily_volume(spark, f"{work}/landing/arrival-*", work)
    assert [(r["updates"], r["titles"]) for r in rows_of(volume)] == [(7, 6)]
    assert not os.path.exists(f"{work}/cp_updates/state") and not os.path.exists(f"{work}/cp_titles/state")
