"""The daily rating feed: parsing, quarantine, audits and merges into stored tables.

The feed arrives as raw lines of ``title.ratings.YYYY-MM-DD.NNN.tsv`` files.
Line 1 of a file is its header.  A data line is valid when, exactly as
received, it has three tab-separated fields: ``tt`` plus ASCII digits, a
rating of one or two digits, a dot and one digit between 1.0 and 10.0, and a
vote count of ASCII digits no larger than 2147483647.  Nothing is trimmed.
Invalid lines are quarantined with the first rule they break, and never fail
the job.

A title's *latest* feed value is its valid line with the greatest business
date, then the greatest line number.  Redelivered files repeat their lines
exactly, so the latest value never depends on arrival order.

All checks are built-in expressions (regular expressions with ``\\A``/``\\z``
anchors, so a trailing carriage return is not forgiven), evaluated in the
generated code of the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from reelspark.functions import feed_date, utc_date
from reelspark.operators.ranking import top_k_per_group
from reelspark.schemas import CATALOGUE

TCONST_RE = r"\Att[0-9]+\z"
RATING_RE = r"\A[0-9]{1,2}\.[0-9]\z"
VOTES_RE = r"\A[0-9]+\z"
MAX_INT_TEXT = "2147483647"

# The reject reasons, in the order the rules are checked.
REASONS = ("empty", "field_count", "tconst", "rating", "votes")


def _votes_fit(votes: Column) -> Column:
    """Digits-only text whose value is at most 2147483647 (leading zeros allowed)."""
    digits = F.regexp_replace(votes, r"\A0+", "")
    return (F.length(digits) < 10) | ((F.length(digits) == 10) & (digits <= F.lit(MAX_INT_TEXT)))


def classify_lines(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Data lines (``line_no > 1``), one per ``(delivery_id, line_no)``, with parse results.

    Adds ``business_date``, ``reason`` (null for a valid line) and the typed
    ``tconst``, ``averageRating`` and ``numVotes`` (null unless valid).  With
    ``dedupe=False`` exact repeats are kept (row-local, so usable on a stream).
    """
    lines = feed.where(F.col("line_no") > 1)
    if dedupe:
        lines = lines.dropDuplicates(["delivery_id", "line_no"])
    parts = F.split(F.col("line"), "\t", -1)
    tconst, rating, votes = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    rating_value = rating.try_cast("decimal(3,1)")
    reason = (F.when(F.col("line") == "", F.lit("empty"))
              .when(F.size(parts) != 3, F.lit("field_count"))
              .when(~tconst.rlike(TCONST_RE), F.lit("tconst"))
              .when(~rating.rlike(RATING_RE) | rating_value.isNull()
                    | (rating_value < 1) | (rating_value > 10), F.lit("rating"))
              .when(~votes.rlike(VOTES_RE) | ~_votes_fit(votes), F.lit("votes")))
    valid = reason.isNull()
    return lines.select(
        "delivery_id", "file_name", feed_date("file_name").alias("business_date"), "line_no",
        "line", "received_at", reason.alias("reason"),
        F.when(valid, tconst).alias("tconst"),
        F.when(valid, rating_value).alias("averageRating"),
        F.when(valid, votes.cast("int")).alias("numVotes"))


def parse_feed(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """The valid data lines as typed rows, one per line per delivery.

    Aggregates that pick one line by date and line number are unaffected by
    exact copies, and pass ``dedupe=False`` to skip the de-duplicating shuffle.
    """
    return classify_lines(feed, dedupe).where(F.col("reason").isNull()).select(
        "delivery_id", "file_name", "business_date", "line_no", "tconst", "averageRating",
        "numVotes", "received_at")


def feed_rejects(feed: DataFrame) -> DataFrame:
    """The invalid data lines with the first rule each breaks."""
    return classify_lines(feed).where(F.col("reason").isNotNull()).select(
        "delivery_id", "file_name", "line_no", "line", "reason")


def latest_feed_values(valid: DataFrame) -> DataFrame:
    """Per title, its latest valid feed value: ``(tconst, averageRating, numVotes, business_date, line_no)``.

    A map-side-combined ``max_by`` keyed on (business date, line number).
    """
    best = F.max_by(F.struct("averageRating", "numVotes", "business_date", "line_no"),
                    F.struct("business_date", "line_no"))
    return valid.groupBy("tconst").agg(best.alias("_v")).select(
        "tconst", "_v.averageRating", "_v.numVotes", "_v.business_date", "_v.line_no")


def daily_values(valid: DataFrame) -> DataFrame:
    """A title's value on each business date: its valid line with the greatest line number that day."""
    best = F.max_by(F.struct("averageRating", "numVotes"), "line_no")
    return valid.groupBy("tconst", "business_date").agg(best.alias("_v")).select(
        "tconst", "business_date", "_v.averageRating", "_v.numVotes")


def feed_delivery_audit(feed: DataFrame) -> DataFrame:
    """One row per delivery: size, repeated rows, invalid lines, redelivery and lateness."""
    classified = classify_lines(feed).select("delivery_id", "line_no", "reason")
    invalid = classified.groupBy("delivery_id").agg(
        F.count_if(F.col("reason").isNotNull()).alias("invalid_lines"))
    per = feed.groupBy("delivery_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("received_at").alias("first_received"),
        F.count_distinct("line_no").alias("lines"),
        F.count(F.lit(1)).alias("_rows"))
    # Deliveries of one file are few, so this window's groups are tiny.
    w = Window.partitionBy("file_name").orderBy("first_received", "delivery_id")
    return (per.join(invalid, "delivery_id", "left")
            .select("delivery_id", "file_name", feed_date("file_name").alias("business_date"),
                    "first_received", "lines", (F.col("_rows") - F.col("lines")).alias("repeated_rows"),
                    F.coalesce("invalid_lines", F.lit(0)).cast("long").alias("invalid_lines"),
                    (F.row_number().over(w) > 1).alias("redelivery"),
                    F.datediff(utc_date("first_received"), feed_date("file_name")).cast("int")
                    .alias("days_late")))


def daily_vote_movers(ratings: DataFrame, feed: DataFrame, k: int = 10) -> DataFrame:
    """Per feed day, the ``k`` titles whose vote count rose most since their previous value.

    The previous value is the title's value on its latest earlier feed day,
    else its ``title_ratings`` row; titles with neither are skipped.  A title
    appears on at most one line per day here, so the per-title window is
    bounded by the number of feed days.
    """
    days = daily_values(parse_feed(feed, dedupe=False))
    w = Window.partitionBy("tconst").orderBy("business_date")
    with_prev = days.withColumn("_prev", F.lag("numVotes").over(w))
    joined = with_prev.join(ratings.select("tconst", F.col("numVotes").alias("_base")), "tconst", "left")
    prev = F.coalesce("_prev", "_base")
    moves = joined.where(prev.isNotNull()).select(
        "business_date", "tconst", "numVotes",
        (F.col("numVotes").cast("long") - prev.cast("long")).alias("vote_delta"))
    top = top_k_per_group(moves, ["business_date"], [("vote_delta", True), ("tconst", False)], k)
    return top.select("business_date", F.col("rank").cast("int"), "tconst", "numVotes", "vote_delta")


def rating_change_history(feed: DataFrame) -> DataFrame:
    """Per title, how its delivered rating moved over the feed period."""
    days = daily_values(parse_feed(feed, dedupe=False))
    return days.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("averageRating", "business_date").alias("first_rating"),
        F.max_by("averageRating", "business_date").alias("last_rating"),
        F.min("averageRating").alias("min_rating"),
        F.max("averageRating").alias("max_rating"),
        (F.max_by("numVotes", "business_date").cast("long")
         - F.min_by("numVotes", "business_date").cast("long")).alias("votes_gained"))


# ---------------------------------------------------------------------------
# Restartable merges into stored tables.
#
# A store folder holds numbered snapshots ``state/v=N``, the invalid lines of
# the files applied in version N under ``quarantine/v=N``, and a commit log
# ``log/v=N`` listing the feed files applied in version N.  A version counts
# only once its log entry exists, so a run stopped between the two writes is
# simply redone (its snapshot folder is overwritten).  Files already in the
# log are never applied again, which also makes redeliveries no-ops.  Each
# snapshot keeps, per title, the (business date, line number) of the feed
# value it holds, so a late file carrying an older date cannot override it.
# ---------------------------------------------------------------------------

LOG_SCHEMA = "file_name string, delivery_id bigint"


class FeedStore:
    """Committed snapshot versions and applied feed files under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/log")
        except AnalysisException:
            return None

    def version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max("v")).first()
        return None if row is None or row[0] is None else int(row[0])

    def applied_files(self) -> DataFrame:
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return log.select("file_name", "delivery_id")

    def snapshot(self, v: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/state/v={v}")

    def commit(self, v: int, state: DataFrame, files: DataFrame,
               rejects: DataFrame | None = None) -> DataFrame:
        """Write version ``v``: its quarantined lines, its snapshot, then its log entry."""
        if rejects is not None:
            rejects.write.mode("overwrite").parquet(f"{self.root}/quarantine/v={v}")
        state.write.mode("overwrite").parquet(f"{self.root}/state/v={v}")
        files.withColumn("v", F.lit(v)).write.mode("overwrite").parquet(f"{self.root}/log/v={v}")
        return self.snapshot(v)

    def quarantine(self) -> DataFrame:
        """Invalid lines of every applied file, with their reason."""
        return self.spark.read.parquet(f"{self.root}/quarantine")


def pending_lines(store: FeedStore, feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines of files not yet applied: the valid ones (one copy per line), the rejects, and the deliveries."""
    # Copies are removed per (file, line) below, so the per-delivery pass is not needed.
    classified = classify_lines(feed, dedupe=False)
    fresh = classified.join(store.applied_files().select("file_name").distinct(), "file_name", "left_anti")
    files = fresh.select("file_name", "delivery_id").distinct()
    rejects = (fresh.where(F.col("reason").isNotNull())
               .dropDuplicates(["file_name", "line_no"])
               .select("delivery_id", "file_name", "line_no", "line", "reason"))
    valid = (fresh.where(F.col("reason").isNull())
             .dropDuplicates(["file_name", "line_no"])
             .select("file_name", "business_date", "line_no", "tconst", "averageRating", "numVotes"))
    return valid, rejects, files


def _newer(new_date: Column, new_line: Column, old_date: Column, old_line: Column) -> Column:
    return new_date.isNotNull() & (old_date.isNull() | (new_date > old_date)
                                   | ((new_date == old_date) & (new_line > old_line)))


def upsert_ratings(spark: SparkSession, ratings: DataFrame, feed: DataFrame, store_dir: str) -> DataFrame:
    """Apply not-yet-applied feed files to the stored ratings table and return it.

    The first run starts from ``ratings`` (``updated_on`` null).  A title with
    a newer feed value takes its rating, votes and business date; titles only
    in the feed are added.  Returns ``(tconst, averageRating, numVotes,
    updated_on)``.
    """
    store = FeedStore(spark, store_dir)
    v = store.version()
    if v is None:
        # The first version starts from the given table; it is stored only with the first merge.
        current, v = ratings.select("tconst", "averageRating", "numVotes",
                                    F.lit(None).cast("date").alias("updated_on"),
                                    F.lit(None).cast("int").alias("src_line")), 0
    else:
        current = store.snapshot(v)
    valid, rejects, files = pending_lines(store, feed)
    if files.isEmpty():
        if store.version() is None:
            current = store.commit(0, current, files)
        return current.drop("src_line")
    latest = latest_feed_values(valid).alias("n")
    merged = current.alias("o").join(latest, "tconst", "full_outer")
    take = _newer(F.col("n.business_date"), F.col("n.line_no"), F.col("o.updated_on"), F.col("o.src_line"))
    state = merged.select(
        "tconst",
        F.when(take, F.col("n.averageRating")).otherwise(F.col("o.averageRating")).alias("averageRating"),
        F.when(take, F.col("n.numVotes")).otherwise(F.col("o.numVotes")).alias("numVotes"),
        F.when(take, F.col("n.business_date")).otherwise(F.col("o.updated_on")).alias("updated_on"),
        F.when(take, F.col("n.line_no")).otherwise(F.col("o.src_line")).alias("src_line"))
    return store.commit(v + 1, state, files, rejects).drop("src_line")


def store_catalogue(spark: SparkSession, catalogue: DataFrame, store_dir: str) -> None:
    """Make ``catalogue`` version 0 of an empty store, before any feed file."""
    start = catalogue.withColumns({"fed_on": F.lit(None).cast("date"), "fed_line": F.lit(None).cast("int")})
    # An entry without a file makes the version count.
    FeedStore(spark, store_dir).commit(0, start, spark.createDataFrame([(None, None)], LOG_SCHEMA))


def refresh_catalogue(spark: SparkSession, catalogue: DataFrame, feed: DataFrame, store_dir: str) -> DataFrame:
    """Apply not-yet-applied feed files to the stored nested catalogue and return it.

    Only titles already in the catalogue change: their rating (as float) and
    votes take the latest feed value; feed ids without a record are ignored.
    """
    store = FeedStore(spark, store_dir)
    cols = [f.name for f in CATALOGUE.fields]
    v = store.version()
    if v is None:
        current, v = catalogue.select(*cols, F.lit(None).cast("date").alias("fed_on"),
                                      F.lit(None).cast("int").alias("fed_line")), 0
    else:
        current = store.snapshot(v)
    valid, rejects, files = pending_lines(store, feed)
    if files.isEmpty():
        if store.version() is None:
            current = store.commit(0, current, files)
        return current.select(*cols)
    latest = latest_feed_values(valid).alias("n")
    merged = current.alias("o").join(latest, "tconst", "left")
    take = _newer(F.col("n.business_date"), F.col("n.line_no"), F.col("o.fed_on"), F.col("o.fed_line"))
    replaced = {
        "averageRating": F.when(take, F.col("n.averageRating").cast("float")).otherwise(F.col("o.averageRating")),
        "numVotes": F.when(take, F.col("n.numVotes")).otherwise(F.col("o.numVotes")),
    }
    state = merged.select(
        *[replaced.get(c, F.col(f"o.{c}")).alias(c) for c in cols],
        F.when(take, F.col("n.business_date")).otherwise(F.col("o.fed_on")).alias("fed_on"),
        F.when(take, F.col("n.line_no")).otherwise(F.col("o.fed_line")).alias("fed_line"))
    return store.commit(v + 1, state, files, rejects).select(*cols)


# Reference SQL (DuckDB dialect, over the input tables as views).

_CLASSIFIED_SQL = r"""
WITH l AS (SELECT DISTINCT ON (delivery_id, line_no) * FROM ratings_feed WHERE line_no > 1),
p AS (SELECT l.*, string_split(line, chr(9)) AS f,
             CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS business_date FROM l),
c AS (SELECT p.*, TRY_CAST(f[2] AS DECIMAL(3,1)) AS rv,
        CASE WHEN line = '' THEN 'empty'
             WHEN len(f) <> 3 THEN 'field_count'
             WHEN NOT regexp_full_match(f[1], 'tt[0-9]+') THEN 'tconst'
             WHEN NOT regexp_full_match(f[2], '[0-9]{1,2}\.[0-9]')
                  OR TRY_CAST(f[2] AS DECIMAL(3,1)) NOT BETWEEN 1 AND 10 THEN 'rating'
             WHEN NOT regexp_full_match(f[3], '[0-9]+')
                  OR TRY_CAST(f[3] AS DECIMAL(38,0)) > 2147483647 THEN 'votes'
        END AS reason
      FROM p)
"""

RATINGS_FEED_PARSE_SQL = _CLASSIFIED_SQL + r"""
SELECT delivery_id, file_name, business_date, line_no, f[1] AS tconst,
       CAST(f[2] AS DECIMAL(3,1)) AS averageRating, CAST(f[3] AS INTEGER) AS numVotes, received_at
FROM c WHERE reason IS NULL
"""

RATINGS_FEED_REJECTS_SQL = _CLASSIFIED_SQL + r"""
SELECT delivery_id, file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""

_LATEST_SQL = _CLASSIFIED_SQL + r""",
v AS (SELECT f[1] AS tconst, CAST(f[2] AS DECIMAL(3,1)) AS averageRating,
             CAST(f[3] AS INTEGER) AS numVotes, business_date, line_no FROM c WHERE reason IS NULL),
latest AS (SELECT tconst, arg_max(averageRating, (business_date, line_no)) AS averageRating,
                  arg_max(numVotes, (business_date, line_no)) AS numVotes,
                  max(business_date) AS business_date
           FROM v GROUP BY tconst)
"""

RATINGS_FEED_UPSERT_SQL = _LATEST_SQL + r"""
SELECT coalesce(n.tconst, r.tconst) AS tconst,
       CASE WHEN n.tconst IS NOT NULL THEN n.averageRating ELSE r.averageRating END AS averageRating,
       CASE WHEN n.tconst IS NOT NULL THEN n.numVotes ELSE r.numVotes END AS numVotes,
       n.business_date AS updated_on
FROM title_ratings r FULL OUTER JOIN latest n ON n.tconst = r.tconst
"""

CATALOGUE_FEED_REFRESH_SQL = _LATEST_SQL + r"""
SELECT b.tconst,
       [{'type': b.titleType, 'primary': b.primaryTitle, 'original': b.originalTitle}] AS titles,
       b.isAdult, b.startYear, b.endYear, b.runtimeMinutes,
       string_split(coalesce(b.genres, '\N'), ',') AS genres,
       CAST(coalesce(n.averageRating, r.averageRating, 0) AS FLOAT) AS averageRating,
       CAST(coalesce(n.numVotes, r.numVotes, 0) AS INTEGER) AS numVotes
FROM title_basics b LEFT JOIN title_ratings r ON r.tconst = b.tconst
LEFT JOIN latest n ON n.tconst = b.tconst
"""

FEED_DELIVERY_AUDIT_SQL = _CLASSIFIED_SQL + r""",
per AS (SELECT delivery_id, any_value(file_name) AS file_name, min(received_at) AS first_received,
               count(DISTINCT line_no) AS lines, count(*) AS n_rows
        FROM ratings_feed GROUP BY delivery_id),
inv AS (SELECT delivery_id, count(*) AS invalid_lines FROM c WHERE reason IS NOT NULL GROUP BY delivery_id)
SELECT per.delivery_id, per.file_name,
       CAST(regexp_extract(per.file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS business_date,
       per.first_received, per.lines, per.n_rows - per.lines AS repeated_rows,
       coalesce(inv.invalid_lines, 0) AS invalid_lines,
       row_number() OVER (PARTITION BY per.file_name ORDER BY per.first_received, per.delivery_id) > 1
         AS redelivery,
       CAST(CAST(per.first_received AS DATE)
            - CAST(regexp_extract(per.file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS INTEGER) AS days_late
FROM per LEFT JOIN inv ON inv.delivery_id = per.delivery_id
"""

DAILY_VALUES_SQL = _CLASSIFIED_SQL + r""",
v AS (SELECT f[1] AS tconst, CAST(f[2] AS DECIMAL(3,1)) AS averageRating,
             CAST(f[3] AS INTEGER) AS numVotes, business_date, line_no FROM c WHERE reason IS NULL),
d AS (SELECT tconst, business_date, arg_max(averageRating, line_no) AS averageRating,
             arg_max(numVotes, line_no) AS numVotes FROM v GROUP BY tconst, business_date)
"""

DAILY_VOTE_MOVERS_SQL = DAILY_VALUES_SQL + r""",
m AS (SELECT d.business_date, d.tconst, d.numVotes,
             CAST(d.numVotes AS BIGINT) - CAST(coalesce(
               lag(d.numVotes) OVER (PARTITION BY d.tconst ORDER BY d.business_date), r.numVotes) AS BIGINT)
               AS vote_delta
      FROM d LEFT JOIN title_ratings r ON r.tconst = d.tconst),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY vote_delta DESC, tconst) AS rank
           FROM m WHERE vote_delta IS NOT NULL)
SELECT business_date, CAST(rank AS INTEGER) AS rank, tconst, numVotes, vote_delta FROM ranked WHERE rank <= 10
"""

RATING_CHANGE_HISTORY_SQL = DAILY_VALUES_SQL + r"""
SELECT tconst, count(*) AS days, arg_min(averageRating, business_date) AS first_rating,
       arg_max(averageRating, business_date) AS last_rating, min(averageRating) AS min_rating,
       max(averageRating) AS max_rating,
       CAST(arg_max(numVotes, business_date) AS BIGINT) - arg_min(numVotes, business_date) AS votes_gained
FROM d GROUP BY tconst
"""
