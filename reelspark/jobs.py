"""Runnable jobs: each takes a session and a tables folder and returns a DataFrame.

The tables folder holds one Parquet dataset per input table
(``title_basics``, ``title_ratings``, ``title_principals``, ``name_basics``,
``ratings_feed``).  Jobs that store outputs write below a fresh folder under
the session's shared ``spark.checkpoint.dir`` and return what they read back;
plain analytical jobs return the lazy result for the caller to write or show.

Jobs with a ``store`` argument keep their outputs in that folder and go on from
what an earlier run left there; without one they start in a new folder.

Run one from the command line with ``python -m reelspark <job> <tables_dir>``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reelspark.functions import decade
from reelspark.plans import careers, charts, history
from reelspark.plans import catalogue as cat
from reelspark.plans import feed as fq
from reelspark.plans import network as nq
from reelspark.plans import people as pq
from reelspark.plans import runs as pl
from reelspark.plans import prediction
from reelspark.plans import quality
from reelspark.plans import releases
from reelspark.plans import search
from reelspark.plans import titles as tq
from reelspark.schemas import CATALOGUE, YEARLY_SUMMARY
from reelspark.session import work_path
from reelspark.sources import Tables, write_parquet, write_text_lines
from reelspark.sources.sinks import is_complete

log = logging.getLogger("reelspark")


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.title_catalogue(t.basics, t.ratings)


def _stored_catalogue(spark: SparkSession, root: str, store: str | None) -> str:
    """Where the catalogue lies: in ``store`` if an earlier run finished it there, else newly built."""
    out = f"{store}/catalogue" if store else work_path(spark, "catalogue")
    if not (store and is_complete(spark, out)):
        write_parquet(_catalogue(spark, root), out, CATALOGUE)
    return out


# --- the catalogue and its readers -------------------------------------------------

def title_catalogue(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build the nested catalogue, store it as Parquet and return the stored copy."""
    out = f"{store}/catalogue" if store else work_path(spark, "catalogue")
    write_parquet(_catalogue(spark, root), out, CATALOGUE)
    return spark.read.parquet(out)


def movies_by_year(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Yearly movie summary from the stored catalogue, stored as nested Parquet."""
    stored = spark.read.parquet(_stored_catalogue(spark, root, store))
    out = f"{store}/movies_by_year" if store else work_path(spark, "movies_by_year")
    write_parquet(cat.movies_by_year(stored), out, YEARLY_SUMMARY)
    return spark.read.parquet(out)


def recommend_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Same-genre recommendations; the text lines are written and the rows returned."""
    recs = cat.recommend_by_genre(_catalogue(spark, root))
    write_text_lines(cat.recommendation_lines(recs), work_path(spark, "recommendations"))
    return recs


def catalogue_batch_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the catalogue, then the yearly summary and recommendations built from it.

    The three outputs lie in ``store`` (default: a new folder); a rerun replaces them.
    """
    t = Tables(spark, root)
    base = store or work_path(spark, "catalogue_batch_run")
    return pl.catalogue_batch_run(spark, t.basics, t.ratings, f"{base}/catalogue",
                                  f"{base}/movies_by_year", f"{base}/recommendations")


def catalogue_daily_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply new feed files to the stored catalogue, then refresh the yearly summary and the recommendations."""
    t = Tables(spark, root)
    base = store or work_path(spark, "catalogue_daily_run")
    return pl.catalogue_daily_run(spark, t.basics, t.ratings, t.feed, f"{base}/catalogue_store", base)


def export_catalogue_json(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored catalogue as JSON lines: ``(tconst, json)``."""
    out = f"{store}/catalogue_json" if store else work_path(spark, "catalogue_json")
    return pl.export_json(spark, _stored_catalogue(spark, root, store), out, "tconst")


def export_yearly_json(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored yearly summary as JSON lines: ``(year, json)``."""
    base = store or work_path(spark, "yearly_json")
    yearly = f"{base}/movies_by_year"
    if not (store and is_complete(spark, yearly)):
        stored = spark.read.parquet(_stored_catalogue(spark, root, store))
        write_parquet(cat.movies_by_year(stored), yearly, YEARLY_SUMMARY)
    return pl.export_json(spark, yearly, f"{base}/yearly_json", "year")


# --- staging and staged jobs -------------------------------------------------------

def _staged(spark: SparkSession, root: str, dst: str | None = None) -> tuple[str, DataFrame]:
    t = Tables(spark, root)
    dst = dst or work_path(spark, "staged")
    counts = pl.stage_datasets(spark, t.basics, t.ratings, t.principals, t.names, dst)
    return dst, counts


def stage_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Write the four trimmed TSV copies; ``(dataset, rows)`` written."""
    return _staged(spark, root)[1]


def staged_leaderboards_run(spark: SparkSession, root: str) -> DataFrame:
    """Stage the datasets, then list the three leaderboards computed over the staged copies."""
    dst, _ = _staged(spark, root)
    return pl.staged_leaderboards(spark, dst)


def people_batch_run(spark: SparkSession, root: str, store: str | None = None, as_of_year: int | None = None) -> DataFrame:
    """Stage the datasets, then write the leaderboards and the actor profiles built from the staged copies."""
    base = store or work_path(spark, "people_batch_run")
    dst, _ = _staged(spark, root, f"{base}/staged")
    return pl.people_batch_run(spark, dst, base, as_of_year)


def actor_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Stage the datasets, then build and store the actor profiles from the staged copies."""
    dst, _ = _staged(spark, root)
    return pl.staged_actor_profiles(spark, dst, work_path(spark, "actor_profiles"))


# --- title reports -----------------------------------------------------------------

def top_genre_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return tq.top_genre_by_decade(Tables(spark, root).basics)


def best_title_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tq.best_title_by_year(t.basics, t.ratings)


def title_genres(spark: SparkSession, root: str) -> DataFrame:
    return tq.title_genres(Tables(spark, root).basics)


def genre_title_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tq.genre_title_counts(t.basics, t.ratings)


def genre_decade_histogram(spark: SparkSession, root: str) -> DataFrame:
    return tq.genre_decade_histogram(Tables(spark, root).basics)


def titles_per_year_type(spark: SparkSession, root: str) -> DataFrame:
    return tq.titles_per_year_type(Tables(spark, root).basics)


def most_voted_titles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tq.most_voted_titles(t.basics, t.ratings)


def top_rated_per_genre(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tq.top_rated_per_genre(t.basics, t.ratings)


def best_title_by_year_genre(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tq.best_title_by_year_genre(t.basics, t.ratings)


def genre_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return tq.genre_pair_counts(Tables(spark, root).basics)


def weighted_rating_by_genre(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tq.weighted_rating_by_genre(t.basics, t.ratings)


def rating_summary_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tq.rating_summary_by_year(t.basics, t.ratings)


def runtime_trend_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return tq.runtime_trend_by_genre(Tables(spark, root).basics)


def series_longevity(spark: SparkSession, root: str) -> DataFrame:
    return tq.series_longevity(Tables(spark, root).basics)


def rating_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tq.rating_quantiles_by_genre(t.basics, t.ratings)


def runtime_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return tq.runtime_quantiles_by_type(Tables(spark, root).basics)


def duplicate_title_candidates(spark: SparkSession, root: str) -> DataFrame:
    return tq.duplicate_title_candidates(Tables(spark, root).basics)


def title_search_index(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the word index over all titles, laid out for lookups of one word, and return it."""
    out = f"{store}/title_search_index" if store else work_path(spark, "title_search_index")
    search.write_index(search.title_search_index(Tables(spark, root).basics), out)
    return spark.read.parquet(out).drop("folder")


def title_release_merge(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Take over the title list as the new release in ``store``; return the titles that changed."""
    return releases.take_over(spark, Tables(spark, root).basics, "tconst", store or work_path(spark, "title_releases"))


# --- people reports ----------------------------------------------------------------

def most_credited_people(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.most_credited_people(t.principals, t.names)


def most_credited_distinct(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.most_credited_distinct(t.principals, t.names)


def person_average_rating(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.person_average_rating(t.ratings, t.principals)


def actor_careers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.actor_careers(t.basics, t.ratings, t.principals, t.names)


def actor_hits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.actor_hits(t.ratings, t.principals)


def generation_top_actors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.generation_top_actors(t.ratings, t.principals, t.names)


def collaborators(spark: SparkSession, root: str) -> DataFrame:
    return pq.collaborators(Tables(spark, root).principals)


def collaborator_weights(spark: SparkSession, root: str) -> DataFrame:
    return pq.collaborator_weights(Tables(spark, root).principals)


def collaborator_counts(spark: SparkSession, root: str) -> DataFrame:
    return pq.collaborator_counts(Tables(spark, root).principals)


def collaboration_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pq.collaboration_pairs(Tables(spark, root).principals)


def collaborator_sets(spark: SparkSession, root: str) -> DataFrame:
    return pq.collaborator_sets(Tables(spark, root).principals)


def top_collaborators(spark: SparkSession, root: str) -> DataFrame:
    return pq.top_collaborators(Tables(spark, root).principals)


def director_actor_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pq.director_actor_pairs(Tables(spark, root).principals)


def actor_age_at_release(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.actor_age_at_release(t.basics, t.principals, t.names)


def category_counts_by_decade(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.category_counts_by_decade(t.basics, t.principals)


def profession_counts(spark: SparkSession, root: str) -> DataFrame:
    return pq.profession_counts(Tables(spark, root).names)


def known_for_without_credit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.known_for_without_credit(t.principals, t.names)


def credits_per_title(spark: SparkSession, root: str) -> DataFrame:
    return pq.credits_per_title(Tables(spark, root).principals)


def credit_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated credits and return them; the removed-row count is logged."""
    t = Tables(spark, root)
    out = work_path(spark, "credits_dedup")
    deduped = pq.credit_dedup(t.principals)
    write_parquet(deduped, out)
    stored = spark.read.parquet(out)
    removed = t.principals.count() - stored.count()
    log.warning("credit_dedup removed %d repeated credit rows", removed)
    return stored


def credit_details(spark: SparkSession, root: str) -> DataFrame:
    """Write the denormalised credits partitioned by decade of release; return them."""
    t = Tables(spark, root)
    details = pq.credit_details(t.basics, t.ratings, t.principals, t.names)
    out = work_path(spark, "credit_details")
    # Range-partition on (decade, tconst): each task writes a contiguous slice, so every
    # decade folder gets a few evenly sized files even when one decade holds most credits.
    laid_out = details.withColumn("decade", decade("startYear")).repartitionByRange("decade", "tconst")
    write_parquet(laid_out, out, partition_by=["decade"])
    return spark.read.parquet(out).select(*details.columns)


def person_top_genre(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.person_top_genre(t.basics, t.principals)


def title_cast_lists(spark: SparkSession, root: str) -> DataFrame:
    return pq.title_cast_lists(Tables(spark, root).principals)


def person_filmography(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.person_filmography(t.basics, t.ratings, t.principals)


def homonym_people(spark: SparkSession, root: str) -> DataFrame:
    return pq.homonym_people(Tables(spark, root).names)


def approx_distinct_people_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pq.approx_distinct_people_by_year(t.basics, t.principals)


def approx_distinct_collaborators(spark: SparkSession, root: str) -> DataFrame:
    return pq.approx_distinct_collaborators(Tables(spark, root).principals)


def approx_top_people_by_credits(spark: SparkSession, root: str) -> DataFrame:
    return pq.approx_top_people_by_credits(Tables(spark, root).principals)


def character_portrayals(spark: SparkSession, root: str) -> DataFrame:
    """Who played whom; credits with unreadable role lists are written to a quarantine folder."""
    t = Tables(spark, root)
    write_parquet(careers.unreadable_characters(t.principals), work_path(spark, "characters_quarantine"))
    return careers.character_portrayals(t.basics, t.principals)


def career_retention(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return careers.career_retention(t.basics, t.principals)


# --- collaboration graph -----------------------------------------------------------

def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return nq.collaboration_components(Tables(spark, root).principals)


def degrees_of_separation(spark: SparkSession, root: str) -> DataFrame:
    return nq.degrees_of_separation(Tables(spark, root).principals)


def collaborator_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return nq.collaborator_pagerank(Tables(spark, root).principals)


# --- rating feed -------------------------------------------------------------------

def ratings_feed_parse(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed lines as typed rows; invalid lines are written to a quarantine folder."""
    feed = Tables(spark, root).feed
    write_parquet(fq.feed_rejects(feed), work_path(spark, "feed_quarantine"))
    return fq.parse_feed(feed)


def ratings_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Invalid feed lines with their reason, written to a quarantine folder and returned."""
    out = work_path(spark, "feed_quarantine")
    write_parquet(fq.feed_rejects(Tables(spark, root).feed), out)
    return spark.read.parquet(out)


def ratings_feed_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply the deliveries not yet applied to the ratings kept in ``store`` (default: a new folder)."""
    t = Tables(spark, root)
    return fq.upsert_ratings(spark, t.ratings, t.feed, store or work_path(spark, "ratings_store"))


def catalogue_feed_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply the deliveries not yet applied to the catalogue kept in ``store`` (default: a new folder)."""
    # The catalogue is built only if the store is empty.
    return fq.refresh_catalogue(spark, _catalogue(spark, root), Tables(spark, root).feed,
                                store or work_path(spark, "catalogue_store"))


def rating_periods(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply the deliveries not yet applied to the rating history kept in ``store``; return all its periods."""
    t = Tables(spark, root)
    return history.update_rating_periods(spark, t.ratings, t.feed, store or work_path(spark, "rating_history"))


def movie_chart_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return charts.movie_chart_daily(t.basics, t.ratings, t.feed)


def feed_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return fq.feed_delivery_audit(Tables(spark, root).feed)


def daily_vote_movers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fq.daily_vote_movers(t.ratings, t.feed)


def rating_change_history(spark: SparkSession, root: str) -> DataFrame:
    return fq.rating_change_history(Tables(spark, root).feed)


# --- prediction --------------------------------------------------------------------

def rating_prediction_unrated(spark: SparkSession, root: str) -> DataFrame:
    """Train on rated titles and predict a rating for every unrated title."""
    t = Tables(spark, root)
    return prediction.rating_prediction_unrated(t.basics, t.ratings, t.principals)


# --- data quality ------------------------------------------------------------------

def catalogue_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rule-breaking row counts; the offending rows are written to a quarantine folder."""
    t = Tables(spark, root)
    quality.quarantine_rule_breakers(spark, t.basics, t.ratings, t.principals, t.names,
                                     work_path(spark, "quality_quarantine"))
    return quality.catalogue_quality_report(t.basics, t.ratings, t.principals, t.names)


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of references between the tables that point nowhere."""
    t = Tables(spark, root)
    return quality.referential_integrity_report(t.basics, t.ratings, t.principals, t.names)


def title_similarity_by_cast(spark: SparkSession, root: str) -> DataFrame:
    """For every title, the five other titles sharing the most people with it."""
    return nq.title_similarity_by_cast(Tables(spark, root).principals)
