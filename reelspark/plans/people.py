"""People-level queries: credit leaderboards, actor careers and profiles, collaborators.

Credits are the largest table and one person can hold a tenth of them, so:

* per-person totals are aggregates with map-side combining;
* per-person and per-cohort rankings use the window-with-limit operator, which
  forwards at most ``k`` rows per group from each task;
* collaborator lists attach each title's (small) cast list to its credit rows
  and concatenate per person, so no pair rows are formed;
* pair counts shuffle cast lists too and unfold them only where they are
  counted, each pair under the person with fewer credits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions import (
    ACTING_CATEGORIES, ACTOR_PROFESSIONS, age_years, comma_list, decade, decimal_mean, exact_mean,
    genre_list, rating_tenths,
)
from reelspark.functions.text import normalised
from reelspark.operators.joins import join_small
from reelspark.operators.ranking import ordered_list, top_k_global, top_k_per_group, value_mode
from reelspark.schemas import ACTOR_PROFILE, conform

# Sketch size for distinct-collaborator estimates: 2^14 registers, a relative
# standard error of about 0.8%; small sets are counted exactly.
HLL_LG_K = 14

# Pairs of credits counted in one task, so that its table of pairs stays at a few hundred megabytes.
PAIRS_PER_PARTITION = 1_000_000

# Credits handled in one task.  Stored and shuffled credits are so compact that their bytes say little
# about the memory that their groups take.
CREDITS_PER_PARTITION = 250_000


def person_credits(principals: DataFrame) -> DataFrame:
    """Credit rows that name a person: ``(tconst, nconst)``, repeats kept."""
    return principals.where(F.col("nconst").isNotNull()).select("tconst", "nconst")


def by_title(principals: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the credits (default: all), partitioned by title into parts of bounded size.

    Whatever is grouped or joined by title next needs no other shuffle, and no
    task's memory grows with the table.
    """
    parts = principals.count() // CREDITS_PER_PARTITION + 1
    return principals.select("tconst", *(columns or [c for c in principals.columns if c != "tconst"])).repartition(parts, "tconst")


def title_cast(principals: DataFrame) -> DataFrame:
    """One row per (title, person) with ``w``, the person's number of credit rows on it.

    Partitioned by ``tconst`` so self-joins on the title reuse the partitioning.
    """
    return (by_title(principals, "nconst").where(F.col("nconst").isNotNull())
            .groupBy("tconst", "nconst").agg(F.count(F.lit(1)).alias("w")))


def _actors(names: DataFrame) -> DataFrame:
    """People whose whole profession text is exactly ``actor`` or ``actress``."""
    return names.where(F.col("primaryProfession").isin(*ACTOR_PROFESSIONS))


def most_credited_people(principals: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named people with the most credit rows of any category."""
    counts = person_credits(principals).groupBy("nconst").agg(F.count(F.lit(1)).alias("n_credits"))
    named = counts.join(names.select("nconst", "primaryName"), "nconst")
    top = top_k_global(named, [("n_credits", True), ("nconst", False)], k)
    return top.select(F.col("rank").cast("int"), "nconst", "primaryName", "n_credits")


def most_credited_distinct(principals: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named people credited on the most different titles."""
    pairs = person_credits(principals).distinct()
    counts = pairs.groupBy("nconst").agg(F.count(F.lit(1)).alias("n_titles"))
    named = counts.join(names.select("nconst", "primaryName"), "nconst")
    top = top_k_global(named, [("n_titles", True), ("nconst", False)], k)
    return top.select(F.col("rank").cast("int"), "nconst", "primaryName", "n_titles")


def person_average_rating(ratings: DataFrame, principals: DataFrame) -> DataFrame:
    """Every credited person's rated credits and plain mean rating over them."""
    rated = person_credits(principals).join(ratings.select("tconst", "averageRating"), "tconst")
    return rated.groupBy("nconst").agg(F.count(F.lit(1)).alias("n_rated"),
                                       decimal_mean("averageRating").alias("mean_rating"))


def actor_careers(basics: DataFrame, ratings: DataFrame, principals: DataFrame, names: DataFrame,
                  as_of_year: int | None = None) -> DataFrame:
    """Career statistics per actor over credits whose title is both catalogued and rated.

    ``n_titles`` counts those credit rows, ``first``/``last`` are the earliest
    and latest start years, ``averageRating`` the plain mean rating, and
    ``decade``/``age`` come from the birth year (age at death, or at
    ``as_of_year``, default the current year).
    """
    rated = (person_credits(principals)
             .join(basics.select("tconst", "startYear"), "tconst")
             .join(ratings.select("tconst", "averageRating"), "tconst"))
    stats = rated.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.min("startYear").alias("first"),
        F.max("startYear").alias("last"),
        decimal_mean("averageRating").alias("averageRating"))
    actors = _actors(names).select("nconst", "primaryName", "birthYear", "deathYear")
    return stats.join(actors, "nconst").select(
        "nconst", "primaryName", "n_titles", "first", "last", "averageRating",
        decade("birthYear").alias("decade"),
        age_years("birthYear", "deathYear", as_of_year).alias("age"))


def actor_hits(ratings: DataFrame, principals: DataFrame, k: int = 10,
               subjects: DataFrame | None = None) -> DataFrame:
    """For every credited person (or only ``subjects``), the ids of their ``k`` best-rated credits."""
    credits = person_credits(principals)
    if subjects is not None:
        credits = credits.join(subjects.select("nconst").distinct(), "nconst", "left_semi")
    rated = credits.join(ratings.select("tconst", "averageRating"), "tconst")
    top = top_k_per_group(rated, ["nconst"], [("averageRating", True), ("tconst", False)], k)
    return ordered_list(top, ["nconst"], "rank", "tconst", "hits")


def generation_top_actors(ratings: DataFrame, principals: DataFrame, names: DataFrame,
                          k: int = 10) -> DataFrame:
    """Per birth decade (unknown births form one cohort), the ``k`` actors with the best mean rating.

    Means are exact fractions of tenths, so equal means tie exactly and fall
    back to the id.
    """
    rated = person_credits(principals).join(ratings.select("tconst", "averageRating"), "tconst")
    means = rated.groupBy("nconst").agg(F.sum(rating_tenths("averageRating")).alias("_tenths"),
                                        F.count(F.lit(1)).alias("_n"))
    actors = _actors(names).select("nconst", decade("birthYear").alias("decade"))
    scored = means.join(actors, "nconst").select("nconst", "decade",
                                                 exact_mean("_tenths", "_n").alias("_mean"))
    top = top_k_per_group(scored, ["decade"], [("_mean", True), ("nconst", False)], k)
    return ordered_list(top, ["decade"], "rank", "nconst", "generation")


def _others_per_credit(principals: DataFrame, subjects: DataFrame | None = None) -> DataFrame:
    """Every credit row with the rest of its title's cast: ``(nconst, others)``.

    A person with ``w`` credit rows on a title gets ``w`` copies, and a
    colleague with ``v`` rows appears ``v`` times in each, so concatenating a
    person's lists gives each colleague once per pair of credits.  No pair
    rows are ever formed: the pairs live only inside the lists.
    """
    credits = person_credits(principals).repartition("tconst")
    casts = credits.groupBy("tconst").agg(F.collect_list("nconst").alias("cast"))
    if subjects is not None:
        credits = credits.join(subjects.select("nconst").distinct(), "nconst", "left_semi")
    return credits.join(casts, "tconst").select(
        "nconst", F.filter("cast", lambda x: x != F.col("nconst")).alias("others"))


def collaborators(principals: DataFrame, subjects: DataFrame | None = None) -> DataFrame:
    """For every person, everyone else credited on the same titles, once per pair of credits.

    Each credit row carries the rest of its title's cast; a person's lists are
    concatenated and sorted by id.  With ``subjects`` (a DataFrame with
    ``nconst``) only those people get a list.  People with no colleague on any
    title have no row.
    """
    rows = _others_per_credit(principals, subjects)
    friends = F.array_sort(F.flatten(F.collect_list("others")))
    return rows.groupBy("nconst").agg(friends.alias("friends")).where(F.size("friends") > 0)


def _joint_credits(credits: DataFrame) -> DataFrame:
    """How often each two different people are credited together: ``(nconst, other, n)``.

    ``credits`` are ``(tconst, nconst)`` rows; repeated rows count each time.
    Each pair comes once, under the person with fewer credits, so the pairs of
    the most credited person are spread over everybody else.  What is shuffled
    is the rest of the cast for each credit; it is unfolded into pairs only
    where they are counted.
    """
    credited = credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("_d"))
    casts = (credits.join(credited, "nconst").groupBy("tconst")
             .agg(F.array_sort(F.collect_list(F.struct("_d", "nconst"))).alias("cast"))
             .select(F.col("cast.nconst").alias("cast")))
    rows = (casts.select("cast", F.posexplode("cast").alias("pos", "nconst"))
            .select("nconst", F.slice("cast", F.col("pos") + 2, F.size("cast")).alias("others"))
            .where(F.size("others") > 0))
    return (_spread(rows, credits).select("nconst", F.explode("others").alias("other"))
            .where(F.col("nconst") != F.col("other"))
            .groupBy("nconst", "other").agg(F.count(F.lit(1)).alias("n")))


def _spread(rows: DataFrame, credits: DataFrame) -> DataFrame:
    """``rows`` partitioned by person, in as many partitions as the pairs in them need.

    The lists shrink so well in a shuffle that its size says little about the pairs.
    """
    return rows.repartition(_pair_partitions(credits), "nconst")


def _pair_partitions(credits: DataFrame) -> int:
    """In how many partitions the pairs of credits on one title are counted."""
    sizes = credits.groupBy("tconst").agg(F.count(F.lit(1)).alias("n"))
    pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    return int(pairs // PAIRS_PER_PARTITION) + 1


def collaborator_weights(principals: DataFrame) -> DataFrame:
    """The long form of :func:`collaborators`: one row per person and friend.

    ``n_pairs`` is how many times the friend appears in the person's list (the
    number of pairs of their credits on shared titles).  Unlike the list form,
    no row grows with a person's filmography, so it suits people whose lists
    would not fit in one row.
    """
    return both_ways(_joint_credits(person_credits(principals)), "nconst", "other").select(
        "nconst", F.col("other").alias("friend"), F.col("n").alias("n_pairs"))


def collaborator_counts(principals: DataFrame) -> DataFrame:
    """Per person with a collaborator: credit pairs and distinct collaborators, without lists.

    ``n_credit_pairs`` is the length the person's collaborator list would have;
    ``n_collaborators`` counts the distinct people in it.  No row grows with a
    filmography, so this stays bounded for the most credited person too.
    """
    return collaborator_weights(principals).groupBy("nconst").agg(
        F.sum("n_pairs").alias("n_credit_pairs"), F.count(F.lit(1)).alias("n_collaborators"))


def collaboration_pairs(principals: DataFrame) -> DataFrame:
    """Every unordered pair of people sharing a title, with the number of shared titles."""
    pairs = _joint_credits(person_credits(principals).distinct())
    return pairs.select(F.least("nconst", "other").alias("person_a"), F.greatest("nconst", "other").alias("person_b"),
                        F.col("n").alias("shared_titles"))


def both_ways(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Each pair from both sides, made in one pass over ``pairs``."""
    rest = [c for c in pairs.columns if c not in (left, right)]
    sides = F.array(F.struct(F.col(left).alias("l"), F.col(right).alias("r")),
                    F.struct(F.col(right).alias("l"), F.col(left).alias("r")))
    return pairs.select(F.explode(sides).alias("_p"), *rest).select(
        F.col("_p.l").alias(left), F.col("_p.r").alias(right), *rest)


def collaborator_sets(principals: DataFrame) -> DataFrame:
    """For every person, the sorted set of people sharing at least one title with them.

    Repeats are dropped before lists are made, so a list never holds more than
    the people in it.
    """
    both = both_ways(collaboration_pairs(principals), "person_a", "person_b")
    sets = both.groupBy(F.col("person_a").alias("nconst")).agg(
        F.array_sort(F.collect_list("person_b")).alias("collaborators"))
    return sets.select("nconst", F.size("collaborators").cast("long").alias("n_collaborators"), "collaborators")


def top_collaborators(principals: DataFrame, k: int = 5) -> DataFrame:
    """For every person, the ``k`` people sharing the most titles with them.

    Most pairs share a single title.  Of those, only the ``k + 1`` smallest ids
    of a cast can be among anyone's first ``k``: whoever comes later has ``k``
    rivals on the same title who share as much and have smaller ids.  So the
    ranking sees these few per credit and the pairs with several titles.
    """
    cast = person_credits(principals).distinct()
    firsts = cast.groupBy("tconst").agg(F.slice(F.array_sort(F.collect_list("nconst")), 1, k + 1).alias("firsts"))
    once = (cast.join(firsts, "tconst").select("nconst", F.explode("firsts").alias("other"), F.lit(1).cast("long").alias("shared_titles"))
            .where(F.col("nconst") != F.col("other")))
    often = both_ways(collaboration_pairs(principals).where("shared_titles > 1"), "person_a", "person_b")
    best = (once.unionByName(often.toDF("nconst", "other", "shared_titles"))
            .groupBy("nconst", "other").agg(F.max("shared_titles").alias("shared_titles")))
    top = top_k_per_group(best, ["nconst"], [("shared_titles", True), ("other", False)], k)
    return top.select("nconst", F.col("rank").cast("int"), "other", "shared_titles")


def director_actor_pairs(principals: DataFrame, k: int = 5) -> DataFrame:
    """For each director, the ``k`` acting people sharing the most titles with them."""
    casts = by_title(principals, "nconst", "category").groupBy("tconst").agg(
        F.collect_set(F.when(F.col("category") == "director", F.col("nconst"))).alias("directors"),
        F.collect_set(F.when(F.col("category").isin(*ACTING_CATEGORIES), F.col("nconst"))).alias("acting"))
    rows = casts.select(F.explode("directors").alias("director"), "acting")
    pairs = (rows.select("director", F.explode("acting").alias("nconst")).where(F.col("director") != F.col("nconst"))
             .repartition(_pair_partitions(principals), "director", "nconst"))
    shared = pairs.groupBy("director", "nconst").agg(F.count(F.lit(1)).alias("shared_titles"))
    top = top_k_per_group(shared, ["director"], [("shared_titles", True), ("nconst", False)], k)
    return top.select("director", F.col("rank").cast("int"), "nconst", "shared_titles")


def actor_age_at_release(basics: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Per release decade, acting credits with known ages and the mean age at release."""
    acting = principals.where(F.col("nconst").isNotNull() & F.col("category").isin(*ACTOR_PROFESSIONS))
    rows = (acting.select("tconst", "nconst")
            .join(basics.where(F.col("startYear").isNotNull()).select("tconst", "startYear"), "tconst")
            .join(names.where(F.col("birthYear").isNotNull()).select("nconst", "birthYear"), "nconst"))
    return rows.groupBy(decade("startYear").alias("decade")).agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.avg((F.col("startYear") - F.col("birthYear")).cast("double")).alias("mean_age"))


def category_counts_by_decade(basics: DataFrame, principals: DataFrame) -> DataFrame:
    """Credits and distinct people per release decade (null its own group) and category."""
    rows = principals.select("tconst", "nconst", "category").join(
        basics.select("tconst", decade("startYear").alias("decade")), "tconst")
    return rows.groupBy("decade", "category").agg(
        F.count(F.lit(1)).alias("n_credits"), F.count_distinct("nconst").alias("n_people"))


def profession_counts(names: DataFrame) -> DataFrame:
    """People listing each profession, and people listing it first."""
    rows = names.select(F.posexplode(F.array_distinct(comma_list("primaryProfession")))
                        .alias("pos", "profession"))
    return rows.groupBy("profession").agg(F.count(F.lit(1)).alias("n_people"),
                                          F.count_if(F.col("pos") == 0).alias("n_first"))


def known_for_without_credit(principals: DataFrame, names: DataFrame) -> DataFrame:
    """(person, title) pairs listed as known-for where the person holds no credit on the title."""
    listed = names.select("nconst", F.explode(comma_list("knownForTitles")).alias("tconst")).distinct()
    credited = person_credits(principals).distinct()
    missing = listed.join(credited, ["nconst", "tconst"], "left_anti")
    titles = principals.select("tconst").distinct().withColumn("title_has_credits", F.lit(True))
    return missing.join(titles, "tconst", "left").select(
        "nconst", "tconst", F.coalesce("title_has_credits", F.lit(False)).alias("title_has_credits"))


def credits_per_title(principals: DataFrame) -> DataFrame:
    """Cast and crew size of every credited title."""
    return by_title(principals, "nconst", "category").groupBy("tconst").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.count_distinct("nconst").alias("n_people"),
        F.count_if(F.col("category").isin(*ACTING_CATEGORIES)).alias("n_acting"),
        F.count_if(F.col("nconst").isNull()).alias("n_null"))


def credit_dedup(principals: DataFrame) -> DataFrame:
    """Credits with exact repeated rows removed (nulls compare equal)."""
    return by_title(principals).dropDuplicates().select(principals.columns)


def credit_details(basics: DataFrame, ratings: DataFrame, principals: DataFrame,
                   names: DataFrame) -> DataFrame:
    """Each distinct credit with its title, year, rating and person name (left joins)."""
    # Names join the bare credits, so that titles and ratings are shuffled with them only once.  Credits of
    # one title and place are copies, so the role lists are not needed to tell them apart.
    named = (principals.select("tconst", "ordering", "nconst", "category")
             .join(names.select("nconst", "primaryName"), "nconst", "left")
             .repartition(principals.count() // CREDITS_PER_PARTITION + 1, "tconst"))
    return (named.dropDuplicates(["tconst", "ordering", "nconst", "category"])
            .join(basics.select("tconst", "primaryTitle", "titleType", "startYear"), "tconst", "left")
            .join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
            .select("tconst", "ordering", "nconst", "category", "primaryTitle", "titleType",
                    "startYear", "averageRating", "numVotes", "primaryName"))


def person_top_genre(basics: DataFrame, principals: DataFrame) -> DataFrame:
    """Each credited person's most frequent genre over their distinct titles."""
    titles = person_credits(principals).distinct().join(basics.select("tconst", "genres"), "tconst")
    rows = titles.select("nconst", F.explode(F.array_distinct(genre_list("genres"))).alias("genre"))
    return value_mode(rows, ["nconst"], "genre", "n_titles").select("nconst", "genre", "n_titles")


def _credit_struct(*extra: str):
    """A whole credit row as a struct, so a set of them drops exact repeats only."""
    return F.struct("ordering", "nconst", "category", "job", "characters", *extra)


def title_cast_lists(principals: DataFrame) -> DataFrame:
    """For every credited title, its distinct credits in billing order and its distinct people.

    Exact repeats are dropped inside each title's set of whole credit rows, so
    the credits are shuffled once, by title.
    """
    credits = F.collect_set(_credit_struct())

    def entry(e):
        # Sort key: ordering, then missing person first, then person and category.
        return F.struct(e["ordering"].alias("ordering"), e["nconst"].isNotNull().alias("_has"),
                        e["nconst"].alias("nconst"), e["category"].alias("category"))

    cast = F.transform(F.array_sort(F.transform("_credits", entry)),
                       lambda e: F.struct(e["ordering"].alias("ordering"), e["nconst"].alias("nconst"),
                                          e["category"].alias("category")))
    grouped = principals.groupBy("tconst").agg(F.count_distinct("nconst").alias("n_people"),
                                               credits.alias("_credits"))
    return grouped.select("tconst", "n_people", cast.alias("cast"))


def person_filmography(basics: DataFrame, ratings: DataFrame, principals: DataFrame) -> DataFrame:
    """For every credited person, their credits in date order with category and rating.

    Exact repeats are dropped inside each person's set of whole credit rows,
    so the credits are shuffled once, by person, after the title lookups.
    """
    credits = principals.where(F.col("nconst").isNotNull())
    rows = (credits.join(basics.select("tconst", "startYear"), "tconst")
            .join(ratings.select("tconst", "averageRating"), "tconst", "left"))

    def entry(e):
        # Sort key: dated titles first, then year, title and category.
        return F.struct(e["startYear"].isNull().alias("_undated"), e["startYear"].alias("startYear"),
                        e["tconst"].alias("tconst"), e["category"].alias("category"),
                        e["averageRating"].alias("averageRating"))

    titles = F.transform(F.array_sort(F.transform("_credits", entry)), lambda e: F.struct(
        e["startYear"].alias("startYear"), e["tconst"].alias("tconst"),
        e["category"].alias("category"), e["averageRating"].alias("averageRating")))
    grouped = rows.groupBy("nconst").agg(
        F.count_distinct("tconst").alias("n_titles"),
        F.collect_set(_credit_struct("tconst", "startYear", "averageRating")).alias("_credits"))
    return grouped.select("nconst", "n_titles", titles.alias("titles"))


def homonym_people(names: DataFrame) -> DataFrame:
    """Normalised names held by two or more people, with their sorted ids."""
    keyed = names.select(normalised("primaryName").alias("norm_name"), "nconst")
    groups = keyed.groupBy("norm_name").agg(F.count(F.lit(1)).alias("n_people"),
                                            F.array_sort(F.collect_list("nconst")).alias("nconsts"))
    return groups.where(F.col("n_people") >= 2)


def approx_distinct_people_by_year(basics: DataFrame, principals: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people credited on titles of each start year (HyperLogLog++)."""
    rows = person_credits(principals).join(
        basics.where(F.col("startYear").isNotNull()).select("tconst", "startYear"), "tconst")
    return rows.groupBy(F.col("startYear").alias("year")).agg(
        F.approx_count_distinct("nconst", rsd).alias("people_approx"))


def approx_distinct_collaborators(principals: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of different people each person has shared a title with.

    Each title's cast becomes one HyperLogLog sketch; a person's estimate is
    the union of their titles' sketches, less themselves.  No pair of people is
    ever formed, so the work is linear in the credits however large a cast or
    a filmography is.  Only people on a title with at least two people are
    listed, exactly the people with a collaborator.
    """
    cast = title_cast(principals).select("tconst", "nconst")
    per_title = cast.groupBy("tconst").agg(F.hll_sketch_agg("nconst", lg_k).alias("sk"),
                                           F.count(F.lit(1)).alias("cast_size"))
    joined = cast.join(per_title, "tconst")
    per_person = joined.groupBy("nconst").agg(F.hll_union_agg("sk").alias("sk"),
                                              F.max("cast_size").alias("largest_cast"))
    return per_person.where(F.col("largest_cast") >= 2).select(
        "nconst", F.greatest(F.hll_sketch_estimate("sk") - 1, F.lit(1)).cast("long")
        .alias("n_collaborators_approx"))


def approx_top_people_by_credits(principals: DataFrame, k: int = 100, counters: int = 10_000) -> DataFrame:
    """Estimated credit counts of the ``k`` most credited people, in one pass with bounded memory.

    ``counters`` people are tracked at a time, so everyone far enough above
    the ``k``-th count is listed.
    """
    return (person_credits(principals).selectExpr(f"inline(approx_top_k(nconst, {int(k)}, {int(counters)}))")
            .select(F.col("item").alias("nconst"), F.col("count").alias("n_credits_approx")))


def actor_profiles(basics: DataFrame, ratings: DataFrame, principals: DataFrame, names: DataFrame,
                   as_of_year: int | None = None, k: int = 10) -> DataFrame:
    """One profile per actor with a rated credit and a collaborator.

    Career statistics, the leaders of the actor's birth cohort (matched
    null-safely, so the unknown-birth cohort joins too), the actor's best
    titles and collaborators.  The cohort table has one row per birth decade
    and is broadcast after a size check; the three per-person parts are
    joined on ``nconst``.
    """
    careers = actor_careers(basics, ratings, principals, names, as_of_year)
    actors = _actors(names).select("nconst")
    hits = actor_hits(ratings, principals, k, subjects=actors)
    friends = collaborators(principals, subjects=actors)
    cohorts = generation_top_actors(ratings, principals, names, k) \
        .select(F.col("decade").alias("_decade"), "generation")
    people = careers.join(hits, "nconst").join(friends, "nconst")
    with_cohort = join_small(people, cohorts, F.col("decade").eqNullSafe(F.col("_decade")), "left")
    out = with_cohort.withColumn(
        "generation", F.coalesce("generation", F.array().cast("array<string>")))
    return conform(out, ACTOR_PROFILE)


# Reference SQL (DuckDB dialect, over the input tables as views).

MOST_CREDITED_PEOPLE_SQL = r"""
WITH c AS (SELECT nconst, count(*) AS n FROM title_principals WHERE nconst IS NOT NULL GROUP BY nconst)
SELECT CAST(row_number() OVER (ORDER BY c.n DESC, c.nconst) AS INTEGER) AS rank,
       c.nconst, p.primaryName, c.n AS n_credits
FROM c JOIN name_basics p ON p.nconst = c.nconst
ORDER BY c.n DESC, c.nconst LIMIT 10
"""

MOST_CREDITED_DISTINCT_SQL = r"""
WITH c AS (SELECT nconst, count(DISTINCT tconst) AS n FROM title_principals
           WHERE nconst IS NOT NULL GROUP BY nconst)
SELECT CAST(row_number() OVER (ORDER BY c.n DESC, c.nconst) AS INTEGER) AS rank,
       c.nconst, p.primaryName, c.n AS n_titles
FROM c JOIN name_basics p ON p.nconst = c.nconst
ORDER BY c.n DESC, c.nconst LIMIT 10
"""

PERSON_AVERAGE_RATING_SQL = r"""
SELECT c.nconst, count(*) AS n_rated, avg(r.averageRating) AS mean_rating
FROM title_principals c JOIN title_ratings r ON r.tconst = c.tconst
WHERE c.nconst IS NOT NULL GROUP BY c.nconst
"""

ACTOR_CAREERS_SQL = r"""
WITH s AS (
  SELECT c.nconst, count(*) AS n_titles, min(b.startYear) AS first, max(b.startYear) AS last,
         avg(r.averageRating) AS averageRating
  FROM title_principals c
  JOIN title_basics b ON b.tconst = c.tconst
  JOIN title_ratings r ON r.tconst = c.tconst
  WHERE c.nconst IS NOT NULL GROUP BY c.nconst)
SELECT s.nconst, p.primaryName, s.n_titles, s.first, s.last, s.averageRating,
       CAST(p.birthYear - p.birthYear % 10 AS INTEGER) AS decade,
       CAST(coalesce(p.deathYear, CAST(year(current_date) AS INTEGER)) - p.birthYear AS INTEGER) AS age
FROM s JOIN name_basics p ON p.nconst = s.nconst
WHERE p.primaryProfession IN ('actor', 'actress')
"""

ACTOR_HITS_SQL = r"""
WITH ranked AS (
  SELECT c.nconst, c.tconst,
         row_number() OVER (PARTITION BY c.nconst ORDER BY r.averageRating DESC, c.tconst) AS pos
  FROM title_principals c JOIN title_ratings r ON r.tconst = c.tconst
  WHERE c.nconst IS NOT NULL)
SELECT nconst, list(tconst ORDER BY pos) AS hits FROM ranked WHERE pos <= 10 GROUP BY nconst
"""

GENERATION_TOP_ACTORS_SQL = r"""
WITH m AS (
  SELECT c.nconst, sum(CAST(r.averageRating * 10 AS BIGINT)) AS tenths, count(*) AS n
  FROM title_principals c JOIN title_ratings r ON r.tconst = c.tconst
  WHERE c.nconst IS NOT NULL GROUP BY c.nconst),
a AS (
  SELECT m.nconst, CAST(p.birthYear - p.birthYear % 10 AS INTEGER) AS decade, m.tenths, m.n
  FROM m JOIN name_basics p ON p.nconst = m.nconst
  WHERE p.primaryProfession IN ('actor', 'actress')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY decade
                               ORDER BY CAST(tenths AS DOUBLE) / (n * 10.0) DESC, nconst) AS pos
  FROM a)
SELECT decade, list(nconst ORDER BY pos) AS generation FROM ranked WHERE pos <= 10 GROUP BY decade
"""

COLLABORATORS_SQL = r"""
WITH c AS (SELECT tconst, nconst FROM title_principals WHERE nconst IS NOT NULL)
SELECT y.nconst, list(x.nconst ORDER BY x.nconst) AS friends
FROM c x JOIN c y ON x.tconst = y.tconst AND x.nconst <> y.nconst
GROUP BY y.nconst
"""

COLLABORATION_PAIRS_SQL = r"""
WITH c AS (SELECT DISTINCT tconst, nconst FROM title_principals WHERE nconst IS NOT NULL)
SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS shared_titles
FROM c a JOIN c b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst
"""

COLLABORATOR_SETS_SQL = r"""
WITH c AS (SELECT DISTINCT tconst, nconst FROM title_principals WHERE nconst IS NOT NULL),
p AS (SELECT DISTINCT a.nconst, b.nconst AS other FROM c a JOIN c b
      ON a.tconst = b.tconst AND a.nconst <> b.nconst)
SELECT nconst, count(*) AS n_collaborators, list(other ORDER BY other) AS collaborators
FROM p GROUP BY nconst
"""

TOP_COLLABORATORS_SQL = r"""
WITH c AS (SELECT DISTINCT tconst, nconst FROM title_principals WHERE nconst IS NOT NULL),
p AS (SELECT a.nconst, b.nconst AS other, count(*) AS shared_titles FROM c a JOIN c b
      ON a.tconst = b.tconst AND a.nconst <> b.nconst GROUP BY a.nconst, b.nconst),
ranked AS (SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY shared_titles DESC, other) AS rank
           FROM p)
SELECT nconst, CAST(rank AS INTEGER) AS rank, other, shared_titles FROM ranked WHERE rank <= 5
"""

DIRECTOR_ACTOR_PAIRS_SQL = r"""
WITH d AS (SELECT DISTINCT tconst, nconst AS director FROM title_principals
           WHERE nconst IS NOT NULL AND category = 'director'),
a AS (SELECT DISTINCT tconst, nconst FROM title_principals
      WHERE nconst IS NOT NULL AND category IN ('actor', 'actress', 'self')),
p AS (SELECT d.director, a.nconst, count(*) AS shared_titles FROM d JOIN a
      ON a.tconst = d.tconst AND a.nconst <> d.director GROUP BY d.director, a.nconst),
ranked AS (SELECT *, row_number() OVER (PARTITION BY director ORDER BY shared_titles DESC, nconst) AS rank
           FROM p)
SELECT director, CAST(rank AS INTEGER) AS rank, nconst, shared_titles FROM ranked WHERE rank <= 5
"""

ACTOR_AGE_AT_RELEASE_SQL = r"""
SELECT CAST(b.startYear - b.startYear % 10 AS INTEGER) AS decade, count(*) AS n_credits,
       avg(b.startYear - p.birthYear) AS mean_age
FROM title_principals c
JOIN title_basics b ON b.tconst = c.tconst
JOIN name_basics p ON p.nconst = c.nconst
WHERE c.nconst IS NOT NULL AND c.category IN ('actor', 'actress')
  AND b.startYear IS NOT NULL AND p.birthYear IS NOT NULL
GROUP BY 1
"""

CATEGORY_COUNTS_BY_DECADE_SQL = r"""
SELECT CAST(b.startYear - b.startYear % 10 AS INTEGER) AS decade, c.category,
       count(*) AS n_credits, count(DISTINCT c.nconst) AS n_people
FROM title_principals c JOIN title_basics b ON b.tconst = c.tconst
GROUP BY 1, 2
"""

PROFESSION_COUNTS_SQL = r"""
WITH p AS (SELECT DISTINCT nconst, unnest(string_split(primaryProfession, ',')) AS profession,
                  string_split(primaryProfession, ',')[1] AS first_listed
           FROM name_basics WHERE primaryProfession IS NOT NULL)
SELECT profession, count(*) AS n_people, count(*) FILTER (WHERE profession = first_listed) AS n_first
FROM p GROUP BY profession
"""

KNOWN_FOR_WITHOUT_CREDIT_SQL = r"""
WITH k AS (SELECT DISTINCT nconst, unnest(string_split(knownForTitles, ',')) AS tconst
           FROM name_basics WHERE knownForTitles IS NOT NULL)
SELECT k.nconst, k.tconst,
       EXISTS (SELECT 1 FROM title_principals t WHERE t.tconst = k.tconst) AS title_has_credits
FROM k
WHERE NOT EXISTS (SELECT 1 FROM title_principals c WHERE c.nconst = k.nconst AND c.tconst = k.tconst)
"""

CREDITS_PER_TITLE_SQL = r"""
SELECT tconst, count(*) AS n_credits, count(DISTINCT nconst) AS n_people,
       count(*) FILTER (WHERE category IN ('actor', 'actress', 'self')) AS n_acting,
       count(*) FILTER (WHERE nconst IS NULL) AS n_null
FROM title_principals GROUP BY tconst
"""

CREDIT_DEDUP_SQL = r"""
SELECT DISTINCT tconst, ordering, nconst, category, job, characters FROM title_principals
"""

CREDIT_DETAILS_SQL = r"""
WITH c AS (SELECT DISTINCT tconst, ordering, nconst, category, job, characters FROM title_principals)
SELECT c.tconst, c.ordering, c.nconst, c.category, b.primaryTitle, b.titleType, b.startYear,
       r.averageRating, r.numVotes, p.primaryName
FROM c LEFT JOIN title_basics b ON b.tconst = c.tconst
LEFT JOIN title_ratings r ON r.tconst = c.tconst
LEFT JOIN name_basics p ON p.nconst = c.nconst
"""

PERSON_TOP_GENRE_SQL = r"""
WITH t AS (SELECT DISTINCT c.nconst, c.tconst, b.genres FROM title_principals c
           JOIN title_basics b ON b.tconst = c.tconst WHERE c.nconst IS NOT NULL),
g AS (SELECT DISTINCT nconst, tconst, unnest(string_split(coalesce(genres, '\N'), ',')) AS genre FROM t),
n AS (SELECT nconst, genre, count(*) AS n FROM g GROUP BY nconst, genre)
SELECT nconst, first(genre ORDER BY n DESC, genre) AS genre, max(n) AS n_titles FROM n GROUP BY nconst
"""

TITLE_CAST_LISTS_SQL = r"""
WITH c AS (SELECT DISTINCT tconst, ordering, nconst, category, job, characters FROM title_principals)
SELECT tconst, count(DISTINCT nconst) AS n_people,
       list({'ordering': ordering, 'nconst': nconst, 'category': category}
            ORDER BY ordering, nconst NULLS FIRST, category) AS "cast"
FROM c GROUP BY tconst
"""

PERSON_FILMOGRAPHY_SQL = r"""
WITH c AS (SELECT DISTINCT tconst, ordering, nconst, category, job, characters FROM title_principals
           WHERE nconst IS NOT NULL)
SELECT c.nconst, count(DISTINCT c.tconst) AS n_titles,
       list({'startYear': b.startYear, 'tconst': c.tconst, 'category': c.category,
             'averageRating': r.averageRating}
            ORDER BY b.startYear NULLS LAST, c.tconst, c.category, r.averageRating) AS titles
FROM c JOIN title_basics b ON b.tconst = c.tconst
LEFT JOIN title_ratings r ON r.tconst = c.tconst
GROUP BY c.nconst
"""

ACTOR_PROFILES_SQL = f"""
WITH careers AS ({ACTOR_CAREERS_SQL}),
hits AS ({ACTOR_HITS_SQL}),
friends AS ({COLLABORATORS_SQL}),
gen AS ({GENERATION_TOP_ACTORS_SQL})
SELECT c.nconst, c.primaryName, c.n_titles, c.first, c.last, c.averageRating, c.age,
       coalesce(g.generation, CAST([] AS VARCHAR[])) AS generation, h.hits, f.friends
FROM careers c JOIN hits h ON h.nconst = c.nconst JOIN friends f ON f.nconst = c.nconst
LEFT JOIN gen g ON g.decade IS NOT DISTINCT FROM c.decade
"""

COLLABORATOR_WEIGHTS_SQL = r"""
WITH c AS (SELECT tconst, nconst FROM title_principals WHERE nconst IS NOT NULL)
SELECT y.nconst, x.nconst AS friend, count(*) AS n_pairs
FROM c x JOIN c y ON x.tconst = y.tconst AND x.nconst <> y.nconst
GROUP BY y.nconst, x.nconst
"""

COLLABORATOR_COUNTS_SQL = r"""
WITH c AS (SELECT tconst, nconst FROM title_principals WHERE nconst IS NOT NULL)
SELECT y.nconst, count(*) AS n_credit_pairs, count(DISTINCT x.nconst) AS n_collaborators
FROM c x JOIN c y ON x.tconst = y.tconst AND x.nconst <> y.nconst
GROUP BY y.nconst
"""
