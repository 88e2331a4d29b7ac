"""Benchmark text in training documents: exact runs of benchmark words.

A benchmark item contaminates a document when ``window`` consecutive words of
it stand there; an item with fewer words must stand there whole.  The search is
a prefix-filtered join in built-in expressions only:

1. Documents are read once.  Runs of three words (shingles) that occur nowhere
   in the benchmark are dropped by a join that broadcasts the benchmark's
   shingles if they are small; the rest is stored with its places.
2. The stored shingles are counted.  A window can only occur where its rarest
   shingle does, so only that one is joined, and only where the window fits
   between the document's first and last word.
3. Each remaining place is checked shingle by shingle over a stretch as long as
   the item; stretches are at most ``PASSAGE`` words long and overlap so that
   every window lies whole in one.

Words are ASCII letters in lower case, digits and everything outside ASCII.
Texts that are null or hold no word match nothing.  Items with equal texts are
searched for once and all reported; items with one id count as one, and those
without an id share the empty one.  Repeated documents each get their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.session import materialize

WINDOW = 10
PASSAGE = 64
WIDTH = 3

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text as a list."""
    text = F.coalesce(text, F.lit(""))
    # Lower-casing everything is faster, and the same where all is ASCII.
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))
    return F.array_remove(F.split(lower, _BETWEEN), "")


def _with_next(rows: DataFrame, listed: str, *keep: str) -> DataFrame:
    """One row per word of the list ``listed``: its ``place`` from 0, itself and the next two as ``a``, ``b`` and ``c``."""
    lists = rows.select(*keep, F.col(listed).alias("a"), F.slice(listed, 2, F.size(listed)).alias("b"), F.slice(listed, 3, F.size(listed)).alias("c"))
    return (lists.select(*keep, F.posexplode(F.arrays_zip("a", "b", "c")).alias("place", "run"))
            .select(*keep, "place", "run.a", "run.b", "run.c"))


def _shorter(width: Column | int) -> list[Column]:
    """The columns ``b`` and ``c`` of a shingle of ``width`` words, empty beyond it."""
    return [F.when(F.lit(width) > k, F.col(name)).otherwise("").alias(name) for k, name in ((1, "b"), (2, "c"))]


def find(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``(doc_id, n_words, n_hit, items)``.

    ``n_hit`` counts the words inside benchmark windows and ``items`` lists the
    ids of the items found, as sorted text.
    """
    step = PASSAGE - window + 1
    listed = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)), F.lit(step))
    pieces = (listed.where(F.size("w") > 0).select("item_id", "w", F.explode(starts).alias("start"))
              .select("item_id", F.slice("w", F.col("start") + 1, PASSAGE).alias("w")).distinct())
    passages = materialize(pieces.select("w").distinct().withColumn("passage", F.monotonically_increasing_id()))
    owners = pieces.join(passages, "w").select("passage", "item_id")

    size, width = F.least(F.size("w"), F.lit(window)), F.least(F.size("w"), F.lit(WIDTH))
    runs = _with_next(passages.select("passage", "w", size.alias("size"), width.alias("width"), F.size("w").alias("n")),
                      "w", "passage", "size", "width", "n").where("place <= n - width")
    runs = runs.select("passage", "size", "width", "place", "a", *_shorter(F.col("width")))
    known = materialize(runs.select("a", "b", "c", "width").distinct().withColumn("shingle", F.monotonically_increasing_id()))
    runs = materialize(runs.join(known.drop("width"), ["a", "b", "c"]).select("passage", "size", "width", "place", "shingle"))

    found = materialize(_known_shingles(docs, known))
    hits = materialize(_verified(found.where("shingle is not null"), runs))
    n_hit = hits.select("row", F.explode("places").alias("place")).distinct().groupBy("row").agg(F.count("place").alias("n_hit"))
    items = (hits.select("row", "passage").distinct().join(owners, "passage")
             .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (found.where("place = 0").select("row", "doc_id", "n_words").join(n_hit, "row", "left").join(items, "row", "left")
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _known_shingles(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Where documents hold shingles of the benchmark, by ``row``, and for every document a row with place 0."""
    listed = docs.select("doc_id", words(F.col("text")).alias("w")).withColumn("row", F.monotonically_increasing_id())
    listed = listed.select("row", "doc_id", F.size("w").alias("n_words"), F.concat(F.array(F.lit("")), "w").alias("w"))
    runs = _with_next(listed, "w", "row", "doc_id", "n_words")
    # Only very short items have shingles of one or two words; places are looked up once for each width.
    widths = sorted(r.width for r in known.select("width").distinct().collect())
    if widths not in ([], [WIDTH]):
        variants = F.array(*[F.struct("a", *_shorter(w)) for w in widths])
        runs = (runs.select("row", "doc_id", "n_words", "place", F.explode(F.when(F.col("place") > 0, variants)
                                                                           .otherwise(F.slice(variants, 1, 1))).alias("run"))
                .select("row", "doc_id", "n_words", "place", "run.*"))
    return (runs.join(known.drop("width"), ["a", "b", "c"], "left").where("place = 0 or shingle is not null")
            .select("row", F.when(F.col("place") == 0, F.col("doc_id")).alias("doc_id"), "n_words", "place", "shingle"))


def _verified(found: DataFrame, runs: DataFrame) -> DataFrame:
    """``(row, passage, places)``: the places of the document's words inside windows of a passage."""
    need = F.col("size") - F.col("width") + 1
    counts = found.groupBy("shingle").agg(F.count("shingle").alias("n"))
    # At most PASSAGE shingles per passage.
    ordered = (runs.join(counts, "shingle", "left").groupBy("passage", "size", "width")
               .agg(F.array_sort(F.collect_list(F.struct("place", "n", "shingle"))).alias("all")))
    windows = ordered.select("passage", "size", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("all") - need + 1), lambda i: F.slice("all", i, need))).alias("first", "window"))
    rarest = (windows.where(F.forall("window", lambda s: s["n"].isNotNull()))
              .select("passage", "size", "first", F.array_min(F.transform(
                  "window", lambda s: F.struct(s["n"].alias("n"), s["place"].alias("at"), s["shingle"].alias("shingle")))).alias("s"))
              .groupBy("passage", "size", "s.at", "s.shingle").agg(F.min("first").alias("low"), F.max("first").alias("high")))
    start = F.col("place") - F.col("at")
    places = (found.join(rarest, "shingle")
              .where((start + F.col("high") >= 1) & (start + F.col("low") + F.col("size") - 1 <= F.col("n_words")))
              .select("row", "passage", start.alias("start")).distinct())
    equal = (places.join(runs.withColumnRenamed("place", "at"), "passage").withColumn("place", F.col("start") + F.col("at"))
             .join(found.select("row", "place", "shingle"), ["row", "place", "shingle"])
             .groupBy("row", "passage", "start", "size", "width").agg(F.array_sort(F.collect_list("at")).alias("at")))
    whole = F.filter("at", lambda q, i: F.get("at", i + need - 1) == q + need - 1)
    covered = F.flatten(F.transform("whole", lambda q: F.sequence(F.col("start") + q, F.col("start") + q + F.col("size") - 1)))
    return (equal.withColumn("whole", whole).where(F.size("whole") > 0)
            .select("row", "passage", F.array_distinct(covered).alias("places")))
