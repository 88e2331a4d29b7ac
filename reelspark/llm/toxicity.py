"""Toxicity scores from class-conditional Kneser-Ney models.

One model is learnt from toxic and one from ordinary texts.  Both predict the
letters of a word, each from the five before it, and both back off where a
context is rare to the same continuation counts, taken from all documents, so
that an unknown word speaks for neither.

The log-likelihood of a word under the toxic model less that under the
ordinary one, divided by its length, says how toxic it is.  The most toxic word
decides, so that an insult counts however long the text around it.  Phrases of
words that are ordinary one by one are not found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.session import materialize

ORDER = 6
DISCOUNT = 0.75
# Labelled documents learnt from at most.
TRAINING_ROWS = 20_000
# Letters added to a word's length, so that short ones need more evidence.
MORE_LETTERS = 4
# A length-normalised log-likelihood ratio that scores 0.7, and how fast scores rise there.
TOXIC_FROM = 0.85
STEEPNESS = 8.0
# Words whose value a task remembers.
REMEMBERED = 100_000

_WORD = re.compile(r"[^\W\d_]+")


def grams(word: str) -> Iterator[str]:
    """Each letter of ``word`` and its end, after up to five letters before it."""
    marked = f"^{word}$"
    for i in range(1, len(marked)):
        yield marked[max(0, i - ORDER + 1):i + 1]


def learn(sample: DataFrame, docs: DataFrame) -> pa.Table:
    """Log-likelihood ratios by letters, for ``score``: ``(gram, value)``.

    ``sample`` holds ``(text, label)``, label 1 for toxic.  ``docs`` are all
    documents; how their words are spelt is the ground that both classes share.
    A gram is a context and a letter, or a context and a blank for all letters
    that neither class has after it.
    Spark counts and compares; the driver gets one row for each distinct gram
    of the bounded sample, and never as Python objects.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            words = (Counter(), Counter())
            for text, label in zip(pdf["text"], pdf["label"]):
                words[int(label)].update(set(_WORD.findall((text or "").lower())))
            found = (Counter(), Counter())
            for counts, into in zip(words, found):
                for word, n in counts.items():
                    for g in grams(word):
                        into[g] += n
            keys = list(found[0].keys() | found[1].keys())
            if keys:
                yield pd.DataFrame({"gram": keys, "clean": [found[0][k] for k in keys], "toxic": [found[1][k] for k in keys]})

    counts = materialize(sample.where("label in (0, 1)").select("text", "label").mapInPandas(count, "gram string, clean long, toxic long")
                         .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    if not counts.agg((F.sum("clean") > 0) & (F.sum("toxic") > 0)).first()[0]:
        counts = counts.limit(0)  # one class only: nothing to compare
    endings = counts.select("gram", F.explode(F.expr("transform(sequence(2, length(gram)), i -> substring(gram, i))")).alias("ending"))
    places = materialize(_places(docs).join(endings.select(F.col("ending").alias("gram")).distinct(), "gram", "left_semi"))
    return _ratios(counts, _continuations(endings, places)).toArrow()


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def _places(docs: DataFrame) -> DataFrame:
    """``(gram, n, total, kinds)`` for up to five letters anywhere in the words of all documents.

    ``n`` is the number of different letters before it, ``total`` the sum of
    these over all letters that may end it, ``kinds`` the number of those.
    """
    words = docs.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).distinct()
    grams_ = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("word")).select(F.explode(F.expr(
        f"transform(sequence(2, length(word)), i -> substring(word, greatest(i - {ORDER - 1}, 1), least(i, {ORDER})))")).alias("gram")).distinct()
    parts = grams_.select(F.explode(F.expr("transform(sequence(1, length(gram)), i -> substring(gram, i))")).alias("gram")).distinct()
    places = parts.where("length(gram) > 1").groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("gram").alias("n"))
    context = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
    return places.select("gram", "n", F.sum("n").over(context).alias("total"), F.count("n").over(context).alias("kinds"))


def _ratios(counts: DataFrame, shared: DataFrame) -> DataFrame:
    """``(gram, value)`` from the ``counts`` of both classes and the probabilities that they share."""
    classes = ("clean", "toxic")
    contexts = counts.groupBy(F.expr("left(gram, length(gram) - 1)").alias("context")).agg(
        *[F.sum(c).alias(f"{c}_total") for c in classes], *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes])
    # The share that each class leaves to the shared probabilities.
    contexts = contexts.select("*", *[F.when(F.col(f"{c}_total") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_total")).otherwise(1.0)
                                      .alias(f"{c}_left") for c in classes])
    clean, toxic = (F.when(F.col(f"{c}_total") > 0, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"{c}_total")).otherwise(0.0)
                    + F.col(f"{c}_left") * F.col("lower") for c in classes)
    grams_ = counts.join(shared, "gram").withColumn("context", F.expr("left(gram, length(gram) - 1)")).join(contexts, "context")
    return (grams_.select("gram", F.ln(toxic / clean).alias("value"))
            .union(contexts.select(F.concat("context", F.lit(" ")), F.ln(F.col("toxic_left") / F.col("clean_left")))))


def _continuations(endings: DataFrame, places: DataFrame) -> DataFrame:
    """``(gram, lower)``: the Kneser-Ney probability of a gram's last letter after shorter contexts.

    It says in how many different places the letter follows.  ``endings`` are
    all ``(gram, ending)``; each known one takes its part from the next shorter.
    """
    letters = places.where("length(gram) = 1").agg(F.max("kinds")).first()[0] or 0
    known = F.when(F.col("n").isNotNull(), F.struct(F.length("ending").alias("length"), "n", "total", "kinds"))
    steps = F.array_sort(F.collect_list(known))
    lower = F.aggregate(steps, F.lit(1 / (1 + letters)), lambda p, x: (
        F.greatest(x["n"] - DISCOUNT, F.lit(0.0)) / x["total"] + DISCOUNT * x["kinds"] / x["total"] * p))
    return endings.join(places.withColumnRenamed("gram", "ending"), "ending", "left").groupBy("gram").agg(lower.alias("lower"))


def word_value(model: dict[str, float], word: str) -> float:
    """How much likelier the toxic model finds a word, for its length."""
    total = n = 0
    for g in grams(word):
        value = model.get(g)
        total += model.get(g[:-1] + " ", 0.0) if value is None else value
        n += 1
    return total / (n + MORE_LETTERS)


def score(docs: DataFrame, model: pa.Table) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for toxic) from the whole ``text``.

    Texts that are null or have no word score as ordinary ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        values = dict(zip(*(column.to_numpy().tolist() for column in shared.value.columns)))
        known: dict[str, float] = {}
        for texts in batches:
            scores = []
            for text in texts:
                most = 0.0
                for word in set(_WORD.findall((text or "").lower())):
                    value = known.get(word)
                    if value is None:
                        value = known[word] = word_value(values, word)
                    if value > most:
                        most = value
                scores.append(1 / (1 + math.exp(-STEEPNESS * (most - TOXIC_FROM) - math.log(7 / 3))))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pd.Series(scores, dtype=float)

    return docs.withColumn("score", F.pandas_udf(apply, "double")("text"))
