"""A word index over titles, stored so that one word is found without reading the rest.

The index is split into folders by a hash of the word and sorted by word and
title inside: a lookup opens one folder and skips the row groups that cannot
hold the word.  A word on very many titles spans several files.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.operators.joins import join_small

# Executors unpickle this module's functions by value, as in the text functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDERS = 64


class _WordCharacters(dict):
    """For ``str.translate``: letters, marks and numbers stay, everything else becomes a blank."""

    def __missing__(self, code: int) -> int:
        self[code] = code if unicodedata.category(chr(code))[0] in "LMN" else 32
        return self[code]


_CHARACTERS = _WordCharacters()


def title_words(text: str | None) -> list[str]:
    """The words of a text after NFKC and full case folding: its longest runs of letters, marks and numbers."""
    return unicodedata.normalize("NFKC", text or "").casefold().translate(_CHARACTERS).split()


@F.pandas_udf(T.ArrayType(T.StringType()))
def _words(texts: pd.Series) -> pd.Series:
    return texts.map(title_words)


def title_search_index(basics: DataFrame) -> DataFrame:
    """``(word, tconst, in_primary, in_original, n_titles)``: how often each word stands in each title's two names."""
    listed = basics.select("tconst", _words("primaryTitle").alias("p"), _words("originalTitle").alias("o"))
    found = listed.select("tconst", F.explode(F.concat(_marked("p", True), _marked("o", False))).alias("w"))
    counts = found.groupBy("w.word", "tconst").agg(F.count_if("w.primary").alias("in_primary"), F.count_if(~F.col("w.primary")).alias("in_original"))
    totals = counts.groupBy("word").agg(F.count("tconst").alias("n_titles"))
    return join_small(counts, totals, "word").select("word", "tconst", "in_primary", "in_original", "n_titles")


def _marked(listed: str, primary: bool) -> Column:
    return F.transform(listed, lambda w: F.struct(w.alias("word"), F.lit(primary).alias("primary")))


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_index(index: DataFrame, path: str) -> None:
    """Store the index under ``path``, replacing what is there."""
    (index.withColumn("folder", _folder(F.col("word"))).repartitionByRange("folder", "word", "tconst")
     .sortWithinPartitions("folder", "word", "tconst").write.mode("overwrite").partitionBy("folder").parquet(path))


def find_titles(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The index rows of a word, written in any case or composition."""
    words = title_words(word)
    if len(words) != 1:
        raise ValueError(f"not one word: {word!r}")
    rows = spark.read.parquet(path).where((F.col("folder") == _folder(F.lit(words[0]))) & (F.col("word") == words[0]))
    return rows.drop("folder")
