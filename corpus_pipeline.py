"""Turn the raw documents into packed training sequences.

Toxic documents go, then those in no recognisable language, then all but one
of each group of near copies; personal data is replaced in what is left, which
is packed into token sequences.  Each stage takes ``(spark, docs, root)``,
works on all that its predecessor kept and returns a DataFrame, written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm import jaccard, labelled, languages, packing, pii, toxicity
from reelspark.session import materialize

# Even short clean documents share about nine in ten letter sequences with others.
LEAST_FAMILIAR = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that score below 0.7; null and empty texts are not toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.learn(labelled.sample(docs, labels, toxicity.TRAINING_ROWS), docs)
    return toxicity.score(docs, model).where("score < 0.7").select(docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a language of the corpus.

    Others share few letter sequences with the labelled documents: they are
    foreign, encoded or gibberish.  Texts that are null or without a letter go.
    """
    model = languages.learn(labelled.sample_by_label(docs, docs.select("doc_id", F.col("lang").alias("label")), languages.ROWS_PER_LANGUAGE))
    return languages.identify(docs, model).where(F.col("familiar") >= LEAST_FAMILIAR).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; null and empty texts have none."""
    groups = jaccard.similarity_groups(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def hide_private_values(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and secrets by pseudonyms, linked to other runs only if ``PSEUDONYM_KEY`` is set."""
    hidden = pii.pseudonymise(docs, os.environ.get("PSEUDONYM_KEY")).drop("n_private")
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048; a null text is an empty document."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_copies),
    ("private values", hide_private_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
