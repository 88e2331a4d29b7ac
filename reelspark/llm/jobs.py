"""The operators applied to the stored tables of a folder, one job each.

Every job takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``, works on all
rows and whole texts, and returns the lazy result.  ``TOKENIZER_DIR`` names
the folder of tokenizer files unless a job is given another one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm import (contamination, html_text, jaccard, labelled, languages, licences, neighbours, packing, pieces, pii,
                           resampling, topk, toxicity, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_encoding(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as vocabulary pieces, with whether decoding them gives the text back."""
    return pieces.encode(_table(spark, root, "documents").select("doc_id", "text"), _tokenizer("piece_bpe_32k.model", tokenizers))


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five best-scoring other vectors for every fiftieth vector."""
    vectors = topk.quantise(_table(spark, root, "embeddings"))
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; token ids as checksums."""
    cut = packing.token_pieces(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract(_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    part = labelled.remainder("doc_id", 3)
    known = labels.where(part != 1).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.learn(labelled.sample(docs, known, toxicity.TRAINING_ROWS), docs)
    return (toxicity.score(docs.select("doc_id", "text"), model)
            .select("doc_id", (part == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings of one label and the one to keep of each."""
    return neighbours.near_duplicates(_table(spark, root, "embeddings"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.scan(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the known ones is held out."""
    docs = _table(spark, root, "documents")
    part = labelled.remainder("doc_id", 4)
    known = docs.where(part != 2).select("doc_id", F.col("lang").alias("label"))
    model = languages.learn(labelled.sample_by_label(docs, known, languages.ROWS_PER_LANGUAGE))
    return (languages.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", (part == 2).alias("held_out"), "lang_pred", "score"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles."""
    return jaccard.similarity_groups(_table(spark, root, "documents"))


def private_values(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with personal data and secrets replaced by pseudonyms."""
    return pii.pseudonymise(_table(spark, root, "documents"), key).select("doc_id", "text", "n_private")


def whitened_embeddings(spark: SparkSession, root: str, k: int = 32) -> DataFrame:
    """The first ``k`` whitened components of every embedding, one row each."""
    vectors = whitening.quantise(_table(spark, root, "embeddings"))
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*[F.lit(float(v)) for v in model.variances[:k] / (model.total_variance or 1)])
    return (whitening.apply(vectors, model, k)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"),
                    F.lit(whitening.identity_error(vectors, model, k)).alias("identity_error")))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its weight, and the twentieth of them drawn to resemble the benchmark."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number of its words copied from the benchmark and a digest of the items found."""
    found = contamination.find(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
