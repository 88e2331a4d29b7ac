"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams of the lower-cased text, weighted by
term frequency and inverse document frequency.  Several shards of a bounded
sample are learnt from side by side with follow-the-regularised-leader and
elastic-net penalties, which leaves most weights at zero, and the shards'
weights are averaged.  A temperature fitted on documents kept aside makes the
scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 16
GRAM_LENGTHS = (1, 2, 3)
# Labelled documents learnt from for each language, and the shards of all.
ROWS_PER_LANGUAGE = 1_000
SHARDS = 8
PASSES = 3
# Step size, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-3, 1e-4
# Characters hashed at a time.
CHUNK = 1 << 19
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # a row per feature, a column per language; idf included
    bias: np.ndarray
    temperature: float = 1.0
    prior: np.ndarray | float = 0.0  # the log weight of each language
    seen: np.ndarray | None = None  # the features that occurred in any text learnt from


def features(text: str) -> Iterator[np.ndarray]:
    """The hashed n-grams of a whole text, a chunk at a time."""
    text = f" {text.lower()} "
    longest = max(GRAM_LENGTHS)
    for a in range(0, len(text), CHUNK):
        part = text[a:a + CHUNK + longest - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        h = np.zeros(len(codes), np.uint64)
        for n in range(1, longest + 1):
            if len(codes) < n:
                break
            h = (h[:len(codes) - n + 1] + codes[n - 1:]) * np.uint64(0x9E3779B97F4A7C15)
            if n in GRAM_LENGTHS:
                yield (h[:CHUNK] >> np.uint64(64 - BITS)).astype(np.int64)


def frequencies(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text and their shares of all its features."""
    counts = np.zeros(1 << BITS)
    for f in features(text or ""):
        counts += np.bincount(f, minlength=1 << BITS)
    index = np.flatnonzero(counts)
    return index, counts[index] / counts.sum()


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], n_labels: int) -> np.ndarray:
    """Weights (a row per feature and a last one for the bias) from ``(features, values, label)`` rows."""
    size = (1 << BITS) + 1
    z, n = np.zeros((size, n_labels)), np.zeros((size, n_labels))

    def weights(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        return np.where(np.abs(zi) <= L1, 0.0, -(zi - np.sign(zi) * L1) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(PASSES):
        for index, values, label in rows:
            i, x = np.append(index, size - 1), np.append(values, 1.0)
            w = weights(i)
            error = _softmax(x @ w)
            error[label] -= 1
            g = np.outer(x, error)
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA
            z[i] += g - sigma * w
            n[i] += g * g
    return weights(np.arange(size))


def learn(sample: DataFrame) -> Model:
    """A model from ``(doc_id, text, label)``, label being the language.

    A column ``weight`` says how many documents each row of a language stands for.
    """
    weight = F.first("weight") if "weight" in sample.columns else F.lit(1.0)
    weights = dict(sample.groupBy("label").agg(weight).collect())
    languages = sorted(weights)
    if not languages:
        return Model([UNKNOWN], np.zeros((1 << BITS, 1)), np.zeros(1))
    place = {name: i for i, name in enumerate(languages)}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [frequencies(t) for t in pdf["text"]]
            yield pd.DataFrame({"shard": pdf["shard"], "label": [place[x] for x in pdf["label"]],
                                "index": [f[0] for f in found], "share": [f[1] for f in found]})

    # Shard -1 is kept aside for the temperature.
    shard = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SHARDS + 1)) - 1
    rows = (sample.select("text", "label", shard.alias("shard"))
            .mapInPandas(measure, "shard long, label int, index array<int>, share array<float>").persist())
    seen = rows.select(F.explode("index").alias("i")).groupBy("i").count().toPandas()
    idf = np.zeros(1 << BITS)
    idf[seen["i"]] = np.log((1 + rows.count()) / seen["count"]) + 1
    # Long vectors of small shares learn slowly; this brings a usual text to a length near 1.
    idf *= 10

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        w = follow_the_leader([(i, s * idf[i], y) for i, s, y in zip(pdf["index"], pdf["share"], pdf["label"])], len(languages))
        return pd.DataFrame({"weights": [w.astype(np.float32).tobytes()]})

    fitted = rows.where("shard >= 0").groupBy("shard").applyInPandas(fit, "weights binary").collect()
    aside = rows.where("shard < 0").toPandas()
    rows.unpersist()
    w = np.mean([np.frombuffer(r[0], np.float32).reshape(-1, len(languages)) for r in fitted] or
                [np.zeros(((1 << BITS) + 1, len(languages)))], axis=0)
    model = Model(languages, w[:-1] * idf[:, None], w[-1], prior=np.log([weights[x] for x in languages]), seen=idf > 0)
    if len(aside):
        z = np.array([s @ model.weights[i] + model.bias for i, s in zip(aside["index"], aside["share"])])
        own = aside["label"].to_numpy()
        model.temperature = min((0.02 * 1.25 ** k for k in range(25)), key=lambda t: -(np.exp(model.prior[own]) * np.log(
            _softmax(z / t + model.prior)[np.arange(len(own)), own] + 1e-12)).sum())
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` and ``familiar`` from the whole ``text``.

    A score only compares the known languages.  ``familiar`` is the share of a
    text's n-grams that occurred in the texts learnt from, which is low for
    other languages, encoded data and gibberish.  Texts that are null or have
    no letter get ``und`` with 0 for both.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.weights.astype(np.float32), model.bias, model.temperature, model.prior, model.seen))

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, weights, bias, temperature, prior, seen = shared.value
        for texts in batches:
            out = []
            for text in texts:
                if not text or not any(map(str.isalpha, text)):
                    out.append((UNKNOWN, 0.0, 0.0))
                    continue
                total, n, known = np.zeros(len(languages)), 0, 0
                for f in features(text):
                    total += np.bincount(f, minlength=1 << BITS) @ weights if len(f) > 1 << BITS else weights[f].sum(axis=0, dtype=float)
                    n += len(f)
                    known += 0 if seen is None else np.count_nonzero(seen[f])
                p = _softmax((total / n + bias) / temperature + prior)
                out.append((languages[int(p.argmax())], float(p.max()), known / n))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "familiar"])

    found = F.pandas_udf(apply, "lang_pred string, score double, familiar double")("text")
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "familiar")]
    return docs.select(*kept, found.alias("_found")).select(*kept, "_found.*")
