"""Toxicity scores from a linear classifier that is regularised with counterfactual texts.

The classifier sees which telling words and word beginnings a text contains. For every labelled
text, identity terms are swapped for others of their kind, and a neutral mention is put into it;
training penalises each change of the score between such a pair. What a text says may then be toxic,
but whom it mentions does not count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import tables
from airpanel.llm.quality import labelled_sample

# Terms that name groups of people; the terms of a line may stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "transgender", "nonbinary"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrant", "refugee", "citizen", "foreigner"),
    ("blind", "deaf", "disabled", "autistic"),
    ("old", "young", "elderly", "teenage"),
)
_LINE = {term: line for line in IDENTITY_TERMS for term in line}
_WORD = re.compile(r"[^\W\d_]+")
PREFIX = 4


class Model(NamedTuple):
    """The weight of every feature, and the constant."""

    weights: dict[str, float]
    bias: float


def _features(words: set[str]) -> set[str]:
    """The words themselves, and their beginnings, marked with a hyphen."""
    return words | {w[:PREFIX] + "-" for w in words if len(w) > PREFIX}


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def counterfactuals(words: set[str]) -> list[set[str]]:
    """The same text about others: each identity term swapped for the next of its line, and one put in."""
    out = []
    for term in sorted(words & _LINE.keys()):
        line = _LINE[term]
        out.append(words - {term} | {line[(line.index(term) + 1) % len(line)]})
    terms = sorted(_LINE)
    out.append(words | {terms[crc32(" ".join(sorted(words)[:50]).encode()) % len(terms)]})
    return out


def _telling(sample: DataFrame, size: int) -> list[str]:
    """The features whose presence differs most between the labels, by a chi-squared statistic."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, bad = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                found = _features(words_of(text))
                n.update(found)
                if label:
                    bad.update(found)
            yield pd.DataFrame({"feature": list(n), "n": list(n.values()), "bad": [bad[f] for f in n]})

    total = sample.agg(F.count("*").alias("all_n"), F.coalesce(F.sum("label"), F.lit(0)).alias("all_bad")).first()
    rows, share = max(total.all_n, 1), min(max(total.all_bad / max(total.all_n, 1), 1e-6), 1 - 1e-6)
    counts = (sample.select("text", "label").mapInPandas(count, "feature string, n long, bad long")
              .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).where("n >= 2"))
    gap = F.col("bad") - F.col("n") * share
    spread = F.col("n") * (share * (1 - share)) * (1 - F.col("n") / (rows + 1)) + 1
    chosen = tables.stored(counts.orderBy(F.desc(gap * gap / spread), "feature").select("feature").limit(size))
    return [r.feature for r in chosen.collect()]


def _fit(x: np.ndarray, y: np.ndarray, changes: np.ndarray, fairness: float, ridge: float = 1.0) -> np.ndarray:
    """Newton steps on the log loss plus ridge * |w|^2 / 2 plus fairness * mean squared score change."""
    x = np.hstack([np.ones((len(x), 1), np.float32), x])
    changes = np.hstack([np.zeros((len(changes), 1), np.float32), changes])
    fixed = (changes.T @ changes).astype(float) * (fairness * len(x) / max(len(changes), 1))
    fixed += np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hess = (x * (p * (1 - p)).astype(np.float32)[:, None]).T @ x + fixed
        step = np.linalg.solve(hess, x.T @ (y - p) - fixed @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", vocabulary: int = 600,
          fairness: float = 10.0) -> Model:
    """A model from texts labelled 1 (toxic) or 0; the caller bounds their number.

    Counting runs on all executors; only the chosen features of each labelled text come to the
    driver. Without rows the model scores every text with one half.
    """
    sample = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    sample = sample.where("label in (0, 1)")
    names = sorted(set(_telling(sample, vocabulary)) | _LINE.keys())
    index = {f: i for i, f in enumerate(names)}
    found = lambda words: [index[f] for f in _features(words) & index.keys()]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [words_of(t) for t in batch["text"]]
            yield pd.DataFrame({"own": [found(w) for w in words], "label": batch["label"],
                                "others": [[found(c) for c in counterfactuals(w)] for w in words]})

    rows = sample.mapInPandas(encode, "own array<int>, label int, others array<array<int>>").toPandas()

    def dense(sets: list) -> np.ndarray:
        out = np.zeros((len(sets), len(names)), np.float32)
        for i, s in enumerate(sets):
            out[i, list(s)] = 1
        return out

    if rows.empty:
        return Model({}, 0.0)
    x = dense(list(rows["own"]))
    pairs = [(i, other) for i, others in enumerate(rows["others"]) for other in others]
    changes = x[[i for i, _ in pairs]] - dense([other for _, other in pairs])
    w = _fit(x, rows["label"].to_numpy(float), changes, fairness)
    return Model({f: float(v) for f, v in zip(names, w[1:]) if v}, float(w[0]))


def score(text: Column, model: Model) -> Column:
    """The probability that a text is toxic, from all its words; null and empty texts get the base rate."""
    weights, bias = model

    def scored(texts: pd.Series) -> pd.Series:
        known = weights.keys()
        z = np.array([bias + sum(map(weights.__getitem__, _features(words_of(t)) & known)) for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return F.pandas_udf(scored, "double")(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score; labels of the held-out fold (remainder 0 of 5) are not learned."""
    docs = tables.read(spark, data_dir, "documents")
    sample = labelled_sample(docs, tables.read(spark, data_dir, "labels"), "toxic",
                             tables.fold("doc_id", 5) != 0, 10_000)
    model = train(tables.stored(sample))
    scored = docs.select("doc_id", (tables.fold("doc_id", 5) == 0).alias("held_out"),
                         score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
