"""Quality scores from compression: text like the good examples shrinks more under their dictionary.

Two zstandard dictionaries are built from pieces of texts labelled good and bad. A text is cut
into pieces, every piece is compressed under both, and the difference of the sizes, divided by
the larger one, tells which examples it resembles. A logistic curve fitted on labelled texts that
built no dictionary turns this into a score from 0 (bad) to 1 (good).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import tables

PIECE = 1024
LEVEL = 3


class Model(NamedTuple):
    """The two dictionaries, and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + PIECE] for i in range(0, len(data), PIECE)]


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary; with too few examples to train on, the examples themselves."""
    try:
        return zstd.train_dictionary(size, pieces, level=LEVEL).as_bytes()
    except zstd.ZstdError:
        return b"".join(pieces)[-size:] or b"no examples"


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstd.ZstdCompressor:
    data = zstd.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstd.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def features(text: str | None, good: bytes, bad: bytes) -> list[float]:
    """What the score is made of: the size difference over the text and in its worst piece, and the
    compressed share of the bytes (repetition shrinks under any dictionary). Empty: all 0."""
    pieces = _pieces(text or "")
    if not pieces:
        return [0.0] * 4
    g = np.array([len(_compressor(good).compress(p)) for p in pieces], float)
    b = np.array([len(_compressor(bad).compress(p)) for p in pieces], float)
    share = g.sum() / sum(map(len, pieces))
    return [(b.sum() - g.sum()) / max(b.sum(), g.sum()), ((b - g) / np.maximum(b, g)).min(), share, share * share]


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, both classes weighing the same."""
    x = np.hstack([np.ones((len(x), 1)), x])
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hess = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hess, x.T @ (share * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          pieces: int = 4000, dictionary_bytes: int = 65536) -> Model:
    """A model from texts labelled 1 (good) and 0 (bad).

    Texts with an odd hash build the dictionaries, from at most ``pieces`` pieces of a kilobyte
    for each label; the others fit the curve. The caller bounds the number of labelled rows. With no
    rows of a label the model still scores, from whatever examples there are.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"),
                           (F.xxhash64(F.col(id_col), F.lit(7)) % 2 == 0).alias("fits")).where("label in (0, 1)")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"piece": [p for t in batch["text"] for p in _pieces(t or "")]}, columns=["piece"])

    def examples(label: int) -> list[bytes]:
        cuts = rows.where(~F.col("fits") & (F.col("label") == label)).mapInPandas(cut, "piece binary")
        chosen = tables.stored(cuts.orderBy(F.xxhash64("piece"), "piece").limit(pieces))
        return [bytes(r.piece) for r in chosen.collect()]

    good, bad = (_dictionary(examples(label), dictionary_bytes) for label in (1, 0))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [features(t, good, bad) for t in batch["text"]], "label": batch["label"]})

    seen = rows.where("fits").mapInPandas(measure, "x array<double>, label int").toPandas()
    if seen.empty:
        return Model(good, bad, (0.0, 10.0, 0.0, 0.0, 0.0))
    weights = _fit(np.array(seen["x"].tolist()), seen["label"].to_numpy(float))
    return Model(good, bad, tuple(map(float, weights)))


def score(text: Column, model: Model) -> Column:
    """The probability that a text is good, for every whole text; null and empty texts get one fixed value."""
    good, bad, weights = model

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        x = np.array([features(t, good, bad) for t in texts]).reshape(-1, 4)
        return pd.Series(1 / (1 + np.exp(-np.clip(weights[0] + x @ np.array(weights[1:]), -30, 30))))

    return scored(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, keep: Column, rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents, chosen by a hash of their id.

    Only (id, label) pairs are broadcast, so their number bounds what is sent.
    """
    chosen = (labels.where(keep & F.col(label_col).isNotNull()).select("doc_id", label_col)
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train_on_folds(spark: SparkSession, docs: DataFrame, data_dir: str, rows: int = 10_000) -> Model:
    """The model from labelled documents outside the held-out fold (remainder 1 of 3)."""
    sample = labelled_sample(docs, tables.read(spark, data_dir, "labels"), "quality",
                             tables.fold("doc_id", 3) != 1, rows)
    return train(tables.stored(sample))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, the predicted label and whether its fold was held out."""
    docs = tables.read(spark, data_dir, "documents")
    model = train_on_folds(spark, docs, data_dir)
    scored = docs.select("doc_id", (tables.fold("doc_id", 3) == 1).alias("held_out"),
                         score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
