"""How quality filters interact: what each one removes at each step of every order in which they could run.

The filters that a document fails form a mask. A mask settles what happens at every step of every order, so it
is mapped to one wide integer with a field per step, and the integers are added up per part of the corpus.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import tables

FILTERS = "ABCDE"
SHORT, VARIED, CAPITALS, SYMBOLS, REPEATED = (1 << i for i in range(5))
FIELD_BYTES = 8


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(id, part, fails): the filters that each whole text fails, as bits from A on.

    A: under 200 words; B: fewer than half of the words are distinct; C: over 2 % of the code points are capitals
    A-Z; D: holds one of #$%&*|; E: the same text stands under a smaller id. Words are parted by ASCII white
    space. A null text or part counts as empty. A row without an id comes after all others; rows that share id
    and text don't count as copies of each other.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, prints = [], []
            for text in batch.column(2):
                text = text.as_py() or b""
                words = text.split()
                points = len(text.translate(None, bytes(range(0x80, 0xC0))))
                capitals = len(text) - len(text.translate(None, bytes(range(ord("A"), ord("Z") + 1))))
                fails.append(SHORT * (len(words) < 200) + VARIED * (100 * len(set(words)) < 50 * len(words))
                             + CAPITALS * (100 * capitals > 2 * points)
                             + SYMBOLS * (len(text.translate(None, b"#$%&*|")) < len(text)))
                prints.append(hashlib.sha256(text).digest())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(fails, pa.int32()), pa.array(prints, pa.binary())],
                                             ["id", "part", "fails", "print"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         F.col(text_col).cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    judged = tables.stored(source.mapInArrow(judge, f"id {kind}, part string, fails int, print binary"))
    # Joined by id, not by text: a text with many copies is one row here and never a hot key.
    first = (judged.groupBy(F.col("print").alias("first_print")).agg(F.min("id").alias("first_id"))
             .withColumn("first", F.lit(True)))
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("print") == F.col("first_print"))
    repeated = F.when(F.col("first"), 0).otherwise(REPEATED)
    return judged.join(first, same, "left").select("id", "part", (F.col("fails") + repeated).alias("fails"))


@functools.cache
def orders(filters: int) -> np.ndarray:
    """All orders of the filters, one per row."""
    return np.array(list(permutations(range(filters))))


@functools.cache
def step_outcomes(fails: int, filters: int) -> int:
    """The wide integer of a mask: a field for each step of each order, 1 where the document is removed."""
    hit = (fails >> orders(filters)) & 1
    first = hit * (np.cumsum(hit, axis=1) == 1)
    return int.from_bytes(first.astype(f"<u{FIELD_BYTES}").tobytes(), "little")


def _fields(total: int, filters: int) -> np.ndarray:
    shape = orders(filters).shape
    data = total.to_bytes(shape[0] * shape[1] * FIELD_BYTES, "little")
    return np.frombuffer(data, f"<u{FIELD_BYTES}").astype(np.int64).reshape(shape)


def interactions(failures: DataFrame, marks: dict[str, Column], names: str = FILTERS) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter removes and what others removed before it.

    ``failures`` has the columns part and fails (a bit for each letter of ``names``, the first one lowest).
    Returns part, filter_order, step, kept (after the step), removed (by it), redundant (failing its filter but
    removed earlier), unique_fails (failing its filter only), a column ``{mark}_lost`` for each of ``marks``
    (removed rows for which the condition holds) and shapley (removed by the filter, summed over all orders).
    Every part gets all of its rows, zeros included; an empty table gives none.

    Rows are counted per part and mask before the integers are added, so a part of any size arrives as
    at most ``2 ** len(names)`` rows. A field has 64 bits and can't run over into the next.
    """
    n, lost = len(names), [f"{mark}_lost" for mark in marks]
    counts = failures.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(name) for name, c in zip(lost, marks.values())])
    order = orders(n)
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def unpack(table: pa.Table) -> pa.Table:
        masks = table["fails"].to_pylist()
        total = {name: _fields(sum(k * step_outcomes(m, n) for m, k in zip(masks, table[name].to_pylist())), n)
                 for name in ["rows", *lost]}
        removed = total["rows"]
        # Run first, a filter removes all that fail it; run last, only those that no other filter removes.
        failing, alone, share = np.zeros((3, n), np.int64)
        failing[order[:, 0]] = removed[:, 0]
        alone[order[:, -1]] = removed[:, -1]
        np.add.at(share, order, removed)
        values = [sum(table["rows"].to_pylist()) - np.cumsum(removed, axis=1), removed, failing[order] - removed, alone[order],
                  *[total[name] for name in lost], share[order]]
        labels = np.repeat(["".join(names[i] for i in row) for row in order], n)
        steps = np.tile(np.arange(1, n + 1, dtype=np.int32), len(order))
        part = pa.array([table["part"][0].as_py()] * len(steps), pa.string())
        return pa.table([part, pa.array(labels, pa.string()), pa.array(steps), *[pa.array(v.ravel()) for v in values]], columns)

    kinds = ["string", "string", "int", *["long"] * (len(columns) - 3)]
    return counts.groupBy("part").applyInArrow(unpack, ", ".join(f"`{c}` {k}" for c, k in zip(columns, kinds)))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five text filters in all 120 orders per source, with the good and the toxic documents that each step loses."""
    failures = text_failures(tables.read(spark, data_dir, "documents"))
    labels = (tables.read(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    return interactions(failures.join(labels, "id", "left"), {"good": F.col("good"), "toxic": F.col("toxic")})
