"""Token counts of documents: texts are encoded inside Arrow batches and only lengths come back."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import tables, tokenizer

BATCH_BYTES = 1 << 20
PART_CHARS = 1 << 16


def _balanced(parts: Iterator[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Parts in batches of about BATCH_BYTES of UTF-8, however long the single texts are."""
    batch, size = [], 0
    for row, part in parts:
        batch.append((row, part))
        size += len(part.encode("utf-8", "replace"))
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes (UTF-8), n_tokens and whether they exceed ``limit``.

    A null text counts as empty: 0 bytes, 0 tokens. Rows with equal ids each get their own row;
    other columns of ``docs`` are not read. The path must be readable on every executor.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = tokenizer.load(tokenizer_path)
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            n = [0] * len(texts)
            parts = ((i, p) for i, t in enumerate(texts) for p in enc.parts(t, PART_CHARS))
            for group in _balanced(parts):
                for (i, _), tokens in zip(group, enc.counts([part for _, part in group])):
                    n[i] += tokens
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"),
                         F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                         F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    counted = source.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE vocabulary, with a flag above 1024."""
    return token_counts(tables.read(spark, data_dir, "documents"), tokenizer.default_path("byte_bpe_50k.json"))
