"""Exact duplicates of whole texts, found by composable polynomial fingerprints and confirmed by comparison.

A text is hashed in chunks. The fingerprint of two joined parts follows from the parts' own
fingerprints and the length of the second one. So a very long text is dealt out in blocks that many tasks
hash at once: each block's hash is shifted by the bytes that follow it, and the sum is the text's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import tables

CHUNK = 1 << 16
BLOCK = 1 << 20
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1812433253)
COPIES_PER_TASK = 2000


def _powers() -> np.ndarray:
    out = np.ones((CHUNK, 2), np.uint64)
    for i in range(CHUNK - 2, -1, -1):
        out[i] = [int(out[i + 1, k]) * BASES[k] % PRIMES[k] for k in (0, 1)]
    return out


POWERS = _powers()


def chunk_hash(chunk: bytes) -> tuple[int, int]:
    """The polynomial with the chunk's bytes as coefficients, at two bases modulo two primes."""
    sums = (np.frombuffer(chunk, np.uint8).astype(np.uint64) + np.uint64(1)) @ POWERS[CHUNK - len(chunk):]
    return int(sums[0]) % PRIMES[0], int(sums[1]) % PRIMES[1]


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """The hash of two joined parts: the left one is shifted by the length of the right one."""
    return tuple((a * pow(base, right_length, prime) + b) % prime
                 for a, b, base, prime in zip(left, right, BASES, PRIMES))


def polynomial(data: bytes) -> tuple[int, int]:
    """The hash of any number of bytes, combined from those of its chunks."""
    whole = (0, 0)
    for i in range(0, len(data), CHUNK):
        chunk = data[i:i + CHUNK]
        whole = combine(whole, chunk_hash(chunk), len(chunk)) if i else chunk_hash(chunk)
    return whole


def fingerprint(data: bytes) -> int:
    """A 62-bit fingerprint of any number of bytes."""
    high, low = polynomial(data)
    return high << 31 | low


def normalised(text: str | None) -> bytes:
    """The UTF-8 bytes of a text without its ASCII white space; null counts as empty."""
    return (text or "").encode("utf-8", "replace").translate(None, tables.SPACES.encode())


def _same(a: bytes, b: bytes) -> bool:
    """Chunk by chunk, up to the first difference."""
    return len(a) == len(b) and all(a[i:i + CHUNK] == b[i:i + CHUNK] for i in range(0, len(a), CHUNK))


def _digests(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """A row for each text, without a fingerprint where it is longer than a block, and one for each block of these."""
    names = ["id", "row", "n_points", "print", "n_bytes", "text_sha256", "after", "data"]
    for batch in batches:
        texts = [normalised(t) for t in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([fingerprint(t) if len(t) <= block else None for t in texts], pa.int64()),
             pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
             pa.nulls(len(texts), pa.int64()), pa.nulls(len(texts), pa.binary())], names)
        for row, text in zip(batch.column(1), texts):
            for start in range(0, len(text) if len(text) > block else 0, block):
                data = text[start:start + block]
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, batch.column(0).type), pa.array([row.as_py()], pa.int64()), *[pa.nulls(1, pa.int64())] * 3,
                     pa.nulls(1, pa.string()), pa.array([len(text) - start - len(data)], pa.int64()),
                     pa.array([data], pa.binary())], names)


def _shifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each block as part of its text: shifted by the number of bytes after it."""
    for batch in batches:
        sums = [combine(polynomial(data), (0, 0), after)
                for after, data in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1)]],
                                         ["row", "high", "low"])


def _fingerprints(source: DataFrame, block: int) -> DataFrame:
    """(id, row, n_points, print, n_bytes, text_sha256) of every text."""
    kind = source.schema["doc"].dataType.simpleString()
    found = tables.stored(
        source.select(F.col("doc").alias("id"), F.monotonically_increasing_id().alias("row"),
                      F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_points"), "text")
        .mapInArrow(lambda batches: _digests(batches, block), f"id {kind}, row long, n_points long, print long, "
                    "n_bytes long, text_sha256 string, after long, data binary"))
    high, low = (F.sum(name) % prime for name, prime in zip(("high", "low"), PRIMES))
    joined = tables.stored(found.where("after is not null").select("row", "after", "data").repartition("row", "after")
                           .mapInArrow(_shifted, "row long, high long, low long")
                           .groupBy("row").agg((F.shiftleft(high, 31) + low).alias("print")))
    texts = found.where("after is null").drop("after", "data")
    return (texts.where("print is not null")
            .unionByName(texts.where("print is null").drop("print").join(joined, "row")))


def _unequal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints under which two different texts were met; rows come ordered, each run led by its reference."""
    key, first = None, b""
    for batch in batches:
        found = []
        for now, n, part, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4))):
            data = normalised(text)
            if len(data) != n or fingerprint(data) != now:
                continue  # another text under the same document id
            if (now, n, part) != key:
                key, first = (now, n, part), data
            elif not _same(first, data):
                found.append((now, n))
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)],
                                         ["print", "n_bytes"])


def _collisions(docs: DataFrame, digests: DataFrame, total: int) -> DataFrame:
    """(print, n_bytes) of the groups whose texts are not all the same.

    A group is dealt out in parts of about COPIES_PER_TASK rows. Its reference text goes to every
    part, so each text is compared with the same one and no task holds a large group.
    """
    groups = (digests.groupBy("print", "n_bytes").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
              .where("copies > 1").withColumn("parts", F.ceil(F.col("copies") / COPIES_PER_TASK).cast("int")))
    wanted = (tables.joined(digests.select("id", "print", "n_bytes"), groups, ["print", "n_bytes"], "copies", total)
              .select("id", "print", "n_bytes", F.col("id").eqNullSafe(F.col("first")).alias("leads"), "parts")
              .distinct()
              .withColumn("part", F.explode(F.when(F.col("leads"), F.sequence(F.lit(0), F.col("parts") - 1))
                                            .otherwise(F.array(F.pmod(F.xxhash64("id"), "parts").cast("int"))))))
    rows = wanted.join(docs, wanted["id"].eqNullSafe(docs["doc"])).select("print", "n_bytes", "part", "leads", "text")
    return (rows.repartition("print", "n_bytes", "part")
            .sortWithinPartitions("print", "n_bytes", "part", F.desc("leads"))
            .mapInArrow(_unequal, "print long, n_bytes long").distinct())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without ASCII white space; null equals empty. Of
    equal texts the longest original stays, then the smallest id (null last); of repeated rows with
    one id, one row is marked as kept. Only the id and the text of ``docs`` are read. Texts of more than
    ``block`` bytes are hashed by several tasks.
    """
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    digests = _fingerprints(source, block)
    # Where a fingerprint stands for several texts, the SHA-256 tells them apart.
    total = digests.count()
    split = _collisions(source, digests, total).withColumn("several", F.lit(True))
    classed = (digests.join(split, ["print", "n_bytes"], "left")
               .withColumn("text_class", F.when(F.col("several"), F.col("text_sha256")).otherwise("")).drop("several"))
    keys = ["print", "n_bytes", "text_class"]
    keepers = classed.groupBy(*keys).agg(
        F.min(F.struct((-F.col("n_points")).alias("a"), F.col("id").isNull().alias("b"), "id", "row")).alias("keep"),
        F.count("*").alias("group_size"))
    return tables.joined(classed, keepers, keys, "group_size", total).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of exact copies."""
    return exact_duplicates(tables.read(spark, data_dir, "documents"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns included, of which one stays for each distinct text."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("kept_id"), "text_sha256")
    own = F.sha2(F.translate(F.coalesce(F.col(text_col), F.lit("")), tables.SPACES, ""), 256)
    # Whole rows go along as one column, so that no name in ``docs`` can clash.
    rows = docs.select(F.col(id_col).alias("id"), own.alias("own_sha256"), F.struct("*").alias("doc"))
    same = rows["id"].eqNullSafe(kept["kept_id"]) & (rows["own_sha256"] == kept["text_sha256"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "own_sha256"]).select("doc.*")
