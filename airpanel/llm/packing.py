"""Packing token pieces into sequences of a fixed length with a grouping genetic algorithm.

Documents are cut into pieces that fit a sequence. Pieces are dealt into shards of a few thousand,
and for each shard several islands evolve packings: crossover puts whole well-filled sequences of one
parent into the other, drops the sequences that hold the same pieces, lets the displaced pieces take the
place of shorter ones, and fits what is then displaced where it leaves the least room. Between epochs every
island receives the elite of its neighbour.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpanel.llm import tables, tokenizer
from airpanel.llm.token_counts import PART_CHARS

SHARD_PIECES = 4000
PIECE_FIELDS = "id, row, piece, start, length, ids"


def cut(length: int, room: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: all are full but the first, which takes the rest."""
    first = length % room or min(length, room)
    return [(0, first)] + [(s, room) for s in range(first, length, room)]


def pieces(docs: DataFrame, tokenizer_path: str, room: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece: id, row, piece, start, length, ids (the token ids themselves)."""
    source = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                         F.col(text_col).alias("text"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = tokenizer.load(tokenizer_path)
        for batch in batches:
            of, out, ids = [], [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                own = [*(enc.ids(p) for p in enc.parts(text or "", PART_CHARS)), np.array([end_id], np.uint32)]
                for n, (start, length) in enumerate(cut(sum(map(len, own)), room)):
                    of.append(i)
                    out.append((n, start, length))
                ids += own
            columns = [pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 3
            # The pieces of a document follow each other without gaps, so their lengths alone divide the ids.
            ends = np.cumsum([0, *(length for _, _, length in out)])
            tokens = pa.array(np.concatenate(ids).astype(np.int32) if ids else [], pa.int32())
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens))
            yield pa.RecordBatch.from_arrays([c.take(pa.array(of, pa.int64())) for c in batch.columns[:2]] + columns,
                                             PIECE_FIELDS.split(", "))

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(tokenize, f"id {kind}, row long, piece long, start long, length long, ids array<int>")


class _Room:
    """Sequences by free room; the fullest one that still takes a piece is found through a bit mask."""

    def __init__(self, size: int):
        self.size, self.levels, self.mask = size, [[] for _ in range(size + 1)], 0

    def add(self, sequence: list[int], free: int) -> None:
        self.levels[free].append(sequence)
        self.mask |= 1 << free

    def fit(self, items: list[int], lengths: list[int]) -> None:
        """Best fit, longest piece first."""
        levels = self.levels
        for item in sorted(items, key=lengths.__getitem__, reverse=True):
            need = lengths[item]
            above = self.mask >> need
            if above:
                free = need + (above & -above).bit_length() - 1
                sequence = levels[free].pop()
                if not levels[free]:
                    self.mask ^= 1 << free
            else:
                free, sequence = self.size, []
            sequence.append(item)
            self.add(sequence, free - need)

    def exchange(self, items: list[int], lengths: list[int]) -> list[int]:
        """Put longer ones of ``items`` in the place of shorter pieces that leave room beside them.

        Returns the items that are then without a sequence: as many as before, but shorter and so easier to fit.
        """
        loose = sorted((lengths[i], i) for i in items)
        for free in range(1, self.size):
            sequences, self.levels[free] = self.levels[free], []
            self.mask &= ~(1 << free)
            for sequence in sequences:
                left = free
                for place, item in enumerate(sequence):
                    at = bisect_left(loose, (lengths[item] + left + 1,)) - 1
                    if at >= 0 and loose[at][0] > lengths[item]:
                        length, sequence[place] = loose.pop(at)
                        insort(loose, (lengths[item], item))
                        left -= length - lengths[item]
                self.add(sequence, left)
        return [item for _, item in loose]

    def all(self) -> list[list[int]]:
        return [s for level in self.levels for s in level]


def _pack(items: list[int], lengths: list[int], size: int) -> list[list[int]]:
    room = _Room(size)
    room.fit(items, lengths)
    return room.all()


def cross(one: list[list[int]], other: list[list[int]], lengths: list[int], size: int, rng: random.Random) -> list[list[int]]:
    """``one`` with some of the best-filled sequences of ``other`` put in whole."""
    fills = [sum(map(lengths.__getitem__, s)) for s in other]
    line = sorted(fills, reverse=True)[len(fills) // 2]
    gift = [s for s, f in zip(other, fills) if f >= line and rng.random() < 0.3]
    given = {i for s in gift for i in s}
    room, displaced = _Room(size), []
    for s in one:
        if given.isdisjoint(s):
            free = size - sum(map(lengths.__getitem__, s))
            if free and rng.random() < 0.2:  # badly filled sequences are worth breaking up
                displaced += s
            else:
                room.add(list(s), free)
        else:
            displaced += [i for i in s if i not in given]
    for s in gift:
        room.add(list(s), size - sum(map(lengths.__getitem__, s)))
    room.fit(room.exchange(displaced, lengths), lengths)
    return room.all()


def _cost(packing: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences are better, then more unequal ones, since almost empty ones can soon be saved."""
    return len(packing), -sum(sum(map(lengths.__getitem__, s)) ** 2 for s in packing)


def evolve(lengths: list[int], elites: list[list[list[int]]], size: int, children: int, seed: int) -> list[list[int]]:
    """The best packing after ``children`` crossovers among a few packings, ``elites`` included."""
    rng, items = random.Random(seed), list(range(len(lengths)))
    fewest = -(-sum(lengths) // size)
    herd = list(elites) or [_pack(items, lengths, size)]
    if min(map(len, herd)) > fewest:
        for _ in range(4 - len(herd)):  # the others start from pieces packed in two random halves
            rng.shuffle(items)
            room = _Room(size)
            room.fit(items[::2], lengths)
            room.fit(items[1::2], lengths)
            herd.append(room.all())
    ranked = sorted(((_cost(p, lengths), k, p) for k, p in enumerate(herd)), key=lambda r: r[:2])
    for k in range(children):
        if ranked[0][0][0] <= fewest:
            break
        one, other = rng.sample(ranked, 2)
        child = cross(*((one[2], other[2]) if rng.random() < 0.5 else (other[2], one[2])), lengths, size, rng)
        ranked = sorted([*ranked, (_cost(child, lengths), len(herd) + k, child)], key=lambda r: r[:2])[:len(ranked)]
    return ranked[0][2]


def _epoch(islands: DataFrame, size: int, children: int) -> DataFrame:
    """Evolve every (shard, island) row from the packings it was given; a packing is the sequence of each piece."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = []
            for row in batch.itertuples():
                lengths, elites = [int(x) for x in row.lengths], []
                for elite in row.elites:
                    packing: dict[int, list[int]] = {}
                    for item, sequence in enumerate(elite):
                        packing.setdefault(int(sequence), []).append(item)
                    elites.append(list(packing.values()))
                found = evolve(lengths, elites, size, children, int(row.shard) * 31 + int(row.island))
                place = np.zeros(len(lengths), np.int32)
                for n, sequence in enumerate(found):
                    place[sequence] = n
                best.append((row.shard, row.island, len(found), place))
            yield pd.DataFrame(best, columns=["shard", "island", "n", "place"])

    return islands.mapInPandas(run, "shard long, island int, n int, place array<int>")


def pack(docs: DataFrame, tokenizer_path: str, room: int = 1024, end_id: int = 2, islands: int = 2, epochs: int = 2,
         children: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, row, piece, start, length, ids, sequence_id, offset.

    Every document, null and empty texts included, ends with ``end_id`` and is packed whole; only
    those longer than ``room`` are cut. Rows with equal ids are separate documents, which ``row`` tells
    apart. Sequences have no gaps: the ``ids`` of their pieces, in order of ``offset``, are the sequence.
    A shard holds about SHARD_PIECES pieces, whatever the number of documents; token ids stay out of
    the shards and are joined to the places found.
    """
    found = tables.stored(pieces(docs, tokenizer_path, room, end_id, id_col, text_col))
    full, part = found.where(F.col("length") == room), found.where(F.col("length") < room)
    count = max(1, -(-part.count() // SHARD_PIECES))
    shards = tables.stored(
        part.groupBy(F.pmod(F.xxhash64("row", "piece"), F.lit(count)).alias("shard"))
        .agg(F.array_sort(F.collect_list(F.struct("row", "piece", "length"))).alias("pieces")))
    lengths = shards.select("shard", F.col("pieces.length").alias("lengths"))
    none = F.array().cast("array<array<int>>")
    state = lengths.select("*", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), none.alias("elites"))
    for epoch in range(epochs):
        elites = tables.stored(_epoch(state.repartition(min(count * islands, 10_000), "shard", "island"), room, children))
        ring = elites.select("shard", "island", "place").unionByName(elites.select(
            "shard", ((F.col("island") + 1) % islands).alias("island"), "place"))
        state = (ring.groupBy("shard", "island").agg(F.collect_list("place").alias("elites")).join(lengths, "shard"))
    best = elites.groupBy("shard").agg(F.min_by("place", F.struct("n", "island")).alias("place"))
    placed = (shards.join(best, "shard")
              .select("shard", F.explode(F.arrays_zip("pieces", "place")).alias("p"))
              .select("shard", F.col("p.place").alias("place"), "p.pieces.*"))
    line = Window.partitionBy("shard", "place").orderBy("row", "piece").rowsBetween(Window.unboundedPreceding, 0)
    places = placed.select("row", "piece", F.shiftleft("shard", 32).bitwiseOR(F.col("place").cast("long")).alias("sequence_id"),
                           (F.sum("length").over(line) - F.col("length")).alias("offset"))
    packed = part.join(places, ["row", "piece"])
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                        F.lit(0).cast("long").alias("offset"))
    columns = [F.col("id").alias(id_col), "row", F.col("piece").cast("int").alias("piece"), "start", "length", "ids",
               "sequence_id", "offset"]
    return packed.select(*columns).unionByName(alone.select(*columns))


def ids_crc32(ids: Column) -> Column:
    """The CRC-32 of token ids as little-endian 32-bit integers."""
    def digest(pieces: pd.Series) -> pd.Series:
        return pd.Series([crc32(np.asarray(p, "<i4").tobytes()) for p in pieces], dtype="int64")

    return F.pandas_udf(digest, "long")(ids)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens of the 50k byte-level BPE vocabulary, ids as checksums."""
    packed = pack(tables.read(spark, data_dir, "documents"), tokenizer.default_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "row", "piece", "start", "length", ids_crc32(F.col("ids")).alias("ids_crc32"),
                         "sequence_id", "offset")
