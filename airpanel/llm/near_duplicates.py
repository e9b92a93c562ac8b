"""Groups of near-duplicate texts: an exact join on the Jaccard similarity of word n-grams.

A text is the set of its shingles. Two sets that are similar enough share a shingle among their
prefixes, the first few shingles in one common order in which frequent ones come last. Equal sets
are one text; texts with the same prefix and size are one group, and only groups are joined.

The join runs twice. First each group is compared with one leader for each shared shingle, which
already connects large families of copies. Then all groups that share a prefix shingle, but hold texts
not connected yet, are expanded and their texts compared. So no link between two components is missed,
and a family of copies never yields all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import tables
from airpanel.llm.components import components

SLOTS = 1 << 22
SEGMENTS = 128
BINS = 256
MARK_BITS = 512
BROADCAST_ROWS = 200_000
_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio in 64 bits, an odd multiplier with well-spread bits
_SPACE = np.isin(np.arange(256), list(tables.SPACES.encode()))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, n: int = 4) -> np.ndarray:
    """The distinct 64-bit hashes of all runs of ``n`` words, sorted; A-Z count as a-z.

    A shorter text is one shingle, a text without words none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP), dtype=np.uint64)
    chars = data[inside[1:-1]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(first, lengths)
    words = _mix(np.add.reduceat(_BYTE[chars] * powers[place], first))
    count = min(n, len(words))
    out = np.full(len(words) - count + 1, count, np.uint64)
    for i in range(count):
        out = out * _STEP + words[i:len(words) - count + 1 + i]
    return np.unique(_mix(out))


def _texts(batch: pa.RecordBatch, column: int, n: int) -> list[np.ndarray]:
    return [shingles(t, n) for t in batch.column(column).to_pylist()]


def _commonness(source: DataFrame, n: int) -> np.ndarray:
    """For each of SLOTS slots of hashes, how often its shingles occur in all texts, up to 65535 times the unit.

    No shingle is more frequent than its slot, so those in the emptiest slots are surely rare.
    Only counts of slots leave the tasks, so the table has a fixed size however large the corpus is.
    """
    width = SLOTS // SEGMENTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for s in _texts(batch, 0, n):
                np.add.at(seen, s & np.uint64(SLOTS - 1), 1)
        small = np.minimum(seen, 65535).astype(np.uint16)
        yield pa.RecordBatch.from_arrays([pa.array(range(SEGMENTS), pa.int32()),
                                          pa.array([small[i * width:(i + 1) * width].tobytes() for i in range(SEGMENTS)])],
                                         ["segment", "counts"])

    def add(pdf):
        total = np.sum([np.frombuffer(c, np.uint16) for c in pdf["counts"]], axis=0, dtype=np.uint64)
        return pdf.iloc[:1].assign(counts=[total.tobytes()])

    parts = (source.select("text").mapInArrow(count, "segment int, counts binary")
             .groupBy("segment").applyInPandas(add, "segment int, counts binary").collect())
    total = np.zeros(SLOTS, np.uint64)
    for part in parts:
        total[part.segment * width:(part.segment + 1) * width] = np.frombuffer(part.counts, np.uint64)
    unit = max(1, int(total.mean()) >> 8)
    return np.minimum(total // np.uint64(unit), 65535).astype(np.uint16)


def _prefixes(source: DataFrame, levels: np.ndarray, n: int, percent: int) -> DataFrame:
    """Per row: id, size, a hash of the set, its prefix, how its shingles fall into BINS bins, and its mark.

    Bit k of the mark tells whether an odd number of shingles falls into the k-th of MARK_BITS bins, so two
    marks differ in no more bits than the sets have shingles that are not common.
    """
    shared = source.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _texts(batch, 1, n)
            prefixes = []
            for s in sets:
                size = len(s)
                level = shared.value[s & np.uint64(SLOTS - 1)]
                order = np.argsort(level, kind="stable")[:size - (percent * size + 99) // 100 + 1]
                prefixes.append(s[order].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int32()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                 pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array([np.minimum(np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=BINS), 32767)
                           .astype(np.int16) for s in sets], pa.list_(pa.int16())),
                 pa.array([np.packbits(np.bincount((s >> np.uint64(55)).astype(np.int64), minlength=MARK_BITS) & 1)
                           .view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["id", "size", "set_hash", "prefix", "bins", "mark"])

    kind = source.schema["id"].dataType.simpleString()
    return source.select("id", "text").mapInArrow(
        run, f"id {kind}, size int, set_hash binary, prefix array<long>, bins array<short>, mark array<long>")


def _small(df: DataFrame) -> DataFrame:
    """``df``, of a few ids and hashes a row, stored and sent to all executors if it has few rows.

    A larger one is joined by a shuffle.
    """
    df = tables.stored(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _linked(pairs: DataFrame, texts: DataFrame, source: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of texts whose sets are similar enough, from whole sets.

    Only texts in a pair are read out of the scan, and a pair's two sets meet once.
    """
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("t"))
    wanted = _small(_small(sides).join(texts.select("t", "id", "set_hash"), "t"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, data, digest = None, b"", b""
        for batch in batches:
            sets, same = [], []
            for text, wanted_hash in zip(batch.column(4).to_pylist(), batch.column(3).to_pylist()):
                if last is None or text != last:
                    last, data = text, shingles(text, n).tobytes()
                    digest = hashlib.blake2b(data, digest_size=16).digest()
                sets.append(data)
                same.append(digest == wanted_hash)  # else another text under the same id
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())],
                                             ["a", "b", "t", "shingles"]).filter(pa.array(same, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    named = source.withColumnRenamed("id", "doc")
    sets = (named.join(wanted, named["doc"].eqNullSafe(wanted["id"])).select("a", "b", "t", "set_hash", "text")
            .mapInArrow(build, "a long, b long, t long, shingles binary"))
    of = lambda k: F.first(F.when(F.col("t") == F.col(k), F.col("shingles")), ignorenulls=True).alias("set_" + k)
    return tables.stored(sets.groupBy("a", "b").agg(of("a"), of("b")).mapInArrow(compare, "a long, b long"))


def _close(x: str, y: str, percent: int) -> Column:
    """Whether sizes and bins allow the similarity: sets that similar differ in few shingles, so in few per bin."""
    total = F.col(f"{x}.size") + F.col(f"{y}.size")
    apart = F.aggregate(F.zip_with(f"{x}.bins", f"{y}.bins", lambda i, j: F.abs(i - j).cast("int")), F.lit(0), lambda s, d: s + d)
    return apart * (100 + percent) <= total * (100 - percent)


def _unlike(x: str, y: str) -> Column:
    """The number of bits in which two marks differ."""
    return sum((F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(MARK_BITS // 64)), F.lit(0))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id.

    Two texts are linked when at least ``percent`` per cent of their joint n-word shingles are common;
    a component holds all that are linked directly or through others and is named by its smallest id.
    Null texts and texts without words are linked with nothing. Repeated rows are equal texts.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = tables.stored(_prefixes(source, _commonness(source, n), n, percent)
                         .withColumn("row", F.monotonically_increasing_id()))
    filled = rows.where("size > 0")
    texts = tables.stored(filled.groupBy("size", "set_hash").agg(
        F.min(F.struct("row", "id")).alias("r"), F.first(F.xxhash64("prefix")).alias("prefix_hash"),
        F.min("id").alias("smallest_id"), F.count("*").alias("copies"))
        .select(F.col("r.row").alias("t"), F.col("r.id").alias("id"), "size", "set_hash", "prefix_hash", "smallest_id", "copies"))
    groups = texts.groupBy("size", "prefix_hash").agg(F.min("t").alias("g"))
    member = tables.stored(texts.select("t", "size", "prefix_hash").join(groups, ["size", "prefix_hash"]).select("t", "g"))
    leads = member.where("t = g").select("t")
    posted = (filled.select(F.col("row").alias("t"), "size", "prefix").join(leads, "t")
              .select(F.col("t").alias("g"), "size", F.posexplode("prefix").alias("pos", "token")))
    often = posted.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    posted = tables.stored(posted.join(often, "token"))

    # First each group meets one leader per token among groups of about its size: the one whose prefix is
    # made of the most common shingles. Of altered copies, that is the one nearest to all others.
    band = F.log(F.col("size").cast("double")) / float(np.log(100 / percent))
    central = posted.groupBy("g").agg((F.sum(F.log("n")) / F.min("size")).alias("rank"))
    meets = (posted.join(central, "g").select(
        "g", "token", "rank", F.explode(F.array(F.floor(band) * 2, F.floor(band + 0.5) * 2 + 1)).alias("band")))
    first = (meets.groupBy("token", "band").agg(F.max_by("g", F.struct("rank", "g")).alias("a"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    pairs = (meets.join(first, ["token", "band"]).select("a", F.col("g").alias("b"))
             .unionByName(member.select(F.col("g").alias("a"), F.col("t").alias("b"))).where("a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    traits = filled.select(F.col("row").alias("t"), "size", "bins")

    def able(pairs: DataFrame) -> DataFrame:
        """The pairs whose sizes and bins allow the similarity."""
        sides = _small(pairs.select("a", "b", F.explode(F.array("a", "b")).alias("t")))
        of = lambda k: F.first(F.when(F.col("t") == F.col(k), F.struct("size", "bins")), ignorenulls=True).alias("of_" + k)
        return (traits.join(sides, "t").groupBy("a", "b").agg(of("a"), of("b"))
                .where(_close("of_a", "of_b", percent)).select("a", "b"))

    links = _linked(able(pairs), texts, source, n, percent)

    # Then the groups that share a token and are not connected yet.
    found = tables.stored(components(links))
    state = tables.stored(member.join(found, member["t"] == found["node"], "left")
                          .select("t", "g", F.coalesce("component", "t").alias("c")))
    marks = filled.select(F.col("row").alias("t"), "mark")
    span = tables.stored(
        state.join(marks, "t").join(marks.select(F.col("t").alias("g"), F.col("mark").alias("lead_mark")), "g")
        .groupBy("g").agg(F.min("c").alias("low"), F.max("c").alias("high"), F.first("lead_mark").alias("mark"),
                          F.max(_unlike("mark", "lead_mark")).alias("radius")))
    known = posted.drop("n").join(span.select("g", "low", "high"), "g")
    mixed = known.groupBy("token").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l != h").select("token")
    known = known.join(mixed, "token").join(span.select("g", "mark", "radius"), "g")
    x, y = known.alias("x"), known.alias("y")
    # All that a pair has in common comes from its first shared token on, and must make up enough of both sets.
    total = F.col("x.size") + F.col("y.size")
    left = F.least(F.col("x.size") - F.col("x.pos"), F.col("y.size") - F.col("y.pos"))
    # The members of a group lie within its radius around the leader's mark.
    unlike = _unlike("x.mark", "y.mark") - F.col("x.radius") - F.col("y.radius")
    across = (x.join(y, F.col("x.token") == F.col("y.token"))
              .where((left * (100 + percent) >= total * percent) & (F.col("x.g") != F.col("y.g"))
                     & (F.struct("x.size", "x.g") < F.struct("y.size", "y.g"))
                     & (F.col("x.size") * 100 >= F.col("y.size") * percent)
                     & ((F.col("x.low") != F.col("y.high")) | (F.col("x.high") != F.col("y.low")))
                     & (unlike * (100 + percent) <= total * (100 - percent)))
              .select(F.col("x.g").alias("ga"), F.col("y.g").alias("gb")).distinct())
    inside = span.where("low != high").select(F.col("g").alias("ga"), F.col("g").alias("gb"))
    a, b = (state.select(F.col("t").alias(k), F.col("g").alias("g" + k), F.col("c").alias("c" + k)) for k in "ab")
    rest = (across.unionByName(inside).join(a, "ga").join(b, "gb").where("ca != cb and (ga != gb or a < b)").select("a", "b"))
    links = links.unionByName(_linked(able(rest), texts, source, n, percent))

    # Components are named text by text; then each row takes the name of its text.
    total = rows.count()
    placed = tables.stored(texts.join(components(links), F.col("t") == F.col("node"), "left")
                           .select("size", "set_hash", "copies", "smallest_id", F.coalesce("component", "t").alias("c")))
    smallest = placed.groupBy("c").agg(F.min("smallest_id").alias("component_id"), F.count("*").alias("n_texts"))
    named = tables.stored(tables.joined(placed.select("size", "set_hash", "copies", "c"), smallest, ["c"], "n_texts", total)
                          .select("size", "set_hash", "copies", "component_id"))
    whole = (tables.joined(filled.select("id", "size", "set_hash"), named, ["size", "set_hash"], "copies", total)
             .select("id", "size", "component_id"))
    without = rows.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    return whole.unionByName(without).select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicates(tables.read(spark, data_dir, "documents"), n=4, percent=85)


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns included, whose id names their group; rows with one id stay together."""
    groups = near_duplicates(docs, n, percent, id_col, text_col)
    kept = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi")
