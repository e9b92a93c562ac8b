"""URL filtering by dated lists: a capture is judged by the entries that were active when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Places in the bit map of listed hosts: 2 MB.
LIST_BITS = 1 << 24

# Scheme, user information up to the last @, then the host: an IPv6 address in brackets or all up to the port.
AUTHORITY = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#\\]*\]|[^/?#\\:]*)"


def host(url: Column) -> Column:
    """The host of a URL in lower case, without a final dot; null where there is none.

    Only the part before the path is looked at, so URLs with characters that the standard forbids
    have a host too. Like browsers, it takes a backslash for a slash after the host.
    """
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, AUTHORITY, 1)), F.lit(". \t\r\n")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (host, category, valid_from, valid_to) from dated entries (host, category, action, on).

    An ``add`` is valid from its day until the next ``remove`` of the same host and category, and a
    host without one stays listed (valid_to is null). On one day a removal comes last. Repeated
    additions, removals of what is not listed, and rows without a host or a day change nothing.
    """
    dated = (entries.select(F.lower("host").alias("host"), F.coalesce("category", F.lit("")).alias("category"),
                            F.col("on").cast("date").alias("on"), (F.lower("action") == "add").alias("adds"))
             .where("host is not null and on is not null and adds is not null")
             .groupBy("host", "category", "on").agg(F.min("adds").alias("adds")))
    line = Window.partitionBy("host", "category").orderBy("on")
    turns = dated.withColumn("before", F.lag("adds", 1, False).over(line)).where("adds != before")
    return (turns.withColumn("valid_to", F.lead("on").over(line)).where("adds")
            .select("host", "category", F.col("on").alias("valid_from"), "valid_to"))


def possibly_listed(hosts: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of ``hosts`` whose listed_host may be among that of ``entries``; the others surely are not.

    Hosts are hashed to LIST_BITS places of a bit map, whose size doesn't grow with the list. So it can be sent to
    every task, and names above many hosts, such as a whole top-level domain, are dropped before the shuffle.
    """
    place = F.pmod(F.xxhash64("listed_host"), F.lit(LIST_BITS))
    bits = (entries.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (hosts.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("bucket", "bits"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    day_col: str = "fetched_on") -> DataFrame:
    """One row per capture: id, host, day, blocked, listed_host, categories.

    An entry covers its host and all hosts below it. The most specific listed host is reported,
    with all its categories active that day. Captures are first reduced to distinct (host, day)
    pairs, so a host with a large share of the captures is judged once per day and not once per
    capture. A capture without a host or a day is not blocked.
    """
    seen = captures.select(F.col(id_col).alias("id"), host(F.col(url_col)).alias("host"),
                           F.col(day_col).cast("date").alias("day"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    days = seen.where("host is not null and day is not null").select("host", "day").distinct()
    listed = validity(entries).withColumnRenamed("host", "listed_host")
    hits = (possibly_listed(days.withColumn("listed_host", F.explode(above)), listed).join(listed, "listed_host")
            .where("day >= valid_from and (valid_to is null or day < valid_to)")
            .groupBy("host", "day", "listed_host").agg(F.array_sort(F.collect_set("category")).alias("categories"))
            .groupBy("host", "day").agg(F.max_by(F.struct("listed_host", "categories"), F.length("listed_host")).alias("hit")))
    return (seen.join(hits, ["host", "day"], "left")
            .select(F.col("id").alias(id_col), "host", F.col("day").alias(day_col), F.col("hit").isNotNull().alias("blocked"),
                    F.col("hit.listed_host").alias("listed_host"), F.col("hit.categories").alias("categories")))
