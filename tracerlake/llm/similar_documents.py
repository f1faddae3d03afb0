"""Groups of documents whose shingle sets are similar.

Equal sets are joined first. Of every other set the rarest shingles are its
keys: two similar sets always share one. Sets with a common key and fitting
sizes are compared by bitmap, whose differing bits bound the overlap from above
(large sets also by a longer one), and then exactly, from their texts. Each key first compares its sets with one of them only. Sets of
a key that are still in different groups are dealt into tiles of a bounded number
of sets of about one size, and only tiles of neighbouring sizes are compared, so
pairs appear as rows only once their bitmaps allow a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracerlake.llm.common import ascii_lower, documents, stored, text_slices
from tracerlake.llm.word_runs import run_hashes, split_words

COUNTERS = 1 << 20
BLOCK = 1 << 10
BITMAP_LONGS = 16
TILE = 128


def shingle_sets(texts: list[str], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts are one shingle."""
    words, ends = split_words(texts)
    runs = run_hashes(words, width)
    first = 0
    for end in ends:
        n = end - first
        found = runs[first:end - width + 1] if n >= width else run_hashes(words[first:end], int(n)) + np.uint64(n) if n else runs[:0]
        yield np.unique(found)
        first = end


def packed(found: np.ndarray) -> bytes:
    """The upper 40 bits of sorted shingle hashes, five bytes each.

    Two sets of a thousand shingles seem to share one more than they do once in a million times.
    """
    upper = np.unique(found >> np.uint64(24)).astype("<u8")
    return upper.view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def shared_shingles(left: bytes, right: bytes) -> int:
    """How many shingles two packed sets have in common."""
    both = np.zeros(((len(left) + len(right)) // 5, 8), np.uint8)
    both[:, :5] = np.frombuffer(left + right, np.uint8).reshape(-1, 5)
    hashes = np.sort(both.view("<u8").ravel(), kind="stable")
    return int(np.count_nonzero(hashes[1:] == hashes[:-1]))


def parities(found: np.ndarray, size: int) -> bytes:
    """A bitmap of ``size`` bits, a power of two: whether an odd number of shingles falls on each."""
    return np.packbits((np.bincount((found >> np.uint64(40)).astype(np.int64) % size, minlength=size) % 2).astype(np.uint8)).tobytes()


def differing(left: bytes, right: bytes) -> int:
    """At least so many shingles are in one of two sets only. The longer bitmap is folded to the shorter one's size."""
    x, y = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum(dtype=np.int64))


def summarised(rows: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Each document's set size and a hash of its set, and about how often each shingle occurs.

    Shingles are counted in a fixed number of hashed counters.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in text_slices(batches):
            sets = list(shingle_sets(batch["text"].tolist(), width))
            for found in sets:
                np.add.at(total, (found % np.uint64(COUNTERS)).astype(np.int64), 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(s) for s in sets],
                                "copy": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "block": None, "counts": None})
        blocks = [b.tobytes() for b in total.reshape(-1, BLOCK)]
        yield pd.DataFrame({"doc_id": None, "n": None, "copy": None, "block": range(len(blocks)), "counts": blocks})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
        return pd.DataFrame({"block": rows["block"][:1], "counts": [total.tobytes()]})

    both = stored(rows.mapInPandas(summarise, "doc_id long, n long, copy binary, block int, counts binary"), "members")
    blocks = (both.where("block IS NOT NULL").select("block", "counts").groupBy("block")
              .applyInPandas(add, "block int, counts binary").collect())
    counts = np.concatenate([np.frombuffer(b["counts"], np.int64) for b in sorted(blocks)] or [np.zeros(COUNTERS, np.int64)])
    return both.where("block IS NULL").select("doc_id", "n", "copy"), counts


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id. ``links`` has columns a and b."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("group")), "groups")
    while True:
        near = both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("group").alias("near"))
        lower = labels.join(near, "a").select("a", "group", F.least("group", "near").alias("low"))
        jump = labels.select(F.col("a").alias("low"), F.col("group").alias("next"))
        moved = stored(lower.join(jump, "low", "left").select(
            "a", F.coalesce(F.least("low", "next"), "low").alias("new"), "group"), "groups")
        labels = moved.select("a", F.col("new").alias("group"))
        if moved.where("new < group").isEmpty():
            return labels


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document its set size and the smallest doc_id it reaches by links.

    Two documents link if ``100 * shared >= percent * united`` shingles. Texts
    without words (or null) link with nothing. A null doc_id gives a null group.
    """
    rows = docs.select(F.col("doc_id").cast("long"), ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))

    members, often_counted = summarised(rows, width)
    firsts = stored(members.where("n > 0").groupBy("copy").agg(F.min("doc_id").alias("id")), "firsts")
    counts = docs.sparkSession.sparkContext.broadcast(often_counted)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            out = []
            for id_, found in zip(batch["id"], shingle_sets(batch["text"].tolist(), width)):
                n = len(found)
                often = counts.value[(found % np.uint64(COUNTERS)).astype(np.int64)]
                keys = found[np.lexsort((found, often))][:n - -(-percent * n // 100) + 1]
                bits = np.frombuffer(parities(found, 64 * BITMAP_LONGS), np.int64)
                wide = parities(found, 2 << n.bit_length()) if n > 64 * BITMAP_LONGS else None
                out.append((id_, n, keys.view(np.int64), bits, wide))
            yield pd.DataFrame(out, columns=["id", "n", "keys", "bits", "wide"])

    # Copies are left out after the description, which is much smaller to move than their texts.
    sets = stored(rows.select(F.col("doc_id").alias("id"), "text").mapInPandas(
        describe, "id long, n long, keys array<long>, bits array<long>, wide binary").join(
        firsts.select("id").hint("merge"), "id", "left_semi"), "sets")
    same_key = Window.partitionBy("key")
    keys = stored(sets.select("id", "n", F.explode("keys").alias("key")).select(
        "key", "id", "n", F.count("*").over(same_key).alias("_n"),
        F.min(F.struct("id", "n")).over(same_key).alias("first")).where("_n > 1"), "keys")

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            sets = list(shingle_sets(batch["text"].tolist(), width))
            yield pd.DataFrame({"id": batch["doc_id"], "n": [len(s) for s in sets], "shingles": [packed(s) for s in sets]})

    def fits(a: Column, b: Column) -> Column:
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    def may_link(n: Column, x: Column, m: Column, y: Column) -> Column:
        """Whether two bitmaps leave room for the wanted share: shared / (n + m - shared) >= percent / 100."""
        differ = reduce(add, [F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(BITMAP_LONGS)])
        return (100 + percent) * (n + m - differ) >= 2 * percent * (n + m)

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose shingles really overlap enough."""
        def wide_side(name: str) -> DataFrame:
            return sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("wide").alias(f"x_{name}")).hint("merge")

        def not_far(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                differ = np.array([differing(x, y) if x and y else 0 for x, y in zip(batch["x_a"], batch["x_b"])], np.int64)
                total = batch["n_a"] + batch["n_b"]
                yield batch.loc[(100 + percent) * (total - differ) >= 2 * percent * total, ["a", "b"]]

        near = stored(pairs.distinct().join(wide_side("a"), "a").join(wide_side("b"), "b").mapInPandas(
            not_far, "a long, b long").distinct(), "near-pairs")
        named = stored(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "named")
        wanted = stored(rows.join(named, "doc_id", "left_semi").mapInPandas(
            whole_sets, "id long, n long, shingles binary"), "shingles")

        def side(name: str) -> DataFrame:
            return wanted.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"x_{name}")).hint("merge")

        def overlapping(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                shared = np.array([shared_shingles(x, y) for x, y in zip(batch["x_a"], batch["x_b"])], np.int64)
                yield batch.loc[(100 + percent) * shared >= percent * (batch["n_a"] + batch["n_b"]), ["a", "b"]]
        return near.join(side("a"), "a").join(side("b"), "b").mapInPandas(overlapping, "a long, b long")

    # One row per set, too many for the driver to broadcast.
    bits = sets.select("id", "n", "bits").hint("merge")
    stars = (keys.where((F.col("id") != F.col("first.id")) & fits(F.col("n"), F.col("first.n")))
             .select(F.col("first.id").alias("a"), F.col("id").alias("b")).distinct()
             .join(bits.toDF("a", "n", "x"), "a").join(bits.toDF("b", "m", "y"), "b")
             .where(may_link(F.col("n"), F.col("x"), F.col("m"), F.col("y"))).select("a", "b"))
    stars = stored(linked(stars), "links")
    groups = components(stars)
    # The first set of a key is compared with all its others already.
    placed = keys.where((F.col("_n") > 2) & (F.struct("id", "n") != F.col("first"))).select("key", "id").join(groups.withColumnRenamed("a", "id"), "id", "left").withColumn(
        "group", F.coalesce("group", "id"))
    open_keys = placed.groupBy("key").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("_n")).where("low < high")
    # Sets of fitting sizes are at most one band apart.
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(101 / percent))
    tiles = stored(placed.join(open_keys.select("key", "_n"), "key").join(bits, "id")
                   .groupBy("key", band.alias("band"), F.pmod(F.xxhash64("id"), F.ceil(F.col("_n") / TILE)).alias("tile"))
                   .agg(F.collect_list(F.struct("id", "n", "group", "bits")).alias("sets")), "tiles")
    side = [F.struct("band", "tile").alias("place"), F.col("sets.id").alias("id"), F.col("sets.n").alias("n"),
            F.col("sets.group").alias("group"), F.flatten("sets.bits").alias("bits")]
    left, right = (tiles.select("key", F.struct(*side).alias(name)) for name in ("left", "right"))
    near_bands = F.abs(F.col("left.place.band") - F.col("right.place.band")) <= 1
    cells = left.join(right, "key").where(near_bands & (F.col("left.place") <= F.col("right.place")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for id_a, n_a, group_a, bits_a, id_b, n_b, group_b, bits_b in batch.itertuples(index=False):
                n, m = n_a[:, None], n_b[None, :]
                open_ = (group_a[:, None] != group_b[None, :]) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
                x, y = np.nonzero(open_)
                if not len(x):
                    continue
                differ = np.bitwise_count(bits_a.reshape(-1, BITMAP_LONGS).view(np.uint64)[x]
                                          ^ bits_b.reshape(-1, BITMAP_LONGS).view(np.uint64)[y]).sum(axis=1, dtype=np.int64)
                total = n_a[x] + n_b[y]
                near = (100 + percent) * (total - differ) >= 2 * percent * total
                found.append(np.stack([id_a[x[near]], id_b[y[near]]], axis=1))
            pairs = np.concatenate(found)
            yield pd.DataFrame({"a": pairs.min(axis=1), "b": pairs.max(axis=1)})

    columns = [F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("left", "right") for c in ("id", "n", "group", "bits")]
    rest = linked(cells.select(*columns).mapInPandas(compare, "a long, b long"))
    groups = components(stars.union(rest)).withColumnRenamed("a", "id")
    named = firsts.join(groups, "id", "left").select("copy", F.coalesce("group", "id").alias("group"))
    return members.join(named, "copy", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("group", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Documents without those similar to one of lower doc_id; rows without an id stay."""
    others = similar_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(documents(spark, folder), width=4, percent=85)
