"""Shards chosen by a hierarchical weighted hash tree.

A document descends region, rack and shard. At each level every child draws a
hash value for the document, stretched by the child's weight, and the smallest
draw wins. A draw depends only on the document and the child, so a change of one
weight moves documents only to or from that child's subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracerlake.llm.common import documents, numbered, stored

# region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(regions: int = 2, racks: int = 3, shards: int = 4) -> Tree:
    """A tree of equal shards, numbered from 0."""
    return {f"region{r}": {f"rack{r}.{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)}
                           for k in range(racks)} for r in range(regions)}


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own.

    A shard added to an old rack would raise the weights of its rack and region
    and so draw documents to its neighbours too; a region of its own takes
    documents only into the new shard.
    """
    return tree | {f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def _draw(key: str, children: dict[str, float]) -> Column:
    """The name of the child with the smallest weighted draw."""
    draws = []
    for name, weight in children.items():
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(name), F.col(key)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2 ** 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"]


def _level(parent: str, key: str, families: dict[str, dict[str, float]]) -> Column:
    chosen = F.lit(None).cast("string")
    for name, children in families.items():
        chosen = F.when(F.col(parent) == name, _draw(key, children)).otherwise(chosen)
    return chosen


def assign(rows: DataFrame, tree: Tree, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """Add the shard of each row. Rows with equal (or null) keys share a shard; weights must be above 0."""
    racks = {r: {k: sum(s.values()) for k, s in ks.items()} for r, ks in tree.items()}
    regions = {r: sum(ks.values()) for r, ks in racks.items()}
    shards = {k: {str(s): w for s, w in ss.items()} for ks in tree.values() for k, ss in ks.items()}
    return (rows.withColumn("_region", _draw(key, regions))
            .withColumn("_rack", _level("_region", key, racks))
            .withColumn(name, _level("_rack", key, shards).cast("int"))
            .drop("_region", "_rack"))


def shard_documents(docs: DataFrame, tree: Tree, larger: Tree) -> DataFrame:
    """Place documents in shards, with their slot there and their shard in a larger tree.

    A null text has no bytes. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign(assign(rows, tree), larger, name="grown_shard")
    return numbered(stored(placed, "shards"), "shard", ["doc_id", "text_crc32"], "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 equal shards, and where they would be with 25."""
    tree = even_tree()
    return shard_documents(documents(spark, folder), tree, grown(tree, 24)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
