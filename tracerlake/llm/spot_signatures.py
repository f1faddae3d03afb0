"""Document fingerprints from spot signatures.

Wherever a common word (an anchor) occurs, the next content words form a chain;
anchor and chain make a signature. Running text is full of anchors, lists and
menus are not, so signatures follow the prose of a document. Two fingerprints
are compared by the Jaccard similarity of their signatures, unless their sizes
alone rule out the wanted similarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracerlake.llm.common import documents, words

# Common words of English, French, German and Spanish.
ANCHORS = ["the", "of", "and", "to", "in", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on",
           "le", "la", "les", "de", "des", "et", "un", "une", "du", "en", "que", "qui", "dans", "pour", "au",
           "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "nicht", "auf",
           "el", "los", "las", "y", "una", "por", "con", "para", "del", "se"]


def signatures(text: Column, chain: int = 2, reach: int = 6) -> Column:
    """The distinct signature hashes of a text, sorted.

    A chain is the first ``chain`` content words among the ``reach`` words after
    an anchor. Where no anchor is within ``reach`` words, words chosen by their
    hash take its place, so other languages and lists are covered as well. A text
    without either has a chain at every word; a text without words has none.
    """
    tokens = words(F.lower(text))

    def spots(ws: Column) -> Column:
        def chosen(i: Column) -> Column:
            near = F.slice(ws, F.greatest(i - reach, F.lit(1)), 2 * reach + 1)
            return F.get(ws, i - 1).isin(ANCHORS) | (
                (F.pmod(F.xxhash64(F.get(ws, i - 1)), F.lit(4)) == 0) & ~F.exists(near, lambda w: w.isin(ANCHORS)))

        every = F.sequence(F.lit(1), F.size(ws))
        return F.transform(F.array(F.filter(every, chosen)), lambda some: chains(
            ws, F.when(F.size(some) > 0, some).otherwise(every)))[0]

    def chains(ws: Column, places: Column) -> Column:
        found = F.transform(places, lambda i: F.xxhash64(F.get(ws, i - 1), F.slice(
            F.filter(F.slice(ws, i + 1, reach), lambda w: ~w.isin(ANCHORS)), 1, chain)))
        return F.when(F.size(ws) == 0, F.array().cast("array<bigint>")).otherwise(F.array_sort(F.array_distinct(found)))

    # A one-element transform binds the words once.
    return F.transform(F.array(tokens), spots)[0]


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty ones are alike."""
    shared = F.size(F.array_intersect(left, right))
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).otherwise(
        shared / (F.size(left) + F.size(right) - shared))


def written(found: Column) -> Column:
    """A fingerprint as text: its signatures in hexadecimal."""
    return F.array_join(F.transform(found, lambda s: F.hex(s)), " ")


def _bucket(bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most doc_id, by binary search."""
    table = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    steps = F.sequence(F.lit(1), F.lit(len(bounds).bit_length()))
    start = F.struct(F.lit(0).alias("low"), F.lit(len(bounds)).alias("high"))

    def halve(s: Column, _: Column) -> Column:
        middle = F.shiftright(s["low"] + s["high"], 1)
        above = (s["low"] < s["high"]) & (F.get(table, middle) <= F.col("doc_id"))
        return F.struct(F.when(above, middle + 1).otherwise(s["low"]).alias("low"),
                        F.when(above, s["high"]).otherwise(F.least(middle, s["high"])).alias("high"))
    return F.aggregate(steps, start, halve)["low"]


def with_next(docs: DataFrame, rows_per_bucket: int = 1000, most_buckets: int = 5000) -> DataFrame:
    """Add ``next_text``, the text of the document with the next lower id (after the lowest: the highest).

    Ids are cut into ranges of about equal size. The highest document of each
    range is also sent to the range above, where it follows the last one.
    """
    rows = docs.count()
    n = min(most_buckets, math.ceil(rows / rows_per_bucket))
    cuts = [i / n for i in range(1, n)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", cuts, 10 * most_buckets)).first()[0])) if cuts else []
    ranged = docs.withColumn("_range", _bucket(bounds) if bounds else F.lit(0))
    # One row per range.
    tops = sorted((r["_range"], r["top"]) for r in ranged.groupBy("_range").agg(F.max("doc_id").alias("top")).collect())
    above = [tops[(i + 1) % len(tops)][0] for i in range(len(tops))]
    sent = docs.sparkSession.createDataFrame([(top, up) for (_, top), up in zip(tops, above)],
                                             "doc_id long, _up int")
    copies = ranged.join(F.broadcast(sent), "doc_id").withColumn("_range", F.col("_up")).drop("_up")
    order = Window.partitionBy("_range").orderBy("_copy", F.desc("doc_id"))
    return (ranged.withColumn("_copy", F.lit(0)).unionByName(copies.withColumn("_copy", F.lit(1)))
            .withColumn("next_text", F.lead("text").over(order)).where("_copy = 0").drop("_range", "_copy"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, of an edited form of each, and their likeness.

    The edited form has its last third replaced by the start of the next document.
    """
    docs = documents(spark, folder).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - third).cast("int")),
                      F.substring("next_text", F.lit(1), third))
    return (with_next(docs).withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    signatures(F.col("text")).alias("own"), signatures(F.col("edited")).alias("changed"),
                    signatures(F.col("next_text")).alias("following"))
            .select("doc_id", "n_chars", "edited_sha256", written(F.col("own")).alias("fingerprint"),
                    written(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next")))
