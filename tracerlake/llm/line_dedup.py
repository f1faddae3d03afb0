"""Removal of lines that many documents share.

Line hashes are kept in sorted runs. Each batch of documents anti-joins the
lines already known to be frequent, counts the rest and adds them as a new run.
Whenever a level holds ``fanout`` runs they are merged into one run of the next
level, and lines that reached the limit move to the frequent lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracerlake.llm.common import WHITE_SPACE, ascii_lower, documents, row_key, stored


def line_hashes(text: Column) -> Column:
    """One hash per line: stripped, A-Z in lower case; null for a line without characters."""
    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(key != "", F.xxhash64(key))
    return F.transform(F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n"), hashed)


def _merged(runs: list[DataFrame]) -> DataFrame:
    rows = reduce(DataFrame.unionByName, runs)
    return rows.groupBy("line").agg(F.sum("n").alias("n"))


def frequent_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4, fanout: int = 2) -> DataFrame:
    """Hashes of the lines found in at least ``min_docs`` documents."""
    levels: list[list[DataFrame]] = [[]]
    frequent: list[DataFrame] = []

    def add(run: DataFrame, level: int) -> None:
        if level == len(levels):
            levels.append([])
        levels[level].append(stored(run.sortWithinPartitions("line"), "line-run"))
        if len(levels[level]) == fanout:
            merged = stored(_merged(levels[level]), "line-merge")
            levels[level] = []
            frequent.append(merged.where(F.col("n") >= min_docs).select("line"))
            add(merged.where(F.col("n") < min_docs), level + 1)

    for batch in range(batches):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        lines = part.select(F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line")).where("line is not null")
        counts = lines.groupBy("line").agg(F.count("*").alias("n"))
        for known in frequent:
            counts = counts.join(known, "line", "left_anti")
        add(counts, 0)
    left = [run for level in levels for run in level]
    last = _merged(left).where(F.col("n") >= min_docs).select("line")
    return stored(reduce(DataFrame.unionByName, frequent, last), "frequent-lines")


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them share.

    Keeps every column and row; adds ``n_lines`` and ``n_dropped``. A null text
    counts as one empty line and becomes an empty text. Lines without visible
    characters always stay.
    """
    frequent = frequent_lines(docs, min_docs)
    found = (docs.select(row_key().alias("_row"), F.posexplode(line_hashes(F.col("text"))).alias("_at", "line"))
             .where("line is not null").join(frequent, "line")
             .groupBy("_row").agg(F.collect_set("_at").alias("_drop")))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return (docs.withColumn("_row", row_key()).join(found, "_row", "left")
            .withColumn("_lines", lines)
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("_keep", F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1),
                                                F.coalesce("_drop", F.array().cast("array<int>"))))
            .withColumn("n_dropped", F.col("n_lines") - F.size("_keep"))
            .withColumn("text", F.when(F.col("n_dropped") == 0, F.coalesce("text", F.lit(""))).otherwise(
                F.array_join(F.transform("_keep", lambda i: F.col("_lines")[i]), "\n")))
            .drop("_row", "_drop", "_lines", "_keep"))


def documents_without_frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many are shared by ten documents or more, and a hash of the rest."""
    docs = documents(spark, folder).select("doc_id", "text")
    return drop_frequent_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
