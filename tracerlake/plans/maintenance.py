"""Table maintenance: header retention, day-partitioned layout, clustered rewrites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracerlake.functions.time import utc_day
from tracerlake.plans.loads import stage
from tracerlake.sinks import batches as B
from tracerlake.sinks import catalog as C
from tracerlake.tables import OBSERVATION_HEADERS

MIN_RETENTION_DAYS, MAX_RETENTION_DAYS = 1, 365


class RetentionError(ValueError):
    """A retention period outside 1 to 365 days."""


def expire_header_days(spark: SparkSession, database: str, days: int,
                       as_of: dt.datetime) -> DataFrame:
    """Drop header day partitions on or before date(as_of) minus ``days``.

    All expired days disappear for readers in one statement; later and
    future-dated days stay. An ``as_of`` without a time zone is UTC. The period is checked before anything changes,
    and the rows removed are counted before the drop from the expiring
    partitions alone. Returns (environment, observation_day, rows_removed);
    a second run with the same parameters removes nothing.
    """
    if not isinstance(days, int) or not MIN_RETENTION_DAYS <= days <= MAX_RETENTION_DAYS:
        raise RetentionError(
            f"retention must be {MIN_RETENTION_DAYS} to {MAX_RETENTION_DAYS} days, not {days}")
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    cutoff = as_of.astimezone(dt.timezone.utc).date() - dt.timedelta(days=days)
    table = spark.table(C.qualified(database, OBSERVATION_HEADERS.name))
    removed = (table.where(F.col("observation_day") <= F.lit(cutoff))
               .groupBy("environment", "observation_day")
               .agg(F.count(F.lit(1)).alias("rows_removed")))
    # Counted before the partitions go; the result is small (one row per day).
    report = removed.collect()
    name = OBSERVATION_HEADERS.name
    B.commit(spark, database, {}, B.live_pieces(spark, database, name).where(F.col("observation_day") <= F.lit(cutoff)))
    C.drop_partitions(spark, database, name, [
        p for p in C.partitions(spark, database, name) if p["observation_day"] <= cutoff.isoformat()])
    return spark.createDataFrame(
        [tuple(r) for r in report],
        "environment string, observation_day date, rows_removed bigint")


APPENDED = ("observation_headers", "observation_details")
PARTITION = ["environment", "observation_day"]


def _rewrite_partitions(spark: SparkSession, database: str, chosen: DataFrame, distinct: bool) -> dict[str, int]:
    """Replace chosen partitions by one batch each; ``chosen`` has table_name, environment and observation_day.

    New files are complete before readers switch to them, all at once. Returns
    the new batch of each table that was rewritten.
    """
    chosen = F.broadcast(chosen.select("table_name", *PARTITION))
    added, written = {}, {}
    for name in APPENDED:
        rows = spark.table(C.qualified(database, name))
        day = F.col("t.observation_day") if "observation_day" in rows.columns else F.lit(None).cast("date")
        own = rows.alias("t").join(chosen.where(F.col("table_name") == name).alias("c"), (
            F.col("t.environment").eqNullSafe(F.col("c.environment")) & day.eqNullSafe(F.col("c.observation_day"))), "left_semi")
        own = C.declared(own, name)
        batch = B.new_batch()
        added[name] = C.write_batch(own.distinct() if distinct else own, spark, database, name, batch)
        if added[name]:
            written[name] = batch
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("table_name", *PARTITION)]
    replaced = B.live_pieces(spark, database, *APPENDED).alias("p").join(chosen.alias("c"), same, "left_semi")
    if written:
        B.commit(spark, database, added, replaced)
    return written


def merge_load_batches(spark: SparkSession, database: str) -> DataFrame:
    """Merge the batches of every header and answer partition that has several.

    A partition is an environment and day of headers, or an environment of
    answers. Rows stay as they are, repeats included; partitions with one batch
    aren't touched. Readers see each row exactly as often as stored throughout,
    and a stop before the end changes nothing. Returns table_name, environment,
    observation_day, batches (how many were merged) and rows per merged partition.
    """
    crowded = stage(spark, B.live_pieces(spark, database, *APPENDED).groupBy("table_name", *PARTITION)
                    .agg(F.count(F.lit(1)).alias("batches")).where("batches > 1"), "crowded-partitions")
    counts = spark.createDataFrame([], "table_name string, environment string, observation_day date, rows long")
    for name, batch in _rewrite_partitions(spark, database, crowded, distinct=False).items():
        rows = spark.table(C.qualified(database, name)).where(F.col(B.LOAD_BATCH) == batch)
        if "observation_day" not in rows.columns:
            rows = rows.withColumn("observation_day", F.lit(None).cast("date"))
        counts = counts.unionByName(rows.groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("rows"))
                                    .withColumn("table_name", F.lit(name)))
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("table_name", *PARTITION)]
    return crowded.alias("c").join(counts.alias("n"), same).select(
        "c.table_name", "c.environment", "c.observation_day", "c.batches", "n.rows")


def remove_repeated_rows(spark: SparkSession, database: str) -> DataFrame:
    """Keep one of the header and answer rows that are equal in every column.

    Only partitions that hold repeats are rewritten, and readers switch to the
    new files at once. Rows that differ anywhere stay. Returns table_name,
    environment, observation_id, rows_removed and rows_kept per observation
    that lost rows; a second run removes nothing.
    """
    found = []
    for name in APPENDED:
        rows = C.declared(spark.table(C.qualified(database, name)), name)
        repeated = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        day = utc_day(F.col("observation_date")) if "observation_date" in rows.columns else F.lit(None).cast("date")
        found.append(repeated.select(F.lit(name).alias("table_name"), "environment", day.alias("observation_day"),
                                     "observation_id", (F.col("n") - 1).alias("removed")))
    repeats = stage(spark, found[0].unionByName(found[1]), "repeated-rows")
    _rewrite_partitions(spark, database, repeats.select("table_name", *PARTITION).distinct(), distinct=True)
    key = ["table_name", "environment", "observation_id"]
    removed = repeats.groupBy(*key).agg(F.sum("removed").alias("rows_removed"))
    kept = [spark.table(C.qualified(database, name)).select(F.lit(name).alias("table_name"), *key[1:]) for name in APPENDED]
    return (kept[0].unionByName(kept[1]).join(removed, key).groupBy(*key, "rows_removed")
            .agg(F.count(F.lit(1)).alias("rows_kept")))


def write_day_partitioned(headers: DataFrame, path: str) -> None:
    """Write headers partitioned by environment and UTC observation day.

    Rows are range-partitioned on (environment, day, last_updated): a day
    lands in one or a few tasks, a very large day is split by time rather
    than sent to a single task, and files come out sorted by the cluster
    keys. Timestamps are stored as microsecond instants (see ``session``).
    """
    rows = headers.select(*OBSERVATION_HEADERS.names).withColumn(
        "observation_day", utc_day(F.col("observation_date")))
    (rows.repartitionByRange("environment", "observation_day", "last_updated")
     .sortWithinPartitions("environment", "observation_day", "last_updated")
     .write.mode("errorifexists").partitionBy("environment", "observation_day")
     .parquet(path))


def day_partition_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows and distinct observations per written (environment, day) partition."""
    return (spark.read.parquet(path)
            .groupBy("environment", "observation_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("observation_id").alias("observations")))


def clustered_rewrite(spark: SparkSession, database: str, name: str, keys: list[str],
                      versions_root: str) -> DataFrame:
    """Rewrite a table sorted by its cluster keys and return it read back."""
    C.rewrite_clustered(spark, database, name, keys, versions_root)
    return C.declared(spark.table(C.qualified(database, name)), name)


# SQL restatement (DuckDB dialect) of the day-partition report, for the tests:
# the written partitions hold exactly the input rows.
HEADER_DAY_PARTITIONS_SQL = """
SELECT environment, CAST(timezone('UTC', observation_date) AS DATE) AS observation_day,
       count(*) AS rows, count(DISTINCT observation_id) AS observations
FROM observation_headers GROUP BY 1, 2
"""
