"""Readers for the warehouse tables and the landed inputs.

Tables are read with their declared schema, never an inferred one, so a scan
reads only the columns a plan uses and filters reach the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracerlake.tables import ALL_TABLES, OBSERVATION_HEADERS

L, S, TS = T.LongType(), T.StringType(), T.TimestampType()

LANDED_SCHEMAS = {
    "summary_responses": T.StructType([
        T.StructField("response_id", L), T.StructField("snapshot_no", L),
        T.StructField("page_no", L), T.StructField("environment", S),
        T.StructField("received_at", TS), T.StructField("body", S)]),
    "details_responses": T.StructType([
        T.StructField("response_id", L), T.StructField("environment", S),
        T.StructField("received_at", TS), T.StructField("site_ids", S),
        T.StructField("from_date", S), T.StructField("thru_date", S),
        T.StructField("body", S)]),
    "settings_docs": T.StructType([
        T.StructField("doc_id", L), T.StructField("submitted_at", TS),
        T.StructField("body", S)]),
    "function_requests": T.StructType([
        T.StructField("request_id", L), T.StructField("handler", S),
        T.StructField("received_at", TS), T.StructField("body", S)]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> T.StructType:
    if name in ALL_TABLES:
        return ALL_TABLES[name].schema
    return LANDED_SCHEMAS[name]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A warehouse table or landed input stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a CPU-heavy input over at least ``min_partitions`` tasks.

    Landed JSON bodies cost far more to decode than to read, and a small
    landing file is a single split. When the input has fewer splits than
    the session's parallelism it is shuffled round-robin; inputs that
    already span enough splits are left alone.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


class Warehouse:
    """The six tables at one location, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return read_table(self.spark, self.base_dir, name)
        if name in LANDED_SCHEMAS:
            return spread(read_table(self.spark, self.base_dir, name))
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)


def in_env(df: DataFrame, env: str | None) -> DataFrame:
    """Restrict a table to one tenant; ``None`` keeps every tenant."""
    return df if env is None else df.where(F.col("environment") == F.lit(env))


def as_instant(value) -> Column:
    """A timestamp literal for a UTC instant given as datetime or ISO text.

    Text without an offset and naive datetimes are read as UTC.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


class UnboundedScanError(ValueError):
    """A date-bounded read was asked for with no bound and no all-history flag."""


def date_bound_predicate(date_from=None, date_thru=None, *,
                         all_history: bool = False) -> Column | None:
    """The predicate of a bounded header read, on the instant and its day.

    The day predicate lets a day-partitioned table skip whole partitions; the
    instant predicate gives the exact inclusive bounds. Refuses to build an
    unbounded read unless all history is asked for explicitly.
    """
    if date_from is None and date_thru is None:
        if not all_history:
            raise UnboundedScanError(
                "observation headers need a date bound or all_history=True")
        return None
    preds = []
    if date_from is not None:
        lo = as_instant(date_from)
        preds.append(F.col("observation_date") >= lo)
    if date_thru is not None:
        hi = as_instant(date_thru)
        preds.append(F.col("observation_date") <= hi)
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def scan_date_bounded(headers: DataFrame, date_from=None, date_thru=None, *,
                      all_history: bool = False) -> DataFrame:
    """Headers inside an inclusive date bound, all environments, repeats kept.

    On a day-partitioned table (one with ``observation_day``) the same bound
    is also applied to the partition column so whole days are pruned.
    """
    pred = date_bound_predicate(date_from, date_thru, all_history=all_history)
    if pred is None:
        return headers.select(*OBSERVATION_HEADERS.names)
    if "observation_day" in headers.columns:
        if date_from is not None:
            pred = pred & (F.col("observation_day") >= F.to_date(as_instant(date_from)))
        if date_thru is not None:
            pred = pred & (F.col("observation_day") <= F.to_date(as_instant(date_thru)))
    return headers.where(pred).select(*OBSERVATION_HEADERS.names)
