"""Fill a new environment from another one, as loads that keep the declared constraints."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracerlake.functions.time import utc_day
from tracerlake.plans.loads import stage
from tracerlake.sinks import batches as B
from tracerlake.sinks import catalog as C
from tracerlake.tables import ALL_TABLES, HEADER_FILL_VALUES, OBSERVATION_HEADERS


def _with_defaults(spark: SparkSession, database: str, name: str, rows: DataFrame, now: dt.datetime) -> DataFrame:
    """The table's columns: those with a declared default take it, the others come from ``rows``."""
    _, defaults = C.constraints(spark, database, name)
    values = {c: F.lit(now) if kind == "now" else F.lit(kind) for c, kind in defaults.items()}
    if name == OBSERVATION_HEADERS.name:
        values |= {c: F.coalesce(c, F.lit(v)) for c, v in HEADER_FILL_VALUES.items()}
    return rows.select(*[values.get(c, F.col(c)).cast(t).alias(c) for c, t in ALL_TABLES[name].columns])


def load_checked(spark: SparkSession, database: str, name: str, rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Load rows into an empty table, refusing every load with a null in a required column.

    A load is the whole table, or one UTC observation day of headers. Columns
    with a declared default take it. All loads are checked before anything is
    written. Returns one row per load: table_name, observation_day, accepted,
    rows_offered, null_rows, null_columns (those that caused a refusal),
    rows_loaded and active_rows.
    """
    offered = _with_defaults(spark, database, name, rows, now)
    day = utc_day(F.col("observation_date")) if name == OBSERVATION_HEADERS.name else F.lit(None).cast("date")
    offered = stage(spark, offered.withColumn("observation_day", day), f"offered-{name}")
    required, _ = C.constraints(spark, database, name)
    broken = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    active = F.col("is_active") if "is_active" in offered.columns else F.lit(False)
    loads = stage(spark, offered.groupBy("observation_day").agg(
        F.count(F.lit(1)).alias("rows_offered"), F.count_if(broken).alias("null_rows"),
        F.array_compact(F.array(*[F.when(F.count_if(F.col(c).isNull()) > 0, F.lit(c)) for c in required]))
        .alias("null_columns"), F.count_if(active).alias("active_rows"))
        .withColumn("accepted", F.col("null_rows") == 0), f"loads-{name}")
    good = F.broadcast(loads.where("accepted").select(F.col("observation_day").alias("good_day")))
    C.load_table(offered.join(good, F.col("observation_day").eqNullSafe(F.col("good_day")), "left_semi"),
                 spark, database, name, B.new_batch())
    return loads.select(F.lit(name).alias("table_name"), "observation_day", "accepted", "rows_offered", "null_rows",
                        "null_columns", *[F.when(F.col("accepted"), F.col(n)).otherwise(0).alias(shown)
                                          for n, shown in (("rows_offered", "rows_loaded"), ("active_rows", "active_rows"))])


def seed_environment(spark: SparkSession, database: str, tables: Mapping[str, DataFrame], source: str,
                     now: dt.datetime) -> DataFrame:
    """Copy one environment's rows of all warehouse tables into a newly provisioned database.

    The new environment is the tenant that the database was provisioned for;
    ``now`` is what creation and update times default to. One row per load, as
    ``load_checked`` returns them.
    """
    return reduce(DataFrame.unionByName, [
        load_checked(spark, database, name, rows.where(F.col("environment") == source), now)
        for name, rows in tables.items()])
