"""Health of the append-only warehouse tables: versions, repeats, counts, nulls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracerlake.operators.versions import latest_per_key
from tracerlake.tables import (ALL_TABLES, HCO_DETAILS, OBSERVATION_HEADERS,
                               PROGRAMS)


def current_observation_headers(headers: DataFrame) -> DataFrame:
    """One current header per (environment, observation): latest ``last_updated``."""
    return latest_per_key(headers.select(*OBSERVATION_HEADERS.names),
                          ["environment", "observation_id"])


def current_hco_details(hco: DataFrame) -> DataFrame:
    """One current organization row per (environment, site)."""
    return latest_per_key(hco.select(*HCO_DETAILS.names), ["environment", "site_id"])


def current_programs(programs: DataFrame) -> DataFrame:
    """One current program row per (environment, program); settles double names."""
    return latest_per_key(programs.select(*PROGRAMS.names), ["environment", "program_id"])


def duplicate_header_rows(headers: DataFrame) -> DataFrame:
    """Observations held more than once, with their distinct versions.

    Exact repeats collapse in a first aggregation on the whole row (nulls
    compare equal there), which combines partially before its shuffle; the
    second aggregation then sees one row per version.
    """
    cols = OBSERVATION_HEADERS.names
    versions = headers.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("environment", "observation_id")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("versions"),
                 F.max("last_updated").alias("latest_update"))
            .where(F.col("rows") > 1))


def environment_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table, environment) for each given warehouse table."""
    parts = [df.groupBy("environment").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "environment", "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, required column): rows holding a null there.

    One pass per table computes every column's null count in a single
    aggregation; tables without required columns are skipped.
    """
    parts = []
    for name, df in tables.items():
        required = ALL_TABLES[name].required
        if not required:
            continue
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in required])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows_null"))
            for c in required])).alias("v")).select("v.*")
        parts.append(stacked.select(F.lit(name).alias("table_name"), "column_name",
                                    "rows_null"))
    return reduce(DataFrame.unionByName, parts).where(F.col("rows_null") > 0)


# SQL restatements (DuckDB dialect) that the tests compare with these queries.

DUPLICATE_HEADER_ROWS_SQL = """
SELECT environment, observation_id, count(*) AS rows,
       count(DISTINCT (tracer_id, observation_id, observation_title, contracted_service,
             survey_team, staff_interviewed, medical_staff_involved, location,
             equipment_observed, unique_identifier, total_completed_observations,
             observation_note, observation_status, department, department_level_2,
             department_level_3, observation_date, last_updated, updated_by_fullname,
             updated_by_email, environment)) AS versions,
       max(last_updated) AS latest_update
FROM observation_headers GROUP BY 1, 2 HAVING count(*) > 1
"""

ENVIRONMENT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, environment, count(*) AS rows FROM {t} GROUP BY 2"
    for t in ("programs", "hco_details", "tracer_details", "observation_summary",
              "observation_headers", "observation_details"))

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, count(*) AS rows_null "
    f"FROM {t.name} WHERE {c} IS NULL HAVING count(*) > 0"
    for t in ALL_TABLES.values() for c in t.required)
