"""Compare the summary's observation counts with the loaded headers, and ask for the rest.

Each summary row names a site, a program and a time window. Counting its
observations by joining headers to windows would pair nearly every header with
nearly every window of its tracer. Instead each header's time is first lowered
to the last window bound of its day, or the start of the day, which changes no
comparison with a window. Observations that share their tracers and lowered
times then count together: there are about as many such groups as tracers
times days, however many observations there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = ["updated_from", "updated_end"]


def _after(instant: Column) -> Column:
    """The first microsecond after an instant, so that inclusive ends become exclusive."""
    return F.timestamp_micros(F.unix_micros(instant) + 1)


def compare_with_summary(summary: DataFrame, headers: DataFrame, tracers: DataFrame) -> DataFrame:
    """Each usable summary row with ``loaded``, its distinct loaded observations, and ``short``, what is missing.

    An observation counts for a row if one of its header versions was updated
    within the row's bounds, both inclusive, and used a tracer of the row's
    site and program. Rows without a count or a bound, or whose bounds are
    reversed, are left out; repeated rows stay.
    """
    rows = (summary.where(F.col("observations_found").isNotNull() & (F.col("updated_thru") >= F.col("updated_from")))
            .withColumn("updated_end", _after(F.col("updated_thru"))))
    scope = ["environment", "site_id", "program_id", *WINDOW]
    windows = rows.select(*scope).distinct()

    # The few distinct window bounds of each day, on which header times are lowered.
    bounds = (windows.select("environment", F.explode(F.array(*WINDOW)).alias("bound")).distinct()
              .groupBy("environment", F.to_date("bound").alias("day")).agg(F.collect_list("bound").alias("bounds")))
    versions = (headers.where(F.col("last_updated").isNotNull())
                .select("environment", "observation_id", "tracer_id", "last_updated").distinct()
                .withColumn("day", F.to_date("last_updated")).join(bounds, ["environment", "day"], "left"))
    reached = F.array_max(F.filter("bounds", lambda b: b <= F.col("last_updated")))
    lowered = versions.select("environment", "observation_id", F.struct(
        "tracer_id", F.coalesce(reached, F.col("day").cast("timestamp")).alias("at")).alias("use"))
    groups = (lowered.groupBy("environment", "observation_id").agg(F.array_sort(F.collect_set("use")).alias("uses"))
              .groupBy("environment", "uses").agg(F.count(F.lit(1)).alias("observations")))

    links = tracers.select("environment", "site_id", "program_id", "tracer_id").distinct()
    asked = windows.join(links, ["environment", "site_id", "program_id"])
    used = groups.select("environment", "uses", "observations", F.explode("uses").alias("use")).select(
        "environment", "uses", "observations", "use.*")
    counted = (asked.join(used, ["environment", "tracer_id"])
               .where((F.col("at") >= F.col("updated_from")) & (F.col("at") < F.col("updated_end")))
               .groupBy(*scope, "uses").agg(F.first("observations").alias("observations"))
               .groupBy(*scope).agg(F.sum("observations").alias("loaded")))
    compared = rows.join(counted, scope, "left").withColumn("loaded", F.coalesce("loaded", F.lit(0)))
    return compared.select(*summary.columns, "loaded", F.greatest(
        F.col("observations_found") - F.col("loaded"), F.lit(0)).alias("short"))


def catch_up_requests(comparison: DataFrame) -> DataFrame:
    """One details request per environment and range of days that has rows short of observations.

    ``site_ids`` lists the sites of these rows as a request does, ``missing``
    sums what they are short by.
    """
    def day(name: str) -> Column:
        return F.date_format(name, "yyyy-MM-dd")

    return (comparison.where("short > 0")
            .groupBy("environment", day("updated_from").alias("from_date"), day("updated_thru").alias("thru_date"))
            .agg(F.array_join(F.array_sort(F.collect_set("site_id")).cast("array<string>"), ",").alias("site_ids"),
                 F.sum("short").alias("missing")))


# SQL restatement (DuckDB dialect), for the tests: every header meets every window.
CATCH_UP_REQUESTS_SQL = """
WITH s AS (
  SELECT row_number() OVER () AS n, * FROM observation_summary
  WHERE observations_found IS NOT NULL AND updated_from <= updated_thru),
l AS (
  SELECT s.n, count(DISTINCT h.observation_id) AS loaded
  FROM s JOIN tracer_details t USING (environment, site_id, program_id)
  JOIN observation_headers h ON h.environment = s.environment AND h.tracer_id = t.tracer_id
   AND h.last_updated BETWEEN s.updated_from AND s.updated_thru
  GROUP BY s.n),
short AS (
  SELECT s.*, s.observations_found - coalesce(l.loaded, 0) AS short FROM s LEFT JOIN l USING (n))
SELECT environment, strftime(timezone('UTC', updated_from), '%Y-%m-%d') AS from_date,
       strftime(timezone('UTC', updated_thru), '%Y-%m-%d') AS thru_date,
       array_to_string(list_sort(list(DISTINCT site_id)), ',') AS site_ids,
       CAST(sum(short) AS BIGINT) AS missing
FROM short WHERE short > 0 GROUP BY 1, 2, 3
"""
