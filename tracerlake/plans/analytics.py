"""Analytics over answers, headers and tracers.

All aggregations are keyed by environment, so tenants never mix. Answers are
pre-aggregated per observation before they meet headers, and observations
reach sites and programs through signatures (``operators.reach``), so no
answer row is copied per site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracerlake.functions.compliance import applicable_parts, pooled_rate
from tracerlake.functions.text import folded
from tracerlake.functions.time import utc_day, utc_month, whole_days_between
from tracerlake.operators.links import tracer_programs, tracer_sites
from tracerlake.operators.reach import reach_aggregate
from tracerlake.plans.reports import HLL_LG_K

TOP_TRACERS = 20
# Hash buckets for the first stage of per-environment top-k ranking.
TOP_K_BUCKETS = 64
#: Answers under tracers listed at more sites than this are summed for many sites at once.
WIDE_SITES = 100
# percentile_approx accuracy: rank error at most 1/accuracy of the count.
PERCENTILE_ACCURACY = 10_000


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("compliance_rate",
                         pooled_rate(F.col("numerator_sum"), F.col("denominator_sum")))


def _sums():
    return [F.sum("app_row").cast("bigint").alias("applicable_rows"),
            F.coalesce(F.sum("app_num"), F.lit(0)).cast("bigint").alias("numerator_sum"),
            F.coalesce(F.sum("app_den"), F.lit(0)).cast("bigint").alias("denominator_sum")]


def question_compliance(details: DataFrame) -> DataFrame:
    """Per (environment, question): all rows, applicable rows and the pooled rate."""
    d = (details.where(F.col("question_id").isNotNull())
         .select("environment", "question_id", *applicable_parts()))
    out = d.groupBy("environment", "question_id").agg(
        F.count(F.lit(1)).alias("rows"), *_sums())
    return _with_rate(out)


def observation_compliance(details: DataFrame) -> DataFrame:
    """Per (environment, observation): distinct questions and the pooled rate."""
    d = details.select("environment", "observation_id", "question_id", *applicable_parts())
    out = d.groupBy("environment", "observation_id").agg(
        F.countDistinct("question_id").alias("questions"), *_sums())
    return _with_rate(out)


def _applicable_per_observation(details: DataFrame) -> DataFrame:
    """Applicable answer sums per (environment, observation), one row each."""
    return (details.select("environment", "observation_id", *applicable_parts())
            .where(F.col("app_row") == 1)
            .groupBy("environment", "observation_id")
            .agg(F.sum("app_num").cast("bigint").alias("numerator_sum"),
                 F.sum("app_den").cast("bigint").alias("denominator_sum")))


def site_compliance(details: DataFrame, headers: DataFrame, tracers: DataFrame) -> DataFrame:
    """Per (environment, site): pooled rate of applicable answers reaching it.

    Each applicable answer counts once at each site of its observation; an
    observation's sites are the union over its header rows' tracers.
    """
    out = reach_aggregate(
        headers.select("environment", "observation_id", "tracer_id"),
        tracer_sites(tracers),
        scope=["environment"], unit=["observation_id"], member_cols=["tracer_id"],
        link_on=["tracer_id"], targets=["site_id"],
        measures=_applicable_per_observation(details),
        sums=["numerator_sum", "denominator_sum"])
    return _with_rate(out).select("environment", "site_id", "observations",
                                  "numerator_sum", "denominator_sum", "compliance_rate")


def shared_totals(wide: DataFrame, sums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Totals per question that sites have in common, and which site has which.

    wide: distinct (environment, tracers, site_id). Sites with equal tracer sets
    share their totals under the smallest of their ids, ``base``. Returns
    (environment, site_id, base) and (environment, base, question_id, base_num,
    base_den, place), where place counts questions from the most points lost.
    """
    sets = wide.groupBy("environment", "site_id").agg(F.array_sort(F.collect_set("tracers")).alias("wide"))
    bases = sets.groupBy("environment", "wide").agg(F.min("site_id").alias("base"))
    most = Window.partitionBy("environment", "base").orderBy(F.col("base_num") - F.col("base_den"), "question_id")
    totals = (bases.select("environment", "base", F.explode("wide").alias("tracers"))
              .join(sums, ["environment", "tracers"])
              .groupBy("environment", "base", "question_id")
              .agg(F.sum("num").alias("base_num"), F.sum("den").alias("base_den"))
              .withColumn("place", F.row_number().over(most)))
    return sets.join(bases, ["environment", "wide"]).select("environment", "site_id", "base"), totals


def site_weakest_questions(details: DataFrame, headers: DataFrame, tracers: DataFrame, top: int = 5,
                           wide_sites: int = WIDE_SITES) -> DataFrame:
    """Per (environment, site): the ``top`` questions that lose it the most points.

    Answers reach sites as in ``site_compliance``. Points lost are what the
    numerators lack to the denominators; ties go to the smaller question_id,
    and questions that lose nothing are left out.

    Answers are summed per question and tracer set of their observation. Sets
    that reach more than ``wide_sites`` sites are summed once for all sites
    that have the same ones. Only questions with other answers at a site are
    added up there; of the rest, its best are the first of the shared totals.
    """
    answers = (details.select("environment", "observation_id", "question_id", *applicable_parts())
               .where((F.col("app_row") == 1) & F.col("question_id").isNotNull()))
    observed = (headers.where(F.col("tracer_id").isNotNull()).groupBy("environment", "observation_id")
                .agg(F.array_sort(F.collect_set("tracer_id")).alias("tracers")))
    sums = (answers.join(observed, ["environment", "observation_id"])
            .groupBy("environment", "tracers", "question_id")
            .agg(F.sum("app_num").alias("num"), F.sum("app_den").alias("den")))
    by_set, by_site = ["environment", "tracers"], ["environment", "site_id"]
    reached = (observed.select(*by_set).distinct().withColumn("tracer_id", F.explode("tracers"))
               .join(tracer_sites(tracers), ["environment", "tracer_id"])
               .select(*by_set, "site_id").distinct())
    wide = reached.groupBy(*by_set).agg(F.count("*").alias("_n")).where(F.col("_n") > wide_sites).drop("_n")
    placed, shared = shared_totals(reached.join(wide, by_set, "left_semi"), sums)

    own = (reached.join(wide, by_set, "left_anti").join(sums, by_set)
           .repartition(*by_site).groupBy(*by_site, "question_id")
           .agg(F.sum("num").alias("num"), F.sum("den").alias("den")))
    num, den = (F.col(c) + F.coalesce(f"base_{c}", F.lit(0)) for c in ("num", "den"))
    added = (own.join(placed, by_site, "full").join(shared, ["environment", "base", "question_id"], "left")
             .withColumns({"num": num, "den": den}))
    sites = added.groupBy(*by_site, "base").agg(
        F.collect_list(F.when(F.col("den") > F.col("num"), F.struct(
            (F.col("num") - F.col("den")).alias("order"), "question_id", "num", "den"))).alias("own"),
        F.collect_list("place").alias("taken"))
    # The first places of the shared totals that none of the site's own questions takes.
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("taken") + top), "taken"), 1, top)
    first = F.slice(F.array_sort("own"), 1, top)
    rest = (sites.where("base IS NOT NULL").select(*by_site, "base", F.explode(free).alias("place"))
            .join(shared, ["environment", "base", "place"])
            .select(*by_site, "question_id", F.col("base_num").alias("num"), F.col("base_den").alias("den")))
    best = (sites.select(*by_site, F.explode(first).alias("q")).select(*by_site, "q.question_id", "q.num", "q.den")
            .union(rest).withColumnsRenamed({"num": "numerator_sum", "den": "denominator_sum"}))
    most = Window.partitionBy(*by_site).orderBy(F.desc("points_lost"), "question_id")
    ranked = (_with_rate(best).withColumn("points_lost", F.col("denominator_sum") - F.col("numerator_sum"))
              .where("points_lost > 0").withColumn("question_rank", F.row_number().over(most))
              .where(F.col("question_rank") <= top))
    return ranked.select("environment", "site_id", "question_rank", "question_id", "numerator_sum",
                         "denominator_sum", "points_lost", "compliance_rate")


def _header_months(headers: DataFrame) -> DataFrame:
    return headers.select("environment", "observation_id", "tracer_id",
                          utc_month(F.col("observation_date")).alias("month"))


def program_monthly_observations(headers: DataFrame, tracers: DataFrame) -> DataFrame:
    """Per (environment, program, month): observations and header rows.

    A header reaches the programs its tracer is listed under.
    """
    return reach_aggregate(
        _header_months(headers).withColumn("header_rows", F.lit(1)), tracer_programs(tracers),
        scope=["environment"], unit=["observation_id"],
        member_cols=["tracer_id", "month"], link_on=["tracer_id"],
        targets=["program_id", "month"], member_sums=["header_rows"])


def program_monthly_compliance(details: DataFrame, headers: DataFrame,
                               tracers: DataFrame) -> DataFrame:
    """Per (environment, program, month): pooled rate of applicable answers.

    Each applicable answer counts once per distinct (program, month) of its
    observation's header rows in the same environment.
    """
    out = reach_aggregate(
        _header_months(headers), tracer_programs(tracers),
        scope=["environment"], unit=["observation_id"],
        member_cols=["tracer_id", "month"], link_on=["tracer_id"],
        targets=["program_id", "month"],
        measures=_applicable_per_observation(details),
        sums=["numerator_sum", "denominator_sum"])
    return _with_rate(out).select("environment", "program_id", "month", "observations",
                                  "numerator_sum", "denominator_sum", "compliance_rate")


def observation_rate_quantiles(details: DataFrame, headers: DataFrame,
                               tracers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of observation rates per program.

    Rates are per observation; an observation belongs to the programs of its
    header rows' tracers. Percentile sketches merge across partitions.
    """
    rates = (observation_compliance(details)
             .where(F.col("compliance_rate").isNotNull())
             .select("environment", "observation_id", "compliance_rate"))
    obs_programs = (headers.select("environment", "observation_id", "tracer_id").distinct()
                    .join(tracer_programs(tracers), ["environment", "tracer_id"])
                    .select("environment", "observation_id", "program_id").distinct())
    q = F.percentile_approx("compliance_rate", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (obs_programs.join(rates, ["environment", "observation_id"])
            .groupBy("environment", "program_id")
            .agg(F.count(F.lit(1)).alias("observations"), q.alias("q"))
            .select("environment", "program_id", "observations",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def daily_observation_counts(headers: DataFrame) -> DataFrame:
    """Per (environment, UTC day): header rows, distinct observations and tracers."""
    return (headers.select("environment", "observation_id", "tracer_id",
                           utc_day(F.col("observation_date")).alias("observation_day"))
            .groupBy("environment", "observation_day")
            .agg(F.count(F.lit(1)).alias("header_rows"),
                 F.countDistinct("observation_id").alias("observations"),
                 F.countDistinct("tracer_id").alias("tracers")))


def daily_distinct_observations_approx(headers: DataFrame) -> DataFrame:
    """Per (environment, UTC day): exact rows, HyperLogLog distinct counts."""
    return (headers.select("environment", "observation_id", "tracer_id",
                           utc_day(F.col("observation_date")).alias("observation_day"))
            .groupBy("environment", "observation_day")
            .agg(F.count(F.lit(1)).alias("header_rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("observation_id", HLL_LG_K))
                 .cast("double").alias("approx_observations"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("tracer_id", HLL_LG_K))
                 .cast("double").alias("approx_tracers")))


def response_distribution(details: DataFrame) -> DataFrame:
    """Per (question, normalised response) over all tenants: rows and observations."""
    return (details.where(F.col("question_id").isNotNull())
            .select("question_id", "observation_id",
                    folded(F.col("question_response")).alias("response"))
            .groupBy("question_id", "response")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("observation_id").alias("observations")))


def header_lateness_profile(headers: DataFrame) -> DataFrame:
    """Per (environment, whole days between observation and record): counts."""
    return (headers.where(F.col("last_updated").isNotNull())
            .select("environment", "observation_id",
                    whole_days_between(F.col("last_updated"), F.col("observation_date"))
                    .alias("lag_days"))
            .groupBy("environment", "lag_days")
            .agg(F.count(F.lit(1)).alias("header_rows"),
                 F.countDistinct("observation_id").alias("observations")))


def orphan_answers(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Answers whose observation has no header in the same environment.

    Answers combine per observation first; the anti join then meets one row
    per observation on each side.
    """
    per_obs = (details.groupBy("environment", "observation_id")
               .agg(F.count(F.lit(1)).alias("answer_rows"),
                    F.countDistinct("question_id").alias("questions")))
    known = headers.select("environment", "observation_id").distinct()
    return per_obs.join(known, ["environment", "observation_id"], "left_anti")


def tracer_observation_counts(headers: DataFrame, tracers: DataFrame) -> DataFrame:
    """Per (environment, tracer) of the headers: counts, date span, known flag."""
    per = (headers.groupBy("environment", "tracer_id")
           .agg(F.count(F.lit(1)).alias("header_rows"),
                F.countDistinct("observation_id").alias("observations"),
                F.min("observation_date").alias("earliest_observation"),
                F.max("observation_date").alias("latest_observation")))
    known = (tracers.select("environment", "tracer_id").distinct()
             .withColumn("known", F.lit(True)))
    return (per.join(known, ["environment", "tracer_id"], "left")
            .select("environment", "tracer_id", "header_rows", "observations",
                    "earliest_observation", "latest_observation",
                    F.coalesce("known", F.lit(False)).alias("known")))


def unknown_tracer_headers(headers: DataFrame, tracers: DataFrame) -> DataFrame:
    """Header groups naming a tracer the tracer table lacks in that environment."""
    per = (headers.groupBy("environment", "tracer_id")
           .agg(F.count(F.lit(1)).alias("header_rows"),
                F.countDistinct("observation_id").alias("observations"),
                F.min("observation_date").alias("first_observation")))
    known = tracers.select("environment", "tracer_id").distinct()
    return per.join(known, ["environment", "tracer_id"], "left_anti")


def top_tracers(headers: DataFrame, k: int = TOP_TRACERS) -> DataFrame:
    """The ``k`` tracers with most distinct observations per environment.

    Ties go to the smaller tracer id. Ranking runs in two stages so no task
    ever holds all tracers of an environment: the top ``k`` within each hash
    bucket of tracers, then the top ``k`` among those candidates.
    """
    per = (headers.groupBy("environment", "tracer_id")
           .agg(F.countDistinct("observation_id").alias("observations")))
    order = [F.col("observations").desc(), F.col("tracer_id").asc()]
    bucket = F.pmod(F.xxhash64("tracer_id"), F.lit(TOP_K_BUCKETS))
    stage1 = (per.withColumn("bucket", bucket)
              .withColumn("r", F.row_number().over(
                  Window.partitionBy("environment", "bucket").orderBy(*order)))
              .where(F.col("r") <= k).drop("r", "bucket"))
    return (stage1.withColumn("tracer_rank", F.row_number().over(
                Window.partitionBy("environment").orderBy(*order)))
            .where(F.col("tracer_rank") <= k)
            .select("environment", F.col("tracer_rank").cast("int").alias("tracer_rank"),
                    "tracer_id", "observations"))


def program_name_conflicts(programs: DataFrame, summary: DataFrame) -> DataFrame:
    """Names per source for program ids with several distinct names in a tenant."""
    names = (programs.select("environment", "program_id", "program_name",
                             F.lit("programs").alias("source"))
             .unionByName(summary.select("environment", "program_id", "program_name",
                                         F.lit("summary").alias("source")))
             .where(F.col("program_name").isNotNull() & F.col("program_id").isNotNull()))
    per_name = (names.groupBy("environment", "program_id", "source", "program_name")
                .agg(F.count(F.lit(1)).alias("rows")))
    conflicted = (per_name.groupBy("environment", "program_id")
                  .agg(F.countDistinct("program_name").alias("n"))
                  .where(F.col("n") > 1).drop("n"))
    return (per_name.join(conflicted, ["environment", "program_id"], "left_semi")
            .select("environment", "program_id", "source", "program_name", "rows"))


def program_license_counts(summary: DataFrame) -> DataFrame:
    """Per (environment, program) of the summary: license states by row."""
    lic = F.col("has_active_license")
    return (summary.groupBy("environment", "program_id")
            .agg(F.countDistinct("site_id").alias("sites"),
                 F.count(F.when(lic, 1)).alias("licensed"),
                 F.count(F.when(~lic, 1)).alias("inactive"),
                 F.count(F.when(lic.isNull(), 1)).alias("unknown"),
                 F.count(F.lit(1)).alias("rows")))


def near_published_tracers(tracers: DataFrame) -> DataFrame:
    """Statuses that miss 'Published' only by case or surrounding white space."""
    return (tracers.where((F.col("tracer_status") != F.lit("Published"))
                          & (folded(F.col("tracer_status")) == F.lit("published")))
            .groupBy("environment", "tracer_status")
            .agg(F.count(F.lit(1)).alias("tracer_rows"),
                 F.countDistinct("tracer_id").alias("tracers"),
                 F.countDistinct("site_id").alias("sites")))


def summary_tracer_coverage(summary: DataFrame, tracers: DataFrame) -> DataFrame:
    """Site-program pairs of either table, with presence flags and tracer counts."""
    keys = ["environment", "site_id", "program_id"]
    s = (summary.where(F.col("site_id").isNotNull() & F.col("program_id").isNotNull())
         .select(*keys).distinct().withColumn("in_summary", F.lit(True)))
    t = (tracers.where(F.col("site_id").isNotNull() & F.col("program_id").isNotNull())
         .groupBy(*keys).agg(F.countDistinct("tracer_id").alias("tracers"))
         .withColumn("in_tracers", F.lit(True)))
    return (s.join(t, keys, "full")
            .select(*keys,
                    F.coalesce("in_summary", F.lit(False)).alias("in_summary"),
                    F.coalesce("in_tracers", F.lit(False)).alias("in_tracers"),
                    F.coalesce("tracers", F.lit(0)).cast("bigint").alias("tracers")))



# SQL restatements (DuckDB dialect) of each query, row by row, for the tests.

_APPLICABLE = ("is_not_applicable = FALSE AND numerator IS NOT NULL "
               "AND denominator IS NOT NULL AND denominator > 0")
_TRACER_SITES = "(SELECT DISTINCT environment, tracer_id, site_id FROM tracer_details)"
_TRACER_PROGRAMS = "(SELECT DISTINCT environment, tracer_id, program_id FROM tracer_details)"
_UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"
_UTC_MONTH = "CAST(date_trunc('month', timezone('UTC', {c})) AS DATE)"

QUESTION_COMPLIANCE_SQL = f"""
SELECT environment, question_id, count(*) AS rows,
       count(*) FILTER (WHERE {_APPLICABLE}) AS applicable_rows,
       coalesce(sum(numerator) FILTER (WHERE {_APPLICABLE}), 0) AS numerator_sum,
       coalesce(sum(denominator) FILTER (WHERE {_APPLICABLE}), 0) AS denominator_sum,
       CASE WHEN coalesce(sum(denominator) FILTER (WHERE {_APPLICABLE}), 0) <> 0
            THEN CAST(sum(numerator) FILTER (WHERE {_APPLICABLE}) AS DOUBLE)
                 / sum(denominator) FILTER (WHERE {_APPLICABLE}) END AS compliance_rate
FROM observation_details WHERE question_id IS NOT NULL
GROUP BY environment, question_id
"""

OBSERVATION_COMPLIANCE_SQL = f"""
SELECT environment, observation_id, count(DISTINCT question_id) AS questions,
       count(*) FILTER (WHERE {_APPLICABLE}) AS applicable_rows,
       coalesce(sum(numerator) FILTER (WHERE {_APPLICABLE}), 0) AS numerator_sum,
       coalesce(sum(denominator) FILTER (WHERE {_APPLICABLE}), 0) AS denominator_sum,
       CASE WHEN coalesce(sum(denominator) FILTER (WHERE {_APPLICABLE}), 0) <> 0
            THEN CAST(sum(numerator) FILTER (WHERE {_APPLICABLE}) AS DOUBLE)
                 / sum(denominator) FILTER (WHERE {_APPLICABLE}) END AS compliance_rate
FROM observation_details
GROUP BY environment, observation_id
"""

SITE_COMPLIANCE_SQL = f"""
WITH obs_sites AS (
  SELECT DISTINCT h.environment, h.observation_id, ts.site_id
  FROM observation_headers h
  JOIN {_TRACER_SITES} ts ON ts.environment = h.environment AND ts.tracer_id = h.tracer_id)
SELECT d.environment, os.site_id, count(DISTINCT d.observation_id) AS observations,
       sum(d.numerator) AS numerator_sum, sum(d.denominator) AS denominator_sum,
       CAST(sum(d.numerator) AS DOUBLE) / sum(d.denominator) AS compliance_rate
FROM observation_details d
JOIN obs_sites os ON os.environment = d.environment AND os.observation_id = d.observation_id
WHERE d.is_not_applicable = FALSE AND d.numerator IS NOT NULL
  AND d.denominator IS NOT NULL AND d.denominator > 0
GROUP BY d.environment, os.site_id
"""

SITE_WEAKEST_QUESTIONS_SQL = f"""
WITH obs_sites AS (
  SELECT DISTINCT h.environment, h.observation_id, ts.site_id
  FROM observation_headers h
  JOIN {_TRACER_SITES} ts ON ts.environment = h.environment AND ts.tracer_id = h.tracer_id),
totals AS (
  SELECT d.environment, os.site_id, d.question_id, CAST(sum(d.numerator) AS BIGINT) AS numerator_sum,
         CAST(sum(d.denominator) AS BIGINT) AS denominator_sum
  FROM observation_details d
  JOIN obs_sites os ON os.environment = d.environment AND os.observation_id = d.observation_id
  WHERE d.is_not_applicable = FALSE AND d.numerator IS NOT NULL AND d.denominator > 0
    AND d.question_id IS NOT NULL
  GROUP BY ALL)
SELECT environment, site_id,
       row_number() OVER (PARTITION BY environment, site_id
                          ORDER BY denominator_sum - numerator_sum DESC, question_id) AS question_rank,
       question_id, numerator_sum, denominator_sum, denominator_sum - numerator_sum AS points_lost,
       CAST(numerator_sum AS DOUBLE) / denominator_sum AS compliance_rate
FROM totals WHERE denominator_sum > numerator_sum QUALIFY question_rank <= 5
"""

PROGRAM_MONTHLY_OBSERVATIONS_SQL = f"""
SELECT h.environment, tp.program_id, {_UTC_MONTH.format(c='h.observation_date')} AS month,
       count(DISTINCT h.observation_id) AS observations, count(*) AS header_rows
FROM observation_headers h
JOIN {_TRACER_PROGRAMS} tp ON tp.environment = h.environment AND tp.tracer_id = h.tracer_id
GROUP BY 1, 2, 3
"""

PROGRAM_MONTHLY_COMPLIANCE_SQL = f"""
WITH obs_pm AS (
  SELECT DISTINCT h.environment, h.observation_id, tp.program_id,
         {_UTC_MONTH.format(c='h.observation_date')} AS month
  FROM observation_headers h
  JOIN {_TRACER_PROGRAMS} tp ON tp.environment = h.environment AND tp.tracer_id = h.tracer_id),
  d AS (SELECT * FROM observation_details WHERE {_APPLICABLE})
SELECT d.environment, o.program_id, o.month, count(DISTINCT d.observation_id) AS observations,
       sum(d.numerator) AS numerator_sum, sum(d.denominator) AS denominator_sum,
       CAST(sum(d.numerator) AS DOUBLE) / sum(d.denominator) AS compliance_rate
FROM d JOIN obs_pm o ON o.environment = d.environment AND o.observation_id = d.observation_id
GROUP BY 1, 2, 3
"""

DAILY_OBSERVATION_COUNTS_SQL = f"""
SELECT environment, {_UTC_DAY.format(c='observation_date')} AS observation_day,
       count(*) AS header_rows, count(DISTINCT observation_id) AS observations,
       count(DISTINCT tracer_id) AS tracers
FROM observation_headers GROUP BY 1, 2
"""

RESPONSE_DISTRIBUTION_SQL = """
SELECT question_id,
       nullif(lower(trim(question_response, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '') AS response,
       count(*) AS rows, count(DISTINCT observation_id) AS observations
FROM observation_details WHERE question_id IS NOT NULL
GROUP BY 1, 2
"""

HEADER_LATENESS_PROFILE_SQL = """
SELECT environment,
       CAST(floor((epoch_us(last_updated) - epoch_us(observation_date)) / 86400000000.0) AS BIGINT) AS lag_days,
       count(*) AS header_rows, count(DISTINCT observation_id) AS observations
FROM observation_headers WHERE last_updated IS NOT NULL
GROUP BY 1, 2
"""

ORPHAN_ANSWERS_SQL = """
SELECT d.environment, d.observation_id, count(*) AS answer_rows,
       count(DISTINCT d.question_id) AS questions
FROM observation_details d
WHERE NOT EXISTS (SELECT 1 FROM observation_headers h
                  WHERE h.environment = d.environment AND h.observation_id = d.observation_id)
GROUP BY 1, 2
"""

TRACER_OBSERVATION_COUNTS_SQL = """
SELECT h.environment, h.tracer_id, count(*) AS header_rows,
       count(DISTINCT h.observation_id) AS observations,
       min(h.observation_date) AS earliest_observation,
       max(h.observation_date) AS latest_observation,
       bool_or(t.tracer_id IS NOT NULL) AS known
FROM observation_headers h
LEFT JOIN (SELECT DISTINCT environment, tracer_id FROM tracer_details) t
  ON t.environment = h.environment AND t.tracer_id = h.tracer_id
GROUP BY 1, 2
"""

UNKNOWN_TRACER_HEADERS_SQL = """
SELECT h.environment, h.tracer_id, count(*) AS header_rows,
       count(DISTINCT h.observation_id) AS observations,
       min(h.observation_date) AS first_observation
FROM observation_headers h
WHERE NOT EXISTS (SELECT 1 FROM tracer_details t
                  WHERE t.environment = h.environment AND t.tracer_id = h.tracer_id)
GROUP BY 1, 2
"""

TOP_TRACERS_SQL = """
SELECT environment, CAST(tracer_rank AS INTEGER) AS tracer_rank, tracer_id, observations
FROM (SELECT environment, tracer_id, observations,
             row_number() OVER (PARTITION BY environment
                                ORDER BY observations DESC, tracer_id ASC) AS tracer_rank
      FROM (SELECT environment, tracer_id, count(DISTINCT observation_id) AS observations
            FROM observation_headers GROUP BY 1, 2) c) r
WHERE tracer_rank <= 20
"""

PROGRAM_NAME_CONFLICTS_SQL = """
WITH names AS (
  SELECT environment, program_id, 'programs' AS source, program_name FROM programs
  UNION ALL
  SELECT environment, program_id, 'summary' AS source, program_name FROM observation_summary),
  named AS (SELECT * FROM names WHERE program_name IS NOT NULL AND program_id IS NOT NULL),
  conflicted AS (SELECT environment, program_id FROM named GROUP BY 1, 2
                 HAVING count(DISTINCT program_name) > 1)
SELECT n.environment, n.program_id, n.source, n.program_name, count(*) AS rows
FROM named n JOIN conflicted c USING (environment, program_id)
GROUP BY 1, 2, 3, 4
"""

PROGRAM_LICENSE_COUNTS_SQL = """
SELECT environment, program_id, count(DISTINCT site_id) AS sites,
       count(*) FILTER (WHERE has_active_license) AS licensed,
       count(*) FILTER (WHERE NOT has_active_license) AS inactive,
       count(*) FILTER (WHERE has_active_license IS NULL) AS unknown,
       count(*) AS rows
FROM observation_summary GROUP BY 1, 2
"""

NEAR_PUBLISHED_TRACERS_SQL = """
SELECT environment, tracer_status, count(*) AS tracer_rows,
       count(DISTINCT tracer_id) AS tracers, count(DISTINCT site_id) AS sites
FROM tracer_details
WHERE tracer_status <> 'Published'
  AND lower(trim(tracer_status, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 'published'
GROUP BY 1, 2
"""

SUMMARY_TRACER_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT environment, site_id, program_id FROM observation_summary
           WHERE site_id IS NOT NULL AND program_id IS NOT NULL),
     t AS (SELECT environment, site_id, program_id, count(DISTINCT tracer_id) AS tracers
           FROM tracer_details WHERE site_id IS NOT NULL AND program_id IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT coalesce(s.environment, t.environment) AS environment,
       coalesce(s.site_id, t.site_id) AS site_id,
       coalesce(s.program_id, t.program_id) AS program_id,
       s.site_id IS NOT NULL AS in_summary, t.site_id IS NOT NULL AS in_tracers,
       coalesce(t.tracers, 0) AS tracers
FROM s FULL JOIN t ON s.environment = t.environment AND s.site_id = t.site_id
                  AND s.program_id = t.program_id
"""
