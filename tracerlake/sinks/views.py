"""Publish the four reports as catalog views, one set per environment.

Views are SQL over the catalog tables (never session data), so any client of
the catalog can query them. ``vw_recent_observations_<env>`` reads the clock
when queried. The SQL mirrors ``plans.reports``; tests check that both give
the same rows. The program summary counts observations by the set of their
tracers (see ``operators.reach``), so headers are never copied per program.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracerlake.tables import (ENVIRONMENTS, HCO_DETAILS, OBSERVATION_HEADERS,
                               TRACER_DETAILS)

REPORTS = ("active_tracers", "recent_observations", "accredited_organizations",
           "program_summary")


def _cols(names) -> str:
    return ", ".join(names)


def report_sql(report: str, database: str, env: str) -> str:
    """The Spark SQL of one report for one environment."""
    e = env.replace("'", "\\'")
    db = database
    if report == "active_tracers":
        return (f"SELECT {_cols(TRACER_DETAILS.names)} FROM {db}.tracer_details "
                f"WHERE tracer_status = 'Published' AND environment = '{e}'")
    if report == "recent_observations":
        cutoff = "timestamp_micros(unix_micros(current_timestamp()) - 604800000000)"
        return (f"SELECT {_cols(OBSERVATION_HEADERS.names)} FROM {db}.observation_headers "
                f"WHERE environment = '{e}' AND observation_date >= {cutoff} "
                f"AND observation_day >= to_date({cutoff})")
    if report == "accredited_organizations":
        return f"""
WITH accredited AS (SELECT {_cols(HCO_DETAILS.names)} FROM {db}.hco_details
                    WHERE environment = '{e}' AND accreditation_status = 'Accredited'),
     licensed AS (SELECT site_id, program_id, program_name, observations_found
                  FROM {db}.observation_summary WHERE environment = '{e}' AND has_active_license)
SELECT {_cols(HCO_DETAILS.names)}, program_id, program_name, observations_found
FROM accredited JOIN licensed USING (site_id)"""
    if report == "program_summary":
        return f"""
WITH p AS (SELECT DISTINCT program_id, program_name FROM {db}.programs
           WHERE environment = '{e}' AND program_id IS NOT NULL),
     s AS (SELECT program_id, count(DISTINCT site_id) AS total_sites
           FROM {db}.observation_summary
           WHERE environment = '{e}' AND site_id IS NOT NULL GROUP BY program_id),
     tp AS (SELECT DISTINCT t.tracer_id, sp.program_id
            FROM (SELECT DISTINCT tracer_id, site_id FROM {db}.tracer_details
                  WHERE environment = '{e}') t
            JOIN (SELECT DISTINCT site_id, program_id FROM {db}.observation_summary
                  WHERE environment = '{e}' AND site_id IS NOT NULL) sp
              ON t.site_id = sp.site_id),
     seen AS (SELECT observation_id, tracer_id, min(observation_date) AS first_date,
                     max(observation_date) AS last_date
              FROM {db}.observation_headers WHERE environment = '{e}' GROUP BY observation_id, tracer_id),
     grouped AS (SELECT array_sort(collect_list(struct(tracer_id, first_date, last_date))) AS tracers
                 FROM seen GROUP BY observation_id),
     sets AS (SELECT tracer_set, t.tracer_id, count(*) AS observations, min(t.first_date) AS first_date,
                     max(t.last_date) AS last_date
              FROM (SELECT tracers.tracer_id AS tracer_set, explode(tracers) AS t FROM grouped)
              GROUP BY tracer_set, t.tracer_id),
     reached AS (SELECT tracer_set, program_id, max(observations) AS observations,
                        min(first_date) AS first_date, max(last_date) AS last_date
                 FROM sets JOIN tp USING (tracer_id) GROUP BY tracer_set, program_id),
     o AS (SELECT program_id, sum(observations) AS total_observations,
                  min(first_date) AS earliest_observation, max(last_date) AS latest_observation
           FROM reached GROUP BY program_id)
SELECT p.program_id, p.program_name,
       coalesce(s.total_sites, 0) AS total_sites,
       coalesce(o.total_observations, 0) AS total_observations,
       o.earliest_observation, o.latest_observation
FROM p LEFT JOIN s ON s.program_id = p.program_id
       LEFT JOIN o ON o.program_id = p.program_id"""
    raise ValueError(f"unknown report {report}")


def publish_views(spark: SparkSession, database: str,
                  envs=ENVIRONMENTS) -> DataFrame:
    """Create or replace ``vw_<report>_<env>`` for every report and environment.

    The tables must exist first (see ``catalog.provision_tables``). Returns
    one row per view published: view_name, report, environment.
    """
    for name in ("tracer_details", "observation_headers", "hco_details",
                 "observation_summary", "programs"):
        if not spark.catalog.tableExists(f"{database}.{name}"):
            raise ValueError(f"{database}.{name} must exist before its views")
    published = []
    for env in envs:
        for report in REPORTS:
            view = f"vw_{report}_{env}"
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS "
                      f"{report_sql(report, database, env)}")
            published.append((view, report, env))
    return spark.createDataFrame(published, "view_name string, report string, environment string")
