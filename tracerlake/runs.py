"""Entry points: each reads the tables under a folder and runs one job.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds one
``<table>.parquet`` per warehouse table and landed input, and returns the
job's result as a DataFrame. Parameters are the standard run's: the
production tenant, a report clock of 2024-07-01 00:00 UTC, and the date
bounds below. Call the underlying plan functions for other values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tracerlake.plans import (analytics, catch_up, landing, reports, table_health,
                              validation)
from tracerlake.session import configure
from tracerlake.sources import warehouse as wh

ENV = "production"
AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
BOUNDED_FROM = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
BOUNDED_THRU = dt.datetime(2024, 6, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
SCAN_FROM = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCAN_THRU = dt.datetime(2024, 3, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def _wh(spark: SparkSession, base_dir: str) -> wh.Warehouse:
    configure(spark)
    return wh.Warehouse(spark, base_dir)


# --- reports -----------------------------------------------------------------

def active_tracers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published tracers of the production tenant, every tracer column (exact status match)."""
    return reports.active_tracers(_wh(spark, base_dir).tracer_details, ENV)


def recent_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production headers observed in the seven days before the run clock, future-dated and repeated rows kept."""
    return reports.recent_observations(_wh(spark, base_dir).observation_headers, ENV, AS_OF)


def accredited_organizations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accredited production sites with each program the summary shows actively licensed."""
    w = _wh(spark, base_dir)
    return reports.accredited_organizations(w.hco_details, w.observation_summary, ENV)


def program_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per production program: summary sites, observations reached through those sites' tracers, and their date span."""
    w = _wh(spark, base_dir)
    return reports.program_summary(w.programs, w.observation_summary,
                                   w.observation_headers, w.tracer_details, ENV)


def program_summary_by_environment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The program summary of every tenant in one pass, tagged by environment."""
    w = _wh(spark, base_dir)
    return reports.program_summary_by_environment(
        w.programs, w.observation_summary, w.observation_headers, w.tracer_details)


def program_summary_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The production program summary counting only observations from April to June 2024."""
    w = _wh(spark, base_dir)
    return reports.program_summary_bounded(
        w.programs, w.observation_summary, w.observation_headers, w.tracer_details,
        ENV, BOUNDED_FROM, BOUNDED_THRU)


def program_summary_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The production program summary with sketch-based distinct counts, for very long histories."""
    w = _wh(spark, base_dir)
    return reports.program_summary_approx(
        w.programs, w.observation_summary, w.observation_headers, w.tracer_details, ENV)


def header_site_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each header row with each site its tracer is listed at (null when none), since headers carry no site."""
    from tracerlake.operators.links import header_site_lookup as lookup

    w = _wh(spark, base_dir)
    return lookup(w.observation_headers, w.tracer_details)


def scan_date_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers of March 2024 across tenants, read through the bounded reader that refuses unbounded scans."""
    return wh.scan_date_bounded(_wh(spark, base_dir).observation_headers,
                                SCAN_FROM, SCAN_THRU)


def site_observation_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and tenant: observations reached through the site's tracers, header rows and date span."""
    w = _wh(spark, base_dir)
    return reports.site_observation_span(w.observation_headers, w.tracer_details)


def recent_observations_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per production site: the recent observations reached through its tracers."""
    w = _wh(spark, base_dir)
    return reports.recent_observations_by_site(w.observation_headers, w.tracer_details,
                                               ENV, AS_OF)


def accredited_sites_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accredited-organizations report counted per normalised state."""
    w = _wh(spark, base_dir)
    return reports.accredited_sites_by_state(w.hco_details, w.observation_summary, ENV)


def organization_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per production organization: sites, accredited sites and licensed site-program pairs."""
    w = _wh(spark, base_dir)
    return reports.organization_rollup(w.hco_details, w.observation_summary, ENV)


# --- analytics ---------------------------------------------------------------

def question_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per question and tenant: pooled compliance rate of applicable answers."""
    return analytics.question_compliance(_wh(spark, base_dir).observation_details)


def observation_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per observation and tenant: pooled compliance rate over its answers."""
    return analytics.observation_compliance(_wh(spark, base_dir).observation_details)


def site_weakest_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five questions on which each site loses the most points."""
    w = _wh(spark, base_dir)
    return analytics.site_weakest_questions(w.observation_details, w.observation_headers, w.tracer_details)


def site_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and tenant: pooled compliance of answers to observations reaching the site."""
    w = _wh(spark, base_dir)
    return analytics.site_compliance(w.observation_details, w.observation_headers,
                                     w.tracer_details)


def program_monthly_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per program, month and tenant: observations and header rows using the program's tracers."""
    w = _wh(spark, base_dir)
    return analytics.program_monthly_observations(w.observation_headers, w.tracer_details)


def program_monthly_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per program, month and tenant: pooled compliance of answers to those observations."""
    w = _wh(spark, base_dir)
    return analytics.program_monthly_compliance(w.observation_details,
                                                w.observation_headers, w.tracer_details)


def observation_rate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per program and tenant: approximate median and 90th percentile of observation rates."""
    w = _wh(spark, base_dir)
    return analytics.observation_rate_quantiles(w.observation_details,
                                                w.observation_headers, w.tracer_details)


def daily_observation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and UTC day: header rows, distinct observations and tracers."""
    return analytics.daily_observation_counts(_wh(spark, base_dir).observation_headers)


def daily_distinct_observations_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts with sketch-based distinct observations and tracers."""
    return analytics.daily_distinct_observations_approx(
        _wh(spark, base_dir).observation_headers)


def response_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per question: recorded responses with case and surrounding white space ignored."""
    return analytics.response_distribution(_wh(spark, base_dir).observation_details)


def header_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant: how many whole days after the observation header rows were recorded."""
    return analytics.header_lateness_profile(_wh(spark, base_dir).observation_headers)


def orphan_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers whose observation has no header in the same tenant."""
    w = _wh(spark, base_dir)
    return analytics.orphan_answers(w.observation_details, w.observation_headers)


def tracer_observation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tracer and tenant: header rows, observations, date span and whether the tracer is known."""
    w = _wh(spark, base_dir)
    return analytics.tracer_observation_counts(w.observation_headers, w.tracer_details)


def unknown_tracer_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header groups naming a tracer the tracer table lacks; they count nowhere in reports."""
    w = _wh(spark, base_dir)
    return analytics.unknown_tracer_headers(w.observation_headers, w.tracer_details)


def top_tracers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most observed tracers per tenant."""
    return analytics.top_tracers(_wh(spark, base_dir).observation_headers)


def program_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programs whose name differs between the program table and the summary, or within either."""
    w = _wh(spark, base_dir)
    return analytics.program_name_conflicts(w.programs, w.observation_summary)


def program_license_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per program and tenant: summary rows with an active, inactive or unknown license."""
    return analytics.program_license_counts(_wh(spark, base_dir).observation_summary)


def near_published_tracers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses the active-tracers report misses only by case or surrounding white space."""
    return analytics.near_published_tracers(_wh(spark, base_dir).tracer_details)


def summary_tracer_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site-program pairs of the summary and the tracer table, reconciled per tenant."""
    w = _wh(spark, base_dir)
    return analytics.summary_tracer_coverage(w.observation_summary, w.tracer_details)


# --- table health ------------------------------------------------------------

def _six(w: wh.Warehouse) -> dict:
    return {name: w.table(name) for name in (
        "programs", "hco_details", "tracer_details", "observation_summary",
        "observation_headers", "observation_details")}


def current_observation_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of each observation: the latest last_updated per key."""
    return table_health.current_observation_headers(_wh(spark, base_dir).observation_headers)


def current_hco_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current row per site and tenant."""
    return table_health.current_hco_details(_wh(spark, base_dir).hco_details)


def current_programs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current row per program and tenant, settling programs with two names."""
    return table_health.current_programs(_wh(spark, base_dir).programs)


def duplicate_header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations stored more than once, with their number of distinct versions."""
    return table_health.duplicate_header_rows(_wh(spark, base_dir).observation_headers)


def environment_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per warehouse table and tenant, for load monitoring."""
    return table_health.environment_row_counts(_six(_wh(spark, base_dir)))


def not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each table's required columns, per column."""
    return table_health.not_null_violations(_six(_wh(spark, base_dir)))


# --- landed responses ----------------------------------------------------------

def decode_summary_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every element of every landed summary page, strictly decoded, with its problem."""
    return landing.decode_summary_pages(_wh(spark, base_dir).summary_responses)


def summary_snapshot_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and summary snapshot: pages, validity, elements and whether it is the newest valid one."""
    return landing.summary_snapshot_status(_wh(spark, base_dir).summary_responses)


def summary_rejected_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary refresh's quarantine: pages that cannot load, with the reason."""
    return landing.summary_rejected_pages(_wh(spark, base_dir).summary_responses)


def split_details_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every header element of every landed details response, strictly decoded."""
    return landing.split_details_headers(_wh(spark, base_dir).details_responses)


def split_details_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every answer element of every landed details response, strictly decoded."""
    return landing.split_details_answers(_wh(spark, base_dir).details_responses)


def details_rejected_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The details ingest's quarantine: rejected responses with their first reason."""
    return landing.details_rejected_responses(_wh(spark, base_dir).details_responses)


def response_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state and length of every array each landed body should carry."""
    w = _wh(spark, base_dir)
    return landing.response_envelopes(w.summary_responses, w.details_responses)


def undeclared_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys in landed elements that the load schemas do not declare (schema drift)."""
    w = _wh(spark, base_dir)
    return landing.undeclared_keys(w.summary_responses, w.details_responses)


# --- settings documents and handler requests -------------------------------------


def settings_structure_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every structural error of each settings document, by dotted path."""
    return validation.settings_structure_errors(_wh(spark, base_dir).settings_docs)


def settings_type_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the leaf type errors of each usable settings document."""
    return validation.settings_type_errors(_wh(spark, base_dir).settings_docs)


def settings_value_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three value rules applied to each settings document's warehouse section."""
    return validation.settings_value_errors(_wh(spark, base_dir).settings_docs)


def settings_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each settings document's verdict: structure first, value rules only when clean."""
    return validation.settings_verdicts(_wh(spark, base_dir).settings_docs)


def settings_required_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settings documents missing non-empty values that table creation needs."""
    return validation.settings_required_variables(_wh(spark, base_dir).settings_docs)


def settings_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per verdict message, plus the number of valid documents."""
    return validation.settings_error_counts(_wh(spark, base_dir).settings_docs)


def request_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each handler request checked for its required fields, with the handlers' messages."""
    return validation.request_checks(_wh(spark, base_dir).function_requests)


def request_scope_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid details requests cut into (request, site, day) extraction slices."""
    return validation.request_scope_slices(_wh(spark, base_dir).function_requests)


def catch_up_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests for the observations that the summary counts but no header shows; stores the comparison first."""
    from tracerlake.plans.loads import stage

    w = _wh(spark, base_dir)
    return catch_up.catch_up_requests(stage(spark, catch_up.compare_with_summary(
        w.observation_summary, w.observation_headers, w.tracer_details), "summary-comparison"))


# --- layout ------------------------------------------------------------------------

def header_day_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the headers day-partitioned under the shared folder and report it."""
    from tracerlake.plans import maintenance
    from tracerlake.session import new_run_dir

    path = new_run_dir(spark, "header-days") + "/observation_headers"
    maintenance.write_day_partitioned(_wh(spark, base_dir).observation_headers, path)
    return maintenance.day_partition_report(spark, path)
