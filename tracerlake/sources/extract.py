"""Parallel extraction from the survey service, one request per site and day.

A details request names sites and a date range and is answered in one
unpaged response. Here each valid request is first cut into (site, day)
slices (``plans.validation.request_scope_slices``); the slices are spread
over tasks and each task calls the service for its slices. The fetch
function is the caller's: it holds the transport and any credentials, which
never enter a DataFrame column. A failed call lands its error instead of a
body, so one bad slice does not fail the job.

Spark may run a task twice, so land the result (``land_responses``) before
decoding it: the decoding then reads stored bodies, never the service.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRACT_SCHEMA = ("request_id long, site_id long, day date, from_date string, "
                  "thru_date string, body string, error string")

Fetch = Callable[[int, dt.date], str]


def extract_slices(slices: DataFrame, fetch: Fetch, parallelism: int | None = None) -> DataFrame:
    """Call ``fetch(site_id, day)`` once per slice, in parallel across tasks.

    ``slices`` has request_id, site_id and day. ``parallelism`` bounds the
    number of concurrent callers (tasks); by default the session's shuffle
    partition count. Returns one row per slice with the response body, or
    the error text when the call failed.
    """
    n = parallelism or int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies, errors = [], []
            for site, day in zip(pdf["site_id"], pdf["day"]):
                try:
                    bodies.append(fetch(int(site), day))
                    errors.append(None)
                except Exception as exc:
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(body=bodies, error=errors)

    prepared = slices.select(
        "request_id", "site_id", "day",
        F.date_format("day", "yyyy-MM-dd").alias("from_date"),
        F.date_format("day", "yyyy-MM-dd").alias("thru_date"),
        F.lit(None).cast("string").alias("body"), F.lit(None).cast("string").alias("error"))
    return prepared.repartition(n, "site_id", "day").mapInPandas(call, EXTRACT_SCHEMA)


def recorded_slices(slices: DataFrame, replies: DataFrame) -> DataFrame:
    """Answer slices from recorded replies instead of the service, in the form of ``extract_slices``.

    ``replies`` has reply_id, site_id, day, replied_at, status and body. The
    latest reply of a site and day counts, ties by the greatest reply_id. A
    failed or missing reply gives an error instead of a body.
    """
    latest = replies.groupBy("site_id", "day").agg(F.max_by(
        F.struct("status", "body"), F.struct("replied_at", "reply_id")).alias("reply"))
    failed = F.col("reply.status").between(400, 599)
    day = F.date_format("day", "yyyy-MM-dd")
    return slices.join(latest, ["site_id", "day"], "left").select(
        "request_id", "site_id", "day", day.alias("from_date"), day.alias("thru_date"),
        F.when(~failed, F.col("reply.body")).alias("body"),
        F.when(F.col("reply").isNull(), "no reply").when(failed, F.concat(F.lit("status "), "reply.status"))
        .alias("error"))


def land_responses(extracted: DataFrame, path: str) -> None:
    """Store extracted responses once, by day, so decoding never refetches."""
    extracted.write.mode("errorifexists").partitionBy("day").parquet(path)
