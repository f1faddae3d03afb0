"""Serve details requests: check them, fetch a reply per site and day, load what they ask for.

Requests come as landed, and the survey service's replies as recorded, one or
more per site and day. Replies that a request may use are landed first, keyed
by request, site and day. A request loads all of its replies or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracerlake.functions.json_values import response_arrays
from tracerlake.plans import landing, validation
from tracerlake.plans.loads import stage
from tracerlake.sinks import batches as B
from tracerlake.sinks import catalog as C

SLICE = ["request_id", "site_id", "day"]


def replies_to_slices(slices: DataFrame, replies: DataFrame) -> DataFrame:
    """The latest recorded reply to each slice, and what became of it.

    ``slices`` has request_id, site_id and day. Adds reply_id, body, outcome
    ('no_reply', 'failed' for a status from 400 to 599, 'unparsable' or
    'landed') and the lengths of the reply's arrays, ``headers`` and
    ``answers``, 0 unless landed. Elements aren't checked.
    """
    latest = replies.groupBy("site_id", "day").agg(F.max_by(
        F.struct("reply_id", "status", "body"), F.struct("replied_at", "reply_id")).alias("reply"))
    arrays = response_arrays(F.col("reply.body"), [landing.HEADERS_ARRAY, landing.ANSWERS_ARRAY], "string")
    states = latest.select("site_id", "day", "reply", arrays.alias("arrays")).select(
        "site_id", "day", "reply", F.col("arrays")[landing.HEADERS_ARRAY]["state"].alias("state"),
        *[F.coalesce(F.array_size(F.col("arrays")[array]["items"]), F.lit(0)).cast("bigint").alias(name)
          for array, name in ((landing.HEADERS_ARRAY, "headers"), (landing.ANSWERS_ARRAY, "answers"))])
    outcome = (F.when(F.col("reply").isNull(), "no_reply")
               .when(F.col("reply.status").between(400, 599), "failed")
               .when(F.col("state") == "unparsable", "unparsable").otherwise("landed"))
    found = slices.join(states, ["site_id", "day"], "left").withColumn("outcome", outcome)
    landed = F.col("outcome") == "landed"
    return found.select(*SLICE, "reply.reply_id", "reply.body", "outcome",
                        *[F.when(landed, F.col(n)).otherwise(0).alias(n) for n in ("headers", "answers")])


def land_replies(spark: SparkSession, database: str, fetched: DataFrame) -> dict[str, list[dict]]:
    """Write the landed bodies unchanged, one per slice; a slice that has one gets no second.

    Returns the pieces for ``batches.commit``.
    """
    known = spark.table(C.qualified(database, C.LANDED_REPLIES)).select(*SLICE)
    new = fetched.where(F.col("outcome") == "landed").join(known, SLICE, "left_anti")
    return {C.LANDED_REPLIES: C.write_log_batch(new.select(*SLICE, "reply_id", "body"), spark, database,
                                                C.LANDED_REPLIES, B.new_batch())}


def extract_slices_from_replies(spark: SparkSession, database: str, requests: DataFrame,
                                replies: DataFrame) -> DataFrame:
    """Fetch and land a reply for every slice of the valid requests; one row per slice."""
    C.provision_logs(spark, database, C.database_root(spark, database))
    fetched = stage(spark, replies_to_slices(validation.request_scope_slices(requests), replies), "fetched-slices")
    B.commit(spark, database, land_replies(spark, database, fetched))
    return fetched.drop("body")


def serve_details_requests(spark: SparkSession, database: str, requests: DataFrame, replies: DataFrame,
                           env: str = "production") -> DataFrame:
    """Take every details request through check, extraction and load, and report how each ended.

    ``failed_at`` is 'request' for a request that lacks a field or has a
    malformed one, 'fetch' if a slice has no usable reply, 'load' if one of
    its replies can't load, else null. A successful request appends the rows of
    all its replies to the header and answer tables under ``env``, even where
    another request asks for the same slice; a failed one appends nothing. All
    rows, the landed replies and the request log become visible together.
    Requests in the log are not served again.

    Returns request_id, status (200 or 500), failed_at, headers_loaded and
    answers_loaded for all given details requests.
    """
    C.provision_logs(spark, database, C.database_root(spark, database))
    log = C.qualified(database, C.REQUEST_LOG)
    pending = (requests.where(F.col("handler") == "details")
               .join(spark.table(log).select("request_id"), "request_id", "left_anti"))
    scopes = stage(spark, validation.request_scopes(pending).join(
        validation.request_checks(pending).select("request_id", "ok"), "request_id")
        .withColumn("usable", F.col("usable") & F.col("ok")).drop("ok"), "request-scopes")
    fetched = stage(spark, replies_to_slices(validation.scope_slices(scopes), replies), "fetched-slices")

    # A reply is decoded once, however many requests use it.
    used = fetched.where(F.col("outcome") == "landed").select("reply_id").distinct()
    checked = stage(spark, landing.details_checked(replies.join(used, "reply_id").select(
        F.col("reply_id").alias("response_id"), F.lit(env).alias("environment"),
        F.col("replied_at").alias("received_at"), "body")), "checked-replies")
    slices = fetched.join(checked.select(F.col("response_id").alias("reply_id"), "accepted"), "reply_id", "left")
    per_request = slices.groupBy("request_id").agg(
        F.bool_and(F.col("outcome") == "landed").alias("fetched"),
        F.bool_and(F.coalesce("accepted", F.lit(True))).alias("accepted"),
        F.sum("headers").alias("headers"), F.sum("answers").alias("answers"))
    failed_at = (F.when(~F.col("usable"), "request").when(~F.col("fetched"), "fetch")
                 .when(~F.col("accepted"), "load"))
    outcomes = scopes.join(per_request, "request_id", "left").withColumn("failed_at", failed_at)
    succeeded = F.col("failed_at").isNull()
    outcomes = stage(spark, outcomes.select(
        "request_id", F.when(succeeded, 200).otherwise(500).alias("status"), "failed_at",
        *[F.when(succeeded, F.coalesce(n, F.lit(0))).otherwise(0).cast("bigint").alias(f"{n}_loaded")
          for n in ("headers", "answers")]), "request-outcomes")

    uses = (fetched.join(outcomes.where(succeeded).select("request_id"), "request_id")
            .select(F.col("reply_id").alias("response_id")))
    loaded = checked.join(uses, "response_id")
    batch = B.new_batch()
    added = {name: C.write_batch(rows(loaded), spark, database, name, batch)
             for name, rows in (("observation_headers", landing.accepted_header_rows),
                                ("observation_details", landing.accepted_answer_rows))}
    added |= land_replies(spark, database, fetched)
    added[C.REQUEST_LOG] = C.write_log_batch(outcomes, spark, database, C.REQUEST_LOG, batch)
    B.commit(spark, database, added)
    return (requests.where(F.col("handler") == "details").select("request_id")
            .join(spark.table(log).drop(B.LOAD_BATCH), "request_id"))
