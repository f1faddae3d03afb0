"""Aggregate observations at every target they reach, without per-observation fan-out.

An observation reaches targets (sites, programs, program-months) through its
members (the tracers of its header rows, possibly with a month). Joining
each observation to each target directly multiplies rows: a tracer used at a
quarter of all sites would copy every one of its observations that many
times. Instead observations are first grouped by their *signature*, the
sorted set of their members. Each observation has exactly one signature, so
per-signature totals can be summed over the signatures that reach a target:

1. signature per observation, a partial aggregation keyed by observation;
2. per signature and member: how many observations have it, and totals;
3. members joined to the member-target links and reduced to one row per
   (signature, target);
4. totals per target from the per-signature totals.

Distinct observation counts stay exact because signatures partition the
observations. Minimum and maximum measures combine the same way. Members and
measures are each read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reach_aggregate(
    members: DataFrame,
    links: DataFrame,
    *,
    scope: Sequence[str],
    unit: Sequence[str],
    member_cols: Sequence[str],
    link_on: Sequence[str],
    targets: Sequence[str],
    measures: DataFrame | None = None,
    sums: Sequence[str] = (),
    split_by: Sequence[str] = (),
    member_sums: Sequence[str] = (),
    member_mins: Sequence[str] = (),
    member_maxs: Sequence[str] = (),
    units_name: str = "observations",
) -> DataFrame:
    """Totals per (scope, targets) over the units that reach each target.

    members: rows of (scope, unit, member_cols) and the member measures. Those
        count at a target only if their own member reaches it; without any,
        repeated rows are harmless.
    links: distinct rows of (scope, link_on, link targets); link_on is a subset
        of member_cols; targets may name member or link columns.
    measures: optional rows of (scope, unit, split_by, sums), one per unit and
        value of split_by; when given, only units present there count.
    Returns (scope, targets, split_by, units_name, sums, member_sums,
    member_mins, member_maxs).
    """
    scope, unit, member = list(scope), list(unit), list(member_cols)

    def combined() -> list[Column]:
        return ([F.sum(c).cast("bigint").alias(c) for c in member_sums]
                + [F.min(c).alias(c) for c in member_mins]
                + [F.max(c).alias(c) for c in member_maxs])

    own = [*member_sums, *member_mins, *member_maxs]
    rows = members.select(*scope, *unit, *member, *own)
    rows = rows.groupBy(*scope, *unit, *member).agg(*combined()) if own else rows
    units = (rows.groupBy(*scope, *unit)
             .agg(F.array_sort(F.collect_set(F.struct(*member, *own))).alias("m")))
    if measures is not None:
        units = units.join(measures, scope + unit)
    sig = F.transform("m", lambda m: F.struct(*[m[c].alias(c) for c in member])) if own else F.col("m")
    per_member = (units.select(*scope, *split_by, *sums, sig.alias("sig"), F.explode("m").alias("m"))
                  .select(*scope, *split_by, *sums, "sig", "m.*")
                  .groupBy(*scope, "sig", *split_by, *member)
                  .agg(F.count(F.lit(1)).alias(units_name), *[F.sum(c).alias(c) for c in sums], *combined()))
    # Every member of a signature carries the same unit totals, so any of them will do.
    per_sig = (per_member.join(links, scope + list(link_on))
               .groupBy(*scope, "sig", *targets, *split_by)
               .agg(*[F.max(c).alias(c) for c in (units_name, *sums)], *combined()))
    return per_sig.groupBy(*scope, *targets, *split_by).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in (units_name, *sums)], *combined())
