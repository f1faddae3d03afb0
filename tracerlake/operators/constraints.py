"""Declared defaults and required columns, enforced before a write.

Parquet tables accept any nulls, so the warehouse's declared constraints are
applied here: omitted columns get their declared default, and a batch with a
null in a required column is refused before anything is written, with the
offending rows available as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracerlake.tables import ENV, NOW, TRUE, TableDef


class RequiredColumnError(ValueError):
    """A batch holds nulls in required columns; ``violations`` has the rows."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def _default(kind: str, env: str, now) -> Column:
    if kind == NOW:
        return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    if kind == TRUE:
        return F.lit(True)
    if kind == ENV:
        return F.lit(env)
    raise ValueError(kind)


def apply_defaults(df: DataFrame, tdef: TableDef, env: str, now: dt.datetime | None = None,
                   present_keys: str | None = None) -> DataFrame:
    """Fill omitted columns with their declared default: now, true or ``env``.

    A column missing from ``df`` is added with its default. With
    ``present_keys`` (an array column of the keys each source row carried),
    a column whose key was absent gets the default while an explicit null
    stays null. Returns the table's columns in declared order.
    """
    cols = []
    for name, dtype in tdef.columns:
        kind = tdef.defaults.get(name)
        if name not in df.columns:
            value = _default(kind, env, now) if kind else F.lit(None)
        elif kind and present_keys is not None:
            value = (F.when(F.array_contains(F.col(present_keys), F.lit(name)), F.col(name))
                     .otherwise(_default(kind, env, now)))
        else:
            value = F.col(name)
        cols.append(value.cast(dtype).alias(name))
    return df.select(*cols)


def required_violations(tdef: TableDef) -> Column:
    """The required columns that are null in a row, in declared order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c))
                                     for c in tdef.required]))


def enforce_required(df: DataFrame, tdef: TableDef) -> DataFrame:
    """Refuse the batch if any row has a null in a required column.

    The check is one pass that stops at the first offending row; the
    offending rows, with their null columns, travel on the error.
    """
    if not tdef.required:
        return df
    checked = df.withColumn("_violations", required_violations(tdef))
    bad = checked.where(F.size("_violations") > 0)
    if bad.limit(1).count() > 0:
        raise RequiredColumnError(
            f"{tdef.name}: rows with nulls in required columns",
            bad.withColumnRenamed("_violations", "violations"))
    return df
