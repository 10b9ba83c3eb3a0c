"""Rounding that agrees with rounding the exact binary value of a double.

Spark's ``round`` rounds the shortest decimal text of a double half-up, so
``1500.5 * 0.15`` (stored as 225.07499999999998863...) comes out as 225.08. Cost
figures must instead follow the exact value: 225.07. ``exact_round`` recovers the
rounding error of ``x * 10**n`` with Dekker's error-free split and only uses it
to break apparent ties. It is one SQL expression, so it stays inside
whole-stage codegen and costs one JVM call to build.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = "134217729D"  # 2**27 + 1, splits a double into two 26-bit halves


def exact_round_sql(x: str, places: int = 2) -> str:
    """SQL text rounding expression ``x`` to ``places`` decimals on its exact binary value.

    Exact ties (such as 0.125 to two places) go to even, like ``rint``. ``x``
    appears several times in the text; Spark's common-subexpression
    elimination evaluates it once per row.
    """
    s = f"{float(10 ** places)!r}D"
    v = f"CAST(({x}) AS DOUBLE)"
    p = f"({v} * {s})"
    hi = f"({v} * {_SPLITTER} - ({v} * {_SPLITTER} - {v}))"
    err = f"(({hi} * {s} - {p}) + ({v} - {hi}) * {s})"
    tie = f"({p} - floor({p}) = 0.5D)"
    return (f"(CASE WHEN {v} IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN {tie} AND {err} > 0D THEN (floor({p}) + 1D) / {s} "
            f"WHEN {tie} AND {err} < 0D THEN CAST(floor({p}) AS DOUBLE) / {s} "
            f"ELSE rint({p}) / {s} END)")


def exact_round(col: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, deciding halves by the exact binary value.

    ``col`` may be a column name or SQL text (one JVM call), or a Column.
    """
    if isinstance(col, str):
        return F.expr(exact_round_sql(col, places))
    return _round_column(col.cast("double"), places)


def _round_column(v: Column, places: int) -> Column:
    scale = float(10 ** places)
    p = v * F.lit(scale)
    t = v * F.lit(134217729.0)
    hi = t - (t - v)
    err = (hi * F.lit(scale) - p) + (v - hi) * F.lit(scale)
    tie = (p - F.floor(p)) == F.lit(0.5)
    r = F.when(tie & (err > 0), F.floor(p) + 1.0).when(tie & (err < 0), F.floor(p).cast("double")).otherwise(F.rint(p))
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(r / F.lit(scale))


def round_half_up_int(col: Column | str) -> Column:
    """Round to a whole number, halves away from zero, on the exact value."""
    if isinstance(col, str):
        v = f"CAST(({col}) AS DOUBLE)"
        return F.expr(f"CAST(signum({v}) * CASE WHEN abs({v}) - floor(abs({v})) >= 0.5D "
                      f"THEN floor(abs({v})) + 1 ELSE floor(abs({v})) END AS BIGINT)")
    whole = F.floor(F.abs(col))
    mag = F.when(F.abs(col) - whole >= 0.5, whole + 1).otherwise(whole)
    return (F.signum(col) * mag).cast("long")
