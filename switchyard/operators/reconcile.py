"""Compare two computations of the same metrics at one grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

_LEFT = "__l_"
_RIGHT = "__r_"
_LEFT_SEEN = "__left_seen"
_RIGHT_SEEN = "__right_seen"


def _agree(left: Column, right: Column, approximate: bool, rel_tol: float) -> Column:
    if not approximate:
        return left.eqNullSafe(right)
    close = F.abs(left - right) <= F.lit(rel_tol) * F.greatest(F.abs(left), F.abs(right))
    return (left.isNull() & right.isNull()) | (
        left.isNotNull() & right.isNotNull() & ((left == right) | close)
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    *,
    rel_tol: float = 1e-9,
) -> DataFrame:
    """Label each key ``match``, ``mismatch``, ``left_only`` or ``right_only``.

    Both sides carry ``keys`` and the ``metrics`` columns under the same names
    and are unique on ``keys``. Keys are compared null-safely (a NULL key on
    both sides is the same key). Floating-point metrics agree within
    ``rel_tol`` relative difference; other metrics must be equal; NULL equals
    NULL. ``mismatched_metrics`` names the disagreeing metrics, joined by
    ``", "``, and is NULL unless the status is ``mismatch``.
    """
    approximate = {
        f.name: isinstance(f.dataType, (DoubleType, FloatType))
        for f in left.schema.fields
        if f.name in metrics
    }
    lhs = left.select(
        *[F.col(k).alias(_LEFT + k) for k in keys],
        *[F.col(m).alias(_LEFT + m) for m in metrics],
        F.lit(True).alias(_LEFT_SEEN),
    )
    rhs = right.select(
        *[F.col(k).alias(_RIGHT + k) for k in keys],
        *[F.col(m).alias(_RIGHT + m) for m in metrics],
        F.lit(True).alias(_RIGHT_SEEN),
    )
    cond = [F.col(_LEFT + k).eqNullSafe(F.col(_RIGHT + k)) for k in keys]
    joined = lhs.join(rhs, cond, "full")
    left_seen = F.coalesce(F.col(_LEFT_SEEN), F.lit(False))
    right_seen = F.coalesce(F.col(_RIGHT_SEEN), F.lit(False))
    disagreeing = [
        F.when(
            ~_agree(F.col(_LEFT + m), F.col(_RIGHT + m), approximate.get(m, False), rel_tol),
            F.lit(m),
        )
        for m in metrics
    ]
    names = F.concat_ws(", ", *disagreeing) if disagreeing else F.lit("")
    status = (
        F.when(~right_seen, F.lit("left_only"))
        .when(~left_seen, F.lit("right_only"))
        .when(names == F.lit(""), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        *[
            F.when(left_seen, F.col(_LEFT + k)).otherwise(F.col(_RIGHT + k)).alias(k)
            for k in keys
        ],
        status.alias("status"),
        F.when(status == F.lit("mismatch"), names).alias("mismatched_metrics"),
    )
