"""Correlation aggregates and significance testing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Treat a column as constant if its range is within this tolerance, to allow for rounding error.
CONSTANT_TOLERANCE = 1e-9

# Trapezoidal integration over [-30, 30] at this resolution keeps the p-value error below 1e-12.
_STEPS_PER_UNIT = 6
_STEPS = 30 * _STEPS_PER_UNIT


def varies(column: str) -> Column:
    """Return an aggregate that checks whether the column's range exceeds `CONSTANT_TOLERANCE`."""
    return F.expr(f"max({column}) - min({column}) > {CONSTANT_TOLERANCE}")


def correlation_from_moments(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Compute Pearson's r from central moments, clamped to [-1, 1]; null if a variance is zero."""
    r = sxy / (F.sqrt(sxx) * F.sqrt(syy))
    return F.when(
        (sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    )


def pearson(x: str, y: str) -> Column:
    """Compute Pearson's r as an aggregate, returning null if either column is constant.

    The columns must be null in the same rows. The built-in `corr` is avoided because it raises on
    a constant column in ANSI mode.
    """
    r = correlation_from_moments(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y))
    return F.when(varies(x) & varies(y), r)


def correlation_p_value(r: Column, dof: Column) -> Column:
    """Compute the two-sided p-value of `r` under Student's t, or 1 for zero degrees of freedom.

    With q = r^2 / (1 - r^2), Craig's formula (1991) gives the tail probability as the integral over
    all u of (1 + q (1 + exp(2u)))^(-dof / 2) / (pi cosh u). It avoids subtractive cancellation, so
    it is as precise for a trillion rows and a tiny r as for three rows.
    """

    def integrate_tail(params: Column) -> Column:
        def add_term(acc: Column, step: Column) -> Column:
            u = step / _STEPS_PER_UNIT
            log_base = F.log1p(params["q"] * (1 + F.exp(2 * u)))
            return acc + F.exp(params["power"] * log_base) / F.cosh(u)

        total = F.aggregate(
            F.sequence(F.lit(-_STEPS), F.lit(_STEPS)), F.lit(0.0), add_term
        )
        return F.least(total / (math.pi * _STEPS_PER_UNIT), F.lit(1.0))

    params = F.struct(
        (r * r / ((1 - r) * (1 + r))).alias("q"), (-dof / 2.0).alias("power")
    )
    p_value = F.transform(F.array(params), integrate_tail)[0]
    return F.when(
        r.isNotNull(), F.when(dof == 0, 1.0).when(r * r == 1, 0.0).otherwise(p_value)
    )
