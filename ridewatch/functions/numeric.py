"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Scale, round half to even in double precision, unscale.

    This is how the dashboard rounds its KPI mean: 1.015 gives 1.01 and
    0.125 gives 0.12, where Spark's ``round`` would give 1.02 and 0.13.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
