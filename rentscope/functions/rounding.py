"""The two rounding rules of the reports.

* ``half_even``: scale, round half to even, unscale - the rule of the
  batch job's figures (reviews per month, top neighbourhoods, run summary).
* ``view_round``: snap the mean to 8 decimal places, then round half away
  from zero - the rule of the published reporting views. The snap absorbs
  summation-order noise so that results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(col: Column, places: int = 0) -> Column:
    """Round a double half to even at ``places`` decimals."""
    scale = float(10 ** places)
    return F.rint(col * scale) / scale


def view_round(col: Column, places: int) -> Column:
    """Round a mean to 8 places, then half away from zero to ``places``, as double."""
    return F.round(col.cast("decimal(28,8)"), places).cast("double")
