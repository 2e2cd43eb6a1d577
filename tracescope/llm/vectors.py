"""Vectors as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole numbers for each unit of a component, and components from which on they no longer fit.
SCALE, LARGEST = 256, 2.0**14


def fits(vector: Column) -> Column:
    """Whether a vector has components, all of them finite and smaller in size than LARGEST."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda v: F.coalesce(
        ~F.isnan(v) & (F.abs(v) < LARGEST), F.lit(False))), F.lit(False))


def whole(vector: Column) -> Column:
    """Each component times SCALE, rounded down."""
    return F.transform(vector, lambda v: F.floor(SCALE * v.cast("double")).cast("int"))
