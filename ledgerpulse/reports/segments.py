"""Helpers for counting each user once per segmentation dimension."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT_COLUMNS = ("dimension", "segment")


def explode_segments(dimensions: Mapping[str, Column]) -> Column:
    """Explode into one row per dimension, with its name (`dimension`) and string value (`segment`)."""
    entries = (
        F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("segment"))
        for name, value in dimensions.items()
    )
    return F.inline(F.array(*entries))
