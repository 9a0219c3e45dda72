"""Partial aggregates that can be computed on subsets of rows and merged afterwards.

Loads, months and time slices of a hot user's history are aggregated independently and combined
later. A `Totals` mapping gives each column its aggregate function: `F.sum`, `F.min` or `F.max`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Aggregate = Callable[[Column | str], Column]
Totals = Mapping[str, Aggregate]

BY_USER = ("user_id",)


def merge_totals(
    partials_df: DataFrame, totals: Totals, by: Sequence[Column | str] = BY_USER
) -> DataFrame:
    """Aggregate every column in `totals`, returning one row per group."""
    return partials_df.groupBy(*by).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in totals.items())
    )


def merge_pair(agg_fn: Aggregate, left: Column, right: Column) -> Column:
    """Apply the row-wise equivalent of `agg_fn` to two columns, ignoring nulls as it does."""
    if agg_fn is F.sum:
        return F.coalesce(left + right, left, right)
    return {F.min: F.least, F.max: F.greatest}[agg_fn](left, right)
