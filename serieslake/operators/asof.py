"""As-of joins: match each left row to the latest right row at or before it.

Both sides are unioned and scanned once in order, which avoids generating candidate row pairs. The
match is a struct of the right side's non-key columns, or null if there is none. The right side
must be unique on its join keys and ordering column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.operators.skew import ROWS_PER_SPLIT, SALT, salt_hot_keys


def _payload(right: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in right.columns if name not in keys))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: tuple[str, str],
    into: str,
    strict: bool = False,
) -> DataFrame:
    """Run an as-of join on keys with a bounded number of rows on both sides.

    ``on`` names the ordering column of each side, and ``into`` the output column for the match.
    ``strict`` excludes exact matches on the ordering column.
    """
    left_order, right_order = (F.col(name).alias("_at") for name in on)
    tagged_left = left.select("*", left_order, F.lit(True).alias("_is_left"))
    tagged_right = right.select(
        *keys,
        right_order,
        F.lit(False).alias("_is_left"),
        _payload(right, keys).alias(into)
    )
    tiebreaker = F.desc("_is_left") if strict else F.asc("_is_left")
    window = Window.partitionBy(*keys).orderBy("_at", tiebreaker)
    match = F.last(into, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    unioned = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    return (
        unioned.withColumn(into, match).filter("_is_left").select(*left.columns, into)
    )


def salted_asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: tuple[str, str],
    into: str,
    spread_by: Sequence[str],
    strict: bool = False,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Run an as-of join, salting hot keys by the left side's ``spread_by`` columns.

    Use for keys with few right rows but any number of left rows.
    """
    left, right = salt_hot_keys(left, right, keys, spread_by, rows_per_split)
    return asof_join(left, right, [*keys, SALT], on, into, strict).drop(SALT)


def sliced_asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: tuple[str, str],
    into: str,
    spread_by: Sequence[str],
    slice_of: Callable[[Column], Column],
    strict: bool = False,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Run an as-of join per time slice, for keys with any number of rows on both sides.

    ``slice_of`` maps the ordering column to a time slice and must preserve order. The latest
    preceding right row is carried forward into each slice, so slices can be joined independently.
    Both inputs are read several times.
    """
    slice_keys = [*keys, "_slice"]
    left = left.withColumn("_slice", slice_of(F.col(on[0])))
    right = right.withColumn("_slice", slice_of(F.col(on[1])))

    last_row = F.max_by(_payload(right, slice_keys), on[1]).alias("closing")
    last_per_slice = right.groupBy(*slice_keys).agg(last_row)
    slices = left.select(*slice_keys).distinct()
    previous = asof_join(
        slices, last_per_slice, keys, ("_slice", "_slice"), "earlier", strict=True
    )
    carryover = previous.filter(F.col("earlier").isNotNull()).select(
        *slice_keys, "earlier.closing.*"
    )

    right = right.unionByName(carryover)
    joined = salted_asof_join(
        left, right, slice_keys, on, into, spread_by, strict, rows_per_split
    )
    return joined.drop("_slice")
