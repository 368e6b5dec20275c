"""Statistics over short array columns sorted in ascending order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    greatest,
    lit,
    shiftright,
    struct,
    when,
    zip_with,
)

from tillroll.functions.columns import ColumnOrName


def consecutive_diffs(values: ColumnOrName) -> Column:
    """Return the differences between consecutive values."""
    n_diffs = F.size(values) - 1
    return zip_with(
        F.slice(values, 2, n_diffs), F.slice(values, 1, n_diffs), lambda b, a: b - a
    )


def twice_median(values: ColumnOrName) -> Column:
    """Return the sum of the two middle values, which unlike their mean needs no rounding."""
    size = F.size(values)
    return get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))


def longest_consecutive_run(values: ColumnOrName) -> Column:
    """Return the length of the longest run of consecutive integers. Values must be distinct."""

    def make_state(last: Column, length: Column, longest: Column) -> Column:
        return struct(
            last.alias("last"), length.alias("length"), longest.alias("longest")
        )

    def update_state(acc: Column, value: Column) -> Column:
        length = when(value == acc["last"] + 1, acc["length"] + 1).otherwise(1)
        return make_state(value, length, greatest(acc["longest"], length))

    initial_state = make_state(lit(None).cast("int"), lit(0), lit(0))
    return aggregate(values, initial_state, update_state)["longest"]
