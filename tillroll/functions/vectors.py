"""Arithmetic on short ``array<double>`` columns, such as a store's weekly revenue."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with

from tillroll.functions.columns import ColumnOrName


def vector_sum(vector: ColumnOrName) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def vector_subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    return zip_with(left, right, lambda a, b: a - b)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return vector_sum(zip_with(left, right, lambda a, b: a * b))


def norm(vector: ColumnOrName) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance between two vectors."""
    return norm(vector_subtract(left, right))
