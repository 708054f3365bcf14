"""Exact medians of very large groups, without sorting a group in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Approximate percentiles are off by at most 1 / ACCURACY of the rows.
ACCURACY = 10_000


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """The exact median of ``value`` per ``group``, as ``median``; of an even
    number of values, the mean of the two middle ones.

    A first pass finds, from mergeable sketches, two values between which the
    median must lie. A second one counts the values between them one by one and
    all others only as below or above, so what is sorted of a group is about
    four in ``ACCURACY`` of its different values. ``value`` must be neither
    null nor NaN.
    """
    near = [0.5 - 2 / ACCURACY, 0.5 + 2 / ACCURACY]
    ends = rows.groupBy(group).agg(F.percentile_approx(value, near, ACCURACY).alias("_ends"), F.count("*").alias("_all"))
    place = (
        F.when(F.col(value) < F.col("_ends")[0], float("-inf")).when(F.col(value) > F.col("_ends")[1], float("inf")).otherwise(F.col(value))
    )
    counts = rows.join(ends, group).groupBy(group, "_all", place.alias("_value")).agg(F.count("*").alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(group).orderBy("_value"))
    middle = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("_value")))
    lower, upper = middle(F.ceil(F.col("_all") / 2)), middle(F.floor(F.col("_all") / 2) + 1)
    return counts.withColumn("_upto", upto).groupBy(group).agg(((lower + upper) / 2).alias("median"))
