"""Helpers that several corpus operators share."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.sources.lake import work_folder


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once per row however
    often ``body`` mentions it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to shared storage and read back.

    Later steps then start from files that outlive any executor, and Spark
    knows the size of what it reads when it plans joins.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame, key: str, fields: list[T.StructField]) -> T.StructType:
    """A schema of ``key`` with its own type, followed by ``fields``."""
    return T.StructType([T.StructField(key, df.schema[key].dataType), *fields])


def best(scores: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smallest ``order``; in no order themselves."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    above, ties = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
    return np.concatenate([above, ties[np.argsort(order[ties])[: k - len(above)]]])
