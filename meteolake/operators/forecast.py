"""Hourly PM2.5 a day ahead.

A forecast starts from the mean over all cities and adds what is known of the
city in the long run, of its last day, and of the hour of the day. How much
each of the three counts is fitted by ridge regression on the history. Small
samples are drawn towards the mean over all cities.

For tests against the past, everything behind a forecast, the fitted weights
included, comes from readings at least ``AHEAD`` hours older than its hour.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Hours between the last reading used and the hour forecast.
AHEAD = 24
#: Weights of the city's mean, its last day and the hour of the day, before anything is fitted.
PRIOR = (1.0, 0.0, 0.0)
#: How many hours of average readings the prior weights count as.
PRIOR_HOURS = 10.0
#: How many hours of a city, or of one hour of the day, the mean over all cities counts as.
MEAN_HOURS = 24.0

PARTS = ("_city", "_recent", "_clock")
WEIGHTS = ArrayType(DoubleType())


def _parts(rows: DataFrame) -> DataFrame:
    """The three parts of a forecast from sums and counts: of the city
    (``city_sum``, ``city_hours``), its last day (``recent``), the hour of the
    day (``clock_sum``, ``clock_hours``) and all (``overall``, a mean)."""
    drawn = lambda name: (F.coalesce(name + "_sum", F.lit(0.0)) + MEAN_HOURS * F.col("overall")) / (
        F.coalesce(name + "_hours", F.lit(0)) + MEAN_HOURS
    ) - F.col("overall")
    rows = rows.withColumns({"_city": drawn("city"), "_clock": drawn("clock")})
    return rows.withColumn("_recent", F.coalesce(F.col("recent") - F.col("overall") - F.col("_city"), F.lit(0.0)))


def _forecast(weights: Column) -> Column:
    return F.col("overall") + sum((weights[i] * F.col(part) for i, part in enumerate(PARTS)), F.lit(0.0))


def with_past(hours: DataFrame) -> DataFrame:
    """City hours (``city``, ``_hour``, ``pm2_5_level``) with the parts of
    their forecasts. A city has at most one row an hour, and so have the sums
    over all cities, so no window grows with the number of readings."""
    old = lambda w: w.orderBy("_hour").rangeBetween(Window.unboundedPreceding, -AHEAD)
    city = Window.partitionBy("city")
    last_day = city.orderBy("_hour").rangeBetween(-AHEAD - 23, -AHEAD)
    level, clock = F.col("pm2_5_level"), F.pmod("_hour", F.lit(24))
    sums = hours.groupBy("_hour").agg(F.sum(level).alias("_sum"), F.count(level).alias("_count"))
    total = lambda c, w: F.sum(c).over(old(w))
    everywhere = sums.select(
        "_hour",
        (total("_sum", Window.partitionBy(F.lit(0))) / total("_count", Window.partitionBy(F.lit(0)))).alias("overall"),
        total("_sum", Window.partitionBy(clock)).alias("clock_sum"),
        total("_count", Window.partitionBy(clock)).alias("clock_hours"),
    )
    own = hours.withColumns(
        {"city_sum": total(level, city), "city_hours": F.count(level).over(old(city)), "recent": F.avg(level).over(last_day)}
    )
    return _parts(own.join(everywhere, "_hour"))


def _products(rows: DataFrame, *keys: Column) -> DataFrame:
    """Sums of products of the parts and the error they should explain; they merge like any other sum."""
    terms = [*PARTS, "_error"]
    rows = rows.where("overall IS NOT NULL AND pm2_5_level IS NOT NULL").withColumn("_error", F.col("pm2_5_level") - F.col("overall"))
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{a}{b}") for i, a in enumerate(terms) for b in terms[i:]]
    return rows.groupBy(*keys).agg(*sums, F.count("*").cast("double").alias("_rows"))


@F.pandas_udf(WEIGHTS)
def _solve(sums: pd.Series) -> pd.Series:
    """Weights from the sums of products, in the order of :func:`_products`."""

    def weights(values) -> list[float]:
        *products, rows = np.nan_to_num(np.asarray(values, dtype=float))
        size = len(PARTS)
        square = np.zeros((size + 1, size + 1))
        square[np.triu_indices(size + 1)] = products
        square += np.triu(square, 1).T
        penalty = PRIOR_HOURS * square[size, size] / max(rows, 1.0)
        if not np.isfinite(square).all() or penalty <= 0:
            return list(PRIOR)
        left = square[:size, :size] + penalty * np.eye(size)
        return np.linalg.solve(left, square[:size, size] + penalty * np.array(PRIOR)).tolist()

    return sums.map(weights)


def _sums(columns: list[str], over=None) -> Column:
    names = [c for c in columns if c.startswith("_") and c != "_day"]
    return F.array(*[F.coalesce(F.sum(c).over(over) if over else F.col(c), F.lit(0.0)) for c in names])


def past_forecasts(past: DataFrame) -> DataFrame:
    """``past`` (from :func:`with_past`) with ``predicted``, the forecast made
    ``AHEAD`` hours before. Weights are fitted anew for every day, on the days
    that were over by then; there is one row of sums a day."""
    # Hours of a day are all AHEAD hours old from the last hour of the next day on.
    day, from_day = F.floor(F.col("_hour") / 24), F.floor((F.col("_hour") + 1) / 24)
    daily = _products(past, (day + 1 + AHEAD // 24).alias("_day"))
    days = daily.unionByName(past.select(from_day.alias("_day")).distinct(), allowMissingColumns=True)
    until = Window.partitionBy(F.lit(0)).orderBy("_day").rangeBetween(Window.unboundedPreceding, 0)
    fitted = days.select("_day", _sums(days.columns, until).alias("_all")).dropDuplicates(["_day"])
    fitted = fitted.select("_day", _solve("_all").alias("_weights"))
    return past.withColumn("_day", from_day).join(fitted, "_day").withColumn("predicted", _forecast(F.col("_weights")))


def fit(past: DataFrame) -> dict[str, DataFrame]:
    """The model after all of ``past``, as three tables: ``cities`` and
    ``clock`` (24 rows) with what is known of them, and ``weights`` (one row)."""
    level, known = F.col("pm2_5_level"), past.where("pm2_5_level IS NOT NULL")
    latest = known.agg(F.max("_hour").alias("latest_hour"), F.avg(level).alias("overall"))
    recent = F.avg(F.when(F.col("_hour") > F.col("latest_hour") - 24, level)).alias("recent")
    cities = known.crossJoin(F.broadcast(latest.select("latest_hour"))).groupBy("city")
    products = _products(past)
    return {
        "cities": cities.agg(F.sum(level).alias("city_sum"), F.count(level).alias("city_hours"), recent),
        "clock": known.groupBy(F.pmod("_hour", F.lit(24)).alias("clock")).agg(
            F.sum(level).alias("clock_sum"), F.count(level).alias("clock_hours")
        ),
        "weights": latest.crossJoin(products.select(_solve(_sums(products.columns)).alias("weights"))),
    }


def forecast(model: dict[str, DataFrame], hours: int = 24) -> DataFrame:
    """``city``, ``_hour`` and ``predicted`` for the ``hours`` after the latest measured one."""
    ahead = F.explode(F.sequence(F.col("latest_hour") + 1, F.col("latest_hour") + hours)).alias("_hour")
    coming = model["weights"].where("latest_hour IS NOT NULL").select("overall", "weights", ahead)
    coming = coming.withColumn("clock", F.pmod("_hour", F.lit(24))).join(model["clock"], "clock", "left")
    # One row for each coming hour, whatever the number of cities.
    rows = _parts(model["cities"].crossJoin(F.broadcast(coming)))
    return rows.select("city", "_hour", _forecast(F.col("weights")).alias("predicted"))
