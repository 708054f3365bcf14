"""What the silver history shows over time: regular series, typical weeks, unusual readings, and how measures go together.

As in :mod:`meteolake.operators.history`, a batch that was loaded twice counts once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.bands import PM25_BANDS, PM25_TOP, pm25_label
from meteolake.functions.time import wall_micros
from meteolake.operators.history import HARMFUL_PM25
from meteolake.operators.medians import exact_medians
from meteolake.operators.readings import distinct_readings, known, valid_country
from meteolake.sources.lake import kept

HOUR_MICROS = 3600 * 1_000_000
#: PM2.5 bands from the best to the worst.
BANDS = [*(label for _, _, label in PM25_BANDS), PM25_TOP]
#: The band that each AQI value of the endpoint stands for.
AQI_BANDS = {1: BANDS[0], 2: BANDS[1], 3: BANDS[2], 4: BANDS[3], 5: BANDS[3]}
WEATHER_MEASURES = ("temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_ms")
#: Makes the median absolute deviation of normally distributed values comparable to their standard deviation.
NORMAL = 0.6745


def unusual_readings(obs: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Readings whose PM2.5 lies far from their city's median, measured by the
    median distance from it. Neither is moved by the outliers it should find."""
    rows = distinct_readings(obs, ["city", "processed_timestamp", "pm2_5_level"])
    rows = kept(rows.where(F.col("city").isNotNull() & known("pm2_5_level").isNotNull()), "readings")
    medians = exact_medians(rows, "city", "pm2_5_level").withColumnRenamed("median", "median_pm25")
    apart = kept(rows.join(medians, "city").withColumn("_apart", F.abs(F.col("pm2_5_level") - F.col("median_pm25"))), "distances")
    spread = exact_medians(apart, "city", "_apart").withColumnRenamed("median", "mad").where("mad > 0")
    score = F.lit(NORMAL) * (F.col("pm2_5_level") - F.col("median_pm25")) / F.col("mad")
    return apart.join(spread, "city").withColumn("score", score).where(F.abs("score") > threshold).select(
        "batch_id", "record_seq", "city", "processed_timestamp", "pm2_5_level", "median_pm25", "mad", "score"
    )


def hourly_means(obs: DataFrame) -> DataFrame:
    """Mean PM2.5 and number of readings per city and measured hour; ``_hour`` counts local hours since 1970."""
    rows = distinct_readings(obs, ["city", "processed_timestamp", "pm2_5_level"])
    micros = wall_micros("processed_timestamp")
    hour = F.floor((micros - F.pmod(micros, F.lit(HOUR_MICROS))) / HOUR_MICROS)
    return (
        rows.where(F.col("city").isNotNull() & known("pm2_5_level").isNotNull())
        .groupBy("city", hour.alias("_hour"))
        .agg(F.avg("pm2_5_level").alias("pm2_5_level"), F.count("*").alias("readings"))
    )


def wall_hour(hours: Column) -> Column:
    """Local hours since 1970 to the wall clock."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=hours.cast("int"))


def hourly_city_series(obs: DataFrame, max_gap: int = 24) -> DataFrame:
    """Mean PM2.5 per city and hour, with gaps of up to ``max_gap`` hours
    between two measured hours filled along a straight line.

    Readings are reduced to hours first, so the window over a city has at most
    one row for each hour of the history.
    """
    measured = hourly_means(obs)
    after = lambda c: F.lead(c).over(Window.partitionBy("city").orderBy("_hour"))
    gap = F.col("_next") - F.col("_hour")
    steps = F.when((gap > 1) & (gap <= max_gap), F.sequence(F.lit(0).cast("bigint"), gap - 1)).otherwise(F.array(F.lit(0).cast("bigint")))
    series = measured.withColumns({"_next": after("_hour"), "_level": after("pm2_5_level")}).withColumn("_step", F.explode(steps))
    filled = F.col("_step") > 0
    line = F.col("pm2_5_level") + (F.col("_level") - F.col("pm2_5_level")) * F.col("_step") / gap
    return series.select(
        "city",
        wall_hour(F.col("_hour") + F.col("_step")).alias("hour"),
        F.when(filled, line).otherwise(F.col("pm2_5_level")).alias("pm2_5_level"),
        F.when(filled, F.lit(0)).otherwise(F.col("readings")).cast("bigint").alias("readings"),
        filled.alias("filled"),
    )


def weekly_pattern(obs: DataFrame) -> DataFrame:
    """PM2.5 and temperature of each city by weekday (1 is Monday) and local hour."""
    rows = distinct_readings(obs, ["city", "processed_timestamp", "pm2_5_level", "temperature_c"]).where(F.col("city").isNotNull())
    pm, when = known("pm2_5_level"), F.col("processed_timestamp")
    return rows.groupBy("city", (F.weekday(when) + 1).alias("weekday"), F.hour(when).alias("hour")).agg(
        F.count("*").alias("readings"),
        F.count(pm).alias("known"),
        F.avg(pm).alias("pm2_5_level"),
        F.avg((pm > HARMFUL_PM25).cast("double")).alias("harmful_share"),
        F.avg(known("temperature_c")).alias("temperature_c"),
    )


def pm25_weather_correlation(obs: DataFrame, measures: tuple[str, ...] = WEATHER_MEASURES) -> DataFrame:
    """Pearson's correlation of PM2.5 with each weather measure, per country.

    All pairs are summed up in one pass by aggregates that merge, so a large
    country costs no more than its share of the scan.
    """
    rows = distinct_readings(obs, ["country", "pm2_5_level", *measures]).where(valid_country())

    def paired(measure: str) -> Column:
        both = known("pm2_5_level").isNotNull() & known(measure).isNotNull()
        x, y = F.when(both, F.col("pm2_5_level")), F.when(both, F.col(measure))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        # Spark's corr fails on a side without variation.
        both_vary = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), both_vary))
        return F.struct(F.lit(measure).alias("measure"), F.count(x).alias("pairs"), F.when(varies, bounded).alias("correlation"))

    found = rows.groupBy("country").agg(F.array(*[paired(m) for m in measures]).alias("found"))
    return found.select("country", F.inline("found"))


def aqi_band_agreement(obs: DataFrame, aqi_bands: dict[int, str] | None = None) -> DataFrame:
    """How often the endpoint's AQI value and the PM2.5 band disagree, per country."""
    bands = aqi_bands or AQI_BANDS
    rows = distinct_readings(obs, ["country", "aqi", "pm2_5_level"]).where(valid_country())
    order = F.array(*[F.lit(label) for label in BANDS])
    reported = F.create_map(*[F.lit(x) for pair in bands.items() for x in pair])[F.col("aqi")]
    by_aqi = F.when(known("pm2_5_level").isNotNull(), F.array_position(order, reported))
    by_pm25 = F.array_position(order, pm25_label("pm2_5_level"))
    counts = rows.groupBy("country").agg(
        F.count("*").alias("readings"),
        F.count(by_aqi).alias("compared"),
        F.count_if(by_aqi > by_pm25).alias("aqi_worse"),
        F.count_if(by_aqi < by_pm25).alias("pm25_worse"),
    )
    counts = counts.withColumn("disagreements", F.col("aqi_worse") + F.col("pm25_worse"))
    share = F.when(F.col("compared") > 0, F.col("disagreements") / F.col("compared"))
    return counts.withColumn("disagreement_share", share)


READING_ORDER = ["processed_timestamp", "batch_id", "record_seq"]


def band_changes(readings: DataFrame, before: DataFrame) -> DataFrame:
    """Readings whose PM2.5 band is not that of the city's reading just before.

    ``before`` has each city's last reading from before all ``readings``.
    Readings are compared within each hour, and the first one of an hour with
    the last one of the hour before, so no task sorts all readings of a city.
    City and PM2.5 must be known.
    """
    columns = ["city", *READING_ORDER, "pm2_5_level"]
    reading, hour = F.struct(*READING_ORDER, "pm2_5_level"), F.floor(wall_micros("processed_timestamp") / HOUR_MICROS)
    rows = readings.select(*columns, hour.alias("_hour"))
    within = Window.partitionBy("city", "_hour").orderBy(*READING_ORDER)
    inside = rows.withColumn("_previous", F.lag("pm2_5_level").over(within)).select(*columns, "_previous")
    ends = rows.groupBy("city", "_hour").agg(F.min(reading).alias("_first"), F.max(reading).alias("_last"))
    ends = ends.select("city", "_first", "_last").unionByName(before.select("city", reading.alias("_last")), allowMissingColumns=True)
    earlier = F.lag("_last.pm2_5_level").over(Window.partitionBy("city").orderBy("_last"))
    across = ends.withColumn("_previous", earlier).where("_first IS NOT NULL").select("city", "_first.*", "_previous")
    bands = F.array(*[F.lit(label) for label in BANDS])
    compared = inside.unionByName(across).where("_previous IS NOT NULL").withColumns(
        {"previous_band": pm25_label("_previous"), "band": pm25_label("pm2_5_level")}
    )
    worse = F.array_position(bands, F.col("band")) > F.array_position(bands, F.col("previous_band"))
    return compared.where("band <> previous_band").select(
        "record_seq", "batch_id", "city", "processed_timestamp", "pm2_5_level", "previous_band", "band", worse.alias("worse")
    )
