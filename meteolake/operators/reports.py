"""Gold reports: band labels, the pollution ranking and the country summary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import bands
from meteolake.functions.numeric import round_half_even
from meteolake.operators.readings import known, valid_country
from meteolake.schemas import RANKING_COLUMNS, SUMMARY_MEASURES

LABELS = {
    "weather_label": ("temperature_c", bands.weather_label),
    "pm25_label": ("pm2_5_level", bands.pm25_label),
    "co_label": ("co_level", bands.co_label),
    "no2_label": ("no2_level", bands.no2_label),
    "o3_label": ("o3_level", bands.o3_label),
}

def rank_order():
    """Ranking order: PM2.5 descending with NULL last, then city (NULL
    last), batch and row, so ties resolve the same way on every run."""
    return [
        F.col("pm2_5_level").desc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("batch_id").asc(),
        F.col("record_seq").asc(),
    ]


def enrich_labels(df: DataFrame) -> DataFrame:
    """Add the five band labels in one projection (no Python involved)."""
    return df.withColumns({name: fn(src) for name, (src, fn) in LABELS.items()})


def top_k(df: DataFrame, k: int = 5, order=None) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k (NaN PM2.5 is NULL).

    Planned as TakeOrderedAndProject: each task keeps its own k best rows
    and one task merges them, so no global sort happens.
    """
    order = order or rank_order()
    ranked = df.withColumn("pm2_5_level", known("pm2_5_level")).orderBy(*order).limit(k)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups, k: int = 5, order=None) -> DataFrame:
    """The first ``k`` rows of every group with ``rank`` 1..k.

    ``row_number() <= k`` is planned with a partial WindowGroupLimit before
    the exchange, so each map task ships at most k rows per group.
    """
    order = order or rank_order()
    w = Window.partitionBy(*groups).orderBy(*order)
    df = df.withColumn("pm2_5_level", known("pm2_5_level"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def pollution_ranking(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most PM2.5-polluted rows, labelled, in report column order,
    then ``rank``. Rows: one batch, each reading once."""
    ranked = top_k(rows, k)
    labelled = enrich_labels(ranked.withColumns({m: known(m) for m in ("co_level", "no2_level", "o3_level", "temperature_c")}))
    return labelled.select(*RANKING_COLUMNS, "rank").orderBy("rank")


def group_means(df: DataFrame, groups, measures=SUMMARY_MEASURES, count_as=None) -> DataFrame:
    """Per-group means of non-NULL, non-NaN values (NULL when none)."""
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [F.avg(known(m)).alias(m) for m in measures]
    return df.groupBy(*groups).agg(*aggs)


def country_summary(rows: DataFrame) -> DataFrame:
    """Per-country means rounded half to even at two places, numbered from
    0 by country in binary order. NULL and empty countries are left out."""
    means = group_means(rows.where(valid_country()), ["country"])
    rounded = means.select("country", *[round_half_even(m).alias(m) for m in SUMMARY_MEASURES])
    return with_row_index(rounded, "country")


def with_row_index(df: DataFrame, order_col: str, partition=None, name: str = "row_index") -> DataFrame:
    """Number rows from 0 in ``order_col`` order (within ``partition``).

    Meant for aggregated rows (one per group), so the window is small.
    """
    w = Window.orderBy(order_col) if not partition else Window.partitionBy(*partition).orderBy(order_col)
    indexed = df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))
    return indexed.select(name, *[c for c in df.columns])


def newest_batch_per_date(rows: DataFrame, date_keys=("year", "month", "day")) -> DataFrame:
    """Rows of the largest batch id of each local date (a semi-join with a
    one-row-per-date aggregate)."""
    date_keys = list(date_keys)
    newest = rows.groupBy(*date_keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [*date_keys, "batch_id"], "left_semi")


def daily_reports(silver: DataFrame, k: int = 5):
    """Ranking and country summary of every local date in ``silver``, each
    from that date's newest batch, with a ``report_date`` column: the daily
    job's output for many dates in one plan.

    Rows must be distinct readings; empty country text is read as NULL.
    """
    date_keys = ["year", "month", "day"]
    rows = newest_batch_per_date(silver).withColumn("country", F.when(F.col("country") != "", F.col("country")))
    report_date = F.make_date("year", "month", "day").alias("report_date")
    clean = rows.withColumns({m: known(m) for m in ("co_level", "no2_level", "o3_level", "temperature_c")})
    ranked = enrich_labels(top_k_per_group(clean, date_keys, k))
    ranking = ranked.select(report_date, *RANKING_COLUMNS, "rank")
    means = group_means(rows.where(valid_country()), [*date_keys, "country"])
    rounded = means.select(*date_keys, "country", *[round_half_even(m).alias(m) for m in SUMMARY_MEASURES])
    indexed = with_row_index(rounded, "country", partition=date_keys)
    summary = indexed.select(report_date, "row_index", "country", *SUMMARY_MEASURES)
    return ranking, summary
