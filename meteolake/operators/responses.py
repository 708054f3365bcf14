"""HTTP answers of the two endpoints: usability, choice, pairing, envelopes.

A response is usable when its status is 200 and its body is one JSON object
with at least one key (``{}`` and truncated text fail). For every
(location, run) the usable answer with the latest ``fetched_at`` wins, ties
to the larger ``response_id``. Both endpoints are handled in one aggregate
over the union of their tables, keyed by (location_id, run_ts), so pairing
costs a single shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.json import accept_repeated_keys, json_kind, parse_strict, path_string, usable_body
from meteolake.functions.text import strip_text
from meteolake.functions.time import LOCAL_ZONE, instant_local_time, iso_text
from meteolake.operators.nearest import is_located, nearest
from meteolake.sources.lake import kept

ENDPOINTS = ("weather", "pollution")
KEY = ["location_id", "run_ts"]


def tag_usable(responses: DataFrame, endpoint: str) -> DataFrame:
    """Responses with ``endpoint`` and ``usable`` columns."""
    accept_repeated_keys(responses.sparkSession)
    usable = (F.col("http_status") == F.lit(200)) & usable_body("body")
    return responses.withColumns({"endpoint": F.lit(endpoint), "usable": F.coalesce(usable, F.lit(False))})


def _best(endpoint: str):
    hit = (F.col("endpoint") == F.lit(endpoint)) & F.col("usable")
    return F.max(F.when(hit, F.struct("fetched_at", "response_id", "body"))).alias(endpoint)


def choose(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """One row per (location_id, run_ts) seen by either endpoint, with the
    chosen usable answer of each (``weather``, ``pollution`` structs of
    fetched_at, response_id, body; NULL when none) and attempt counts."""
    tagged = tag_usable(weather, "weather").unionByName(tag_usable(pollution, "pollution"))
    return tagged.groupBy(*KEY).agg(
        _best("weather"),
        _best("pollution"),
        F.count(F.when(F.col("endpoint") == "weather", True)).alias("weather_attempts"),
        F.count(F.when(F.col("endpoint") == "pollution", True)).alias("pollution_attempts"),
    )


def fetch(responses: DataFrame, endpoint: str) -> DataFrame:
    """Replay of one endpoint: per (location_id, run_ts) the chosen usable
    body or NULL, ``ok`` and the number of attempts."""
    tagged = tag_usable(responses, endpoint)
    chosen = tagged.groupBy(*KEY).agg(_best(endpoint), F.count(F.lit(1)).alias("attempts"))
    body = F.col(endpoint + ".body")
    return chosen.select(*KEY, body.alias(endpoint + "_json"), body.isNotNull().alias("ok"), "attempts")


def pair_status(chosen: DataFrame) -> DataFrame:
    """Per (location_id, run_ts): which endpoints answered, and which failed."""
    w_ok = F.col("weather").isNotNull()
    p_ok = F.col("pollution").isNotNull()
    failed = (
        F.when(w_ok & p_ok, F.lit(None).cast("string"))
        .when(p_ok, F.lit("weather"))
        .when(w_ok, F.lit("pollution"))
        .otherwise(F.lit("both"))
    )
    return chosen.select(*KEY, w_ok.alias("weather_ok"), p_ok.alias("pollution_ok"), (w_ok & p_ok).alias("paired"), failed.alias("failed"))


def utc_batch_id(run_ts) -> "F.Column":
    """Batch id of a run: its UTC time as yyyyMMdd'T'HHmmss'Z'."""
    return F.date_format(instant_local_time(run_ts, "UTC"), "yyyyMMdd'T'HHmmss'Z'")


def archive_file_name(run_ts):
    """Archive file name of a run, from its UTC time."""
    stamp = F.date_format(instant_local_time(run_ts, "UTC"), "yyyy_MM_dd_HHmmss")
    return F.concat(F.lit("raw_weather_data_"), stamp, F.lit(".json"))


def paired_runs(chosen: DataFrame, locations: DataFrame) -> DataFrame:
    """Location-runs where both endpoints answered usably and the location is
    listed. The location list is joined as an ordinary table: Spark
    broadcasts it only when its measured size is under the broadcast
    threshold, and shuffles otherwise."""
    both = chosen.where(F.col("weather").isNotNull() & F.col("pollution").isNotNull())
    located = both.join(
        locations.select("location_id", F.col("name").alias("city_name"), "lat", "lon"), "location_id", "inner"
    )
    return located.select(
        "location_id",
        "run_ts",
        utc_batch_id("run_ts").alias("batch_id"),
        "city_name",
        "lat",
        "lon",
        F.greatest("weather.fetched_at", "pollution.fetched_at").alias("ingestion_ts"),
        F.col("weather.body").alias("weather_json"),
        F.col("pollution.body").alias("pollution_json"),
    )


def skipped_runs(chosen: DataFrame, locations: DataFrame) -> DataFrame:
    """Listed location-runs that were skipped, with the endpoint that failed."""
    status = pair_status(chosen).where(~F.col("paired"))
    return status.join(locations.select("location_id"), "location_id", "left_semi").select(*KEY, "failed")


def envelope_text(zone: str = LOCAL_ZONE):
    """The bronze envelope of a paired run as JSON text: the place entry
    (NULL coordinates kept as JSON null), the ingestion time as local ISO
    text, and both bodies verbatim."""
    meta = F.struct(F.col("city_name").alias("name"), "lat", "lon")
    stamp = iso_text(instant_local_time("ingestion_ts", zone))
    head = F.to_json(
        F.struct(meta.alias("city_metadata"), stamp.alias("ingestion_timestamp")),
        {"ignoreNullFields": "false"},
    )
    return F.concat(
        F.regexp_replace(head, r"\}$", ""),
        F.lit(',"weather_raw_data":'),
        F.col("weather_json"),
        F.lit(',"pollution_raw_data":'),
        F.col("pollution_json"),
        F.lit("}"),
    )


#: Location ids that are numbered together in one task.
ID_RANGE = 10_000


def dense_position(df: DataFrame, group, order_col: str, name: str = "record_seq", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` by ``group``, then ``order_col``,
    without funnelling them through one task.

    ``group`` is a column computed from the row's values, never null, such as a
    range of ids. Rows are numbered within their group and shifted by the sizes
    of the groups before it, so the result does not depend on how Spark deals
    the rows out. Only the group sizes, a number each, pass through one task.
    """
    grouped = df.withColumn("_group", group)
    local = grouped.withColumn("_local", F.row_number().over(Window.partitionBy("_group").orderBy(order_col)))
    sizes = grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_group", F.coalesce(before, F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, "_group")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("bigint")).drop(
        "_group", "_local", "_offset"
    )


def failure_summary(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Per (location, endpoint): requests, timeouts, error statuses, bad
    bodies, usable answers, runs, failed runs and retried runs.

    Two-level aggregate: per (location, endpoint, run) first, then per
    (location, endpoint); both levels combine map-side.
    """
    tagged = tag_usable(weather, "weather").unionByName(tag_usable(pollution, "pollution"))
    status = F.col("http_status")
    per_run = tagged.groupBy("location_id", "endpoint", "run_ts").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status.isNull(), True)).alias("timeouts"),
        F.count(F.when(status != 200, True)).alias("http_errors"),
        F.count(F.when((status == 200) & ~F.col("usable"), True)).alias("bad_bodies"),
        F.count(F.when(F.col("usable"), True)).alias("usable"),
    )
    counts = ["requests", "timeouts", "http_errors", "bad_bodies", "usable"]
    return per_run.groupBy("location_id", "endpoint").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("usable") == 0, True)).alias("failed_runs"),
        F.count(F.when(F.col("requests") > 1, True)).alias("retried_runs"),
    )


def run_coverage(chosen: DataFrame, locations: DataFrame) -> DataFrame:
    """Per scheduled run: listed locations polled, runs paired into
    envelopes, skips by failing endpoint, and retried requests.

    Built on :func:`choose` (one row per location-run), then one small
    aggregate per run.
    """
    listed = chosen.join(locations.select("location_id"), "location_id", "left_semi")
    w_ok = F.col("weather").isNotNull()
    p_ok = F.col("pollution").isNotNull()
    retried = (F.col("weather_attempts") > 1) | (F.col("pollution_attempts") > 1)
    return listed.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("locations"),
        F.count(F.when(w_ok & p_ok, True)).alias("paired"),
        F.count(F.when(~w_ok & p_ok, True)).alias("weather_failed"),
        F.count(F.when(w_ok & ~p_ok, True)).alias("pollution_failed"),
        F.count(F.when(~w_ok & ~p_ok, True)).alias("both_failed"),
        F.count(F.when(retried, True)).alias("retried"),
    ).withColumn("batch_id", utc_batch_id("run_ts")).select(
        "batch_id", "run_ts", "locations", "paired", "weather_failed", "pollution_failed", "both_failed", "retried"
    )


def stale_locations(chosen: DataFrame, locations: DataFrame, min_runs: int = 3) -> DataFrame:
    """Listed places whose latest paired answer (both endpoints usable) is
    at least ``min_runs`` runs older than the latest run, or that were never
    paired.

    Runs are numbered once over the distinct run times (one row per hour);
    each place keeps only its latest paired run number, so no place x run
    pairs are built.
    """
    runs = chosen.select("run_ts").distinct()
    numbered = runs.withColumn("_run", F.row_number().over(Window.orderBy("run_ts")))
    latest = numbered.agg(F.max("_run").alias("m")).first()["m"] or 0
    paired = chosen.where(F.col("weather").isNotNull() & F.col("pollution").isNotNull())
    last = paired.join(numbered, "run_ts").groupBy("location_id").agg(
        F.max("_run").alias("_last"), F.max("run_ts").alias("last_paired_run")
    )
    listed = locations.select("location_id", "name").join(last, "location_id", "left")
    since = (F.lit(latest) - F.col("_last")).cast("bigint")
    out = listed.withColumn("runs_since", since)
    return out.where(F.col("_last").isNull() | (F.col("runs_since") >= F.lit(min_runs))).select(
        "location_id", "name", "last_paired_run", "runs_since"
    )


def country_code(c):
    """A country code in upper case without surrounding white space; a blank one is NULL."""
    code = F.upper(strip_text(c))
    return F.when(code != F.lit(""), code)


def country_mismatches(locations: DataFrame, listed: DataFrame, weather: DataFrame) -> DataFrame:
    """Per polled place, the country it is listed under, the one that the
    weather endpoint reports most often (ties to the first code), how many
    answers name a country, and how many name another than the listed one.

    Answers are reduced to one row per place and code before any join.
    """
    accept_repeated_keys(weather.sparkSession)
    answers = weather.where(F.col("http_status") == 200).withColumn("_body", F.explode(F.array(parse_strict("body"))))
    codes = answers.select("location_id", country_code(path_string("_body", "$.sys.country")).alias("_code")).where("_code IS NOT NULL")
    counts = codes.groupBy("location_id", "_code").agg(F.count(F.lit(1)).alias("_n"))
    expected = listed.select("location_id", country_code("country").alias("expected_country"))
    compared = counts.join(expected, "location_id", "left").groupBy("location_id").agg(
        F.min(F.struct(-F.col("_n"), "_code"))["_code"].alias("reported_country"),
        F.sum("_n").alias("answers"),
        F.sum(F.when(F.col("_code") != F.col("expected_country"), F.col("_n")).otherwise(0)).alias("_differ"),
    )
    return locations.select("location_id").join(expected, "location_id", "left").join(compared, "location_id", "left").select(
        "location_id",
        "expected_country",
        "reported_country",
        F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"),
        F.when(F.col("expected_country").isNotNull(), F.coalesce("_differ", F.lit(0)).cast("bigint")).alias("mismatches"),
    )


def fill_failed_pollution(chosen: DataFrame, locations: DataFrame) -> DataFrame:
    """Air quality of the location-runs whose pollution request failed, from
    the nearest place that was answered in the same run.

    Only places with possible coordinates take part, and only answers with a
    PM2.5 value are used. A run without such an answer leaves the values NULL.
    """
    located = locations.where(is_located()).select("location_id", "lat", "lon")
    body, first = parse_strict("pollution.body"), "$.list[0]"
    value = lambda path: F.try_variant_get("_body", first + path, "variant")
    answered = chosen.where(F.col("weather").isNotNull() | F.col("pollution").isNotNull())
    answers = answered.select(*KEY, F.col("pollution").isNull().alias("failed"), body.alias("_body")).select(
        *KEY,
        "failed",
        F.when(json_kind(value(".components.pm2_5")) == "number", F.try_variant_get("_body", first + ".components.pm2_5", "double")).alias("pm2_5_level"),
        F.when(F.schema_of_variant(value(".main.aqi")) == "BIGINT", F.try_variant_get("_body", first + ".main.aqi", "int")).alias("aqi"),
    )
    answers = kept(answers.join(located, "location_id"), "answers")
    failed = answers.where("failed").select(*KEY, "lat", "lon")
    donors = answers.where("pm2_5_level IS NOT NULL").withColumnRenamed("location_id", "place_id")
    found = nearest(failed, donors, KEY, "run_ts").withColumnRenamed("place_id", "donor_id")
    values = donors.select(F.col("place_id").alias("donor_id"), "run_ts", "aqi", "pm2_5_level")
    filled = found.join(values, ["donor_id", "run_ts"])
    return failed.select(*KEY).join(filled, KEY, "left").select(*KEY, "donor_id", "distance_km", "aqi", "pm2_5_level")
