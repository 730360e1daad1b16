"""Analyses over the region's kept delay rows.

"Kept region rows" are the raw records that cleaning keeps, each counted once (station decoding
is not applied, so a station listed twice in the lookup does not double them), with their parsed
departure date, minutes (null counted as 0 in sums), weather flag and cancellation flag.

Every job aggregates the rows once, by its own keys, with Spark's partial and final hash
aggregation; rankings and comparisons then run on the aggregated, much smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeforce import tables
from galeforce.functions.calendar import financial_period_end, financial_period_label, financial_period_start
from galeforce.functions.dates import parse_rail_datetime
from galeforce.functions.text import trimmed_code_number
from galeforce.operators import cleaning
from galeforce.session import shared_work_dir

M = "minutes"


def region_rows(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """The region's kept delay rows, each once, with typed fields.

    ``rows`` passes rows already materialized (see :func:`materialize_region_rows`) so that many
    reports share one scan of the raw extracts; otherwise they are derived from ``data_dir``.
    """
    if rows is not None:
        return rows
    return cleaning.kept_region_rows(tables.delay_records(spark, data_dir), tables.incident_reasons(spark, data_dir))


def materialize_region_rows(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the kept region rows once, partitioned by departure month, and return them read back.

    Reports then read this table instead of the raw extracts: one cleaning scan feeds them all, and
    a report on one month reads only that month's partition.
    """
    rows = region_rows(spark, data_dir).withColumn("departure_month", F.trunc("departure_date", "month"))
    rows.write.mode("overwrite").partitionBy("departure_month").parquet(output_dir)
    return spark.read.parquet(output_dir)


def _m() -> Column:
    return F.coalesce(F.col(M), F.lit(0.0))


def _sum_minutes(name: str = "minutes") -> Column:
    return F.coalesce(F.sum(_m()), F.lit(0.0)).alias(name)


def _sum_weather(name: str = "weather_minutes") -> Column:
    return F.coalesce(F.sum(F.when(F.col("is_weather_related"), _m())), F.lit(0.0)).alias(name)


def _count_cancelled(name: str = "cancelled_rows") -> Column:
    return F.count(F.when(F.col("is_cancelled"), 1)).alias(name)


def _rows(name: str = "rows") -> Column:
    return F.count(F.lit(1)).alias(name)


def _year_month() -> list[Column]:
    d = F.col("departure_date")
    return [F.year(d).alias("year"), F.month(d).alias("month")]


def weather_share_by_month(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Share of minutes due to weather per month, with unflagged minutes shown apart."""
    flag = F.col("is_weather_related")
    per_month = region_rows(spark, data_dir, rows).groupBy(*_year_month()).agg(
        F.coalesce(F.sum(F.when(flag, _m())), F.lit(0.0)).alias("weather_minutes"),
        F.coalesce(F.sum(F.when(~flag, _m())), F.lit(0.0)).alias("non_weather_minutes"),
        F.coalesce(F.sum(F.when(flag.isNull(), _m())), F.lit(0.0)).alias("unflagged_minutes"),
    )
    flagged = F.col("weather_minutes") + F.col("non_weather_minutes")
    return per_month.withColumn("weather_share", F.when(flagged != 0, F.col("weather_minutes") / flagged))


def delay_minutes_by_start_station(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Rows, minutes, weather minutes and cancellations by start station code as an integer."""
    rows = region_rows(spark, data_dir, rows)
    return rows.groupBy(trimmed_code_number(F.col("start_stanox")).alias("stanox")).agg(
        _rows(), _sum_minutes(), _sum_weather(), _count_cancelled()
    )


def _top_per_month(per_key: DataFrame, key: str, limit: int) -> DataFrame:
    """Rank keys within each month by minutes descending, ties by key in code-point order.

    The ``row_number() <= limit`` filter lets Spark keep only the top ``limit`` keys per month in
    every task before the shuffle by month (a partial window group limit), so a month with millions
    of incidents sends at most ``limit`` rows per task to the final ranking.
    """
    w = Window.partitionBy("year", "month").orderBy(F.desc("minutes"), F.asc(key))
    return per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)


def top_reasons_by_month(spark: SparkSession, data_dir: str, limit: int = 5, rows: DataFrame | None = None) -> DataFrame:
    """The reason codes causing the most minutes each month."""
    rows = region_rows(spark, data_dir, rows).where(F.col("incident_reason").isNotNull())
    per_reason = rows.groupBy(*_year_month(), "incident_reason").agg(_sum_minutes(), _rows())
    ranked = _top_per_month(per_reason, "incident_reason", limit)
    return ranked.select("year", "month", "rank", "incident_reason", "minutes", "rows")


def worst_incidents_per_month(spark: SparkSession, data_dir: str, limit: int = 10, rows: DataFrame | None = None) -> DataFrame:
    """The incidents causing the most minutes each month."""
    rows = region_rows(spark, data_dir, rows).where(F.col("incident_number").isNotNull())
    per_incident = rows.groupBy(*_year_month(), "incident_number").agg(_sum_minutes())
    ranked = _top_per_month(per_incident, "incident_number", limit)
    return ranked.select("year", "month", "rank", "incident_number", "minutes")


def cancellations_by_month(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Cancelled rows per month and weather flag, with their share of rows."""
    per = region_rows(spark, data_dir, rows).groupBy(*_year_month(), "is_weather_related").agg(_rows(), _count_cancelled())
    return per.withColumn("cancel_share", F.col("cancelled_rows") / F.col("rows"))


def delays_by_financial_period(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Minutes per four-weekly financial period of departure."""
    d = F.col("departure_date")
    rows = region_rows(spark, data_dir, rows).withColumns(
        {"period": financial_period_label(d), "period_start": financial_period_start(d), "period_end": financial_period_end(d)}
    )
    return rows.groupBy("period").agg(
        F.min("period_start").alias("period_start"),
        F.max("period_end").alias("period_end"),
        _rows(),
        _sum_minutes(),
        _sum_weather(),
    )


def _per_distinct(rows: DataFrame, keys: list[str], distinct_col: str, *partials: Column) -> DataFrame:
    """First level of a distinct count: one row per (keys, distinct value) with partial sums.

    Counting ``distinct_col`` then is a plain count at the second level. Two ordinary aggregations
    replace the row expansion Spark plans for a distinct count mixed with other aggregates, and a
    hot key is spread over its distinct values before it meets the second shuffle.
    """
    return rows.groupBy(*keys, distinct_col).agg(*partials)


def incident_impact(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Per incident: rows, distinct trains, minutes, cancellations and the span of departures."""
    per_train = _per_distinct(
        region_rows(spark, data_dir, rows),
        ["incident_number"],
        "trust_train_id_affected",
        _rows(),
        F.sum(_m()).alias("minutes"),
        _count_cancelled(),
        F.min("departure_date").alias("first_departure"),
        F.max("departure_date").alias("last_departure"),
    )
    return per_train.groupBy("incident_number").agg(
        F.sum("rows").alias("rows"),
        F.count("trust_train_id_affected").alias("trains"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("minutes"),
        F.sum("cancelled_rows").alias("cancelled_rows"),
        F.min("first_departure").alias("first_departure"),
        F.max("last_departure").alias("last_departure"),
    )


def route_delay_pairs(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Minutes by planned origin and destination code pair."""
    pair = ["planned_origin_location_code", "planned_dest_location_code"]
    per_service = _per_distinct(
        region_rows(spark, data_dir, rows), pair, "train_service_code", _rows(), F.sum(_m()).alias("minutes"), _sum_weather()
    )
    return per_service.groupBy(*pair).agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("minutes"),
        F.coalesce(F.sum("weather_minutes"), F.lit(0.0)).alias("weather_minutes"),
        F.count("train_service_code").alias("services"),
    )


def service_delay_profile(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Per train service code: delayed runs, rows, minutes, weather minutes, cancellations."""
    per_run = _per_distinct(
        region_rows(spark, data_dir, rows),
        ["train_service_code"],
        "trust_train_id_affected",
        _rows(),
        F.sum(_m()).alias("minutes"),
        _sum_weather(),
        _count_cancelled(),
    )
    return per_run.groupBy("train_service_code").agg(
        F.count("trust_train_id_affected").alias("runs"),
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("minutes"),
        F.coalesce(F.sum("weather_minutes"), F.lit(0.0)).alias("weather_minutes"),
        F.sum("cancelled_rows").alias("cancelled_rows"),
    )


def hourly_delay_profile(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Minutes by hour of the delay event and weather flag."""
    hour = F.hour(parse_rail_datetime(F.col("event_datetime")))
    return region_rows(spark, data_dir, rows).groupBy(hour.alias("hour"), "is_weather_related").agg(_rows(), _sum_minutes())


def section_delay_hotspots(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Track sections by rows, incidents, minutes and weather share."""
    per_incident = _per_distinct(
        region_rows(spark, data_dir, rows), ["section_code"], "incident_number", _rows(), F.sum(_m()).alias("minutes"), _sum_weather()
    )
    per = per_incident.groupBy("section_code").agg(
        F.sum("rows").alias("rows"),
        F.count("incident_number").alias("incidents"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("minutes"),
        F.coalesce(F.sum("weather_minutes"), F.lit(0.0)).alias("weather_minutes"),
    )
    return per.withColumn("weather_share", F.when(F.col("minutes") != 0, F.col("weather_minutes") / F.col("minutes")))


def responsible_manager_minutes(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Minutes by responsible manager code with each code's share of all minutes.

    The table by manager is stored once; its total is a table of one row.
    """
    shared_work_dir(spark)
    per = region_rows(spark, data_dir, rows).groupBy("responsible_manager").agg(_rows(), _sum_minutes()).checkpoint()
    total = per.agg(F.sum("minutes").alias("total"))
    share = F.when(F.col("total") != 0, F.col("minutes") / F.col("total"))
    return per.crossJoin(F.broadcast(total)).withColumn("share", share).drop("total")


def _monthly(rows: DataFrame, value: Column, name: str) -> DataFrame:
    per = rows.groupBy(*_year_month()).agg(value.alias(name))
    return per.withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)


def _months_back(value: str, months: int) -> Column:
    """``value`` of the month exactly ``months`` before, null if that month has no row.

    A range frame of exactly one offset over the month index finds it without a self-join; the
    monthly table is calendar-bounded, so its single ordered partition is small.
    """
    return F.max(value).over(Window.orderBy("_idx").rangeBetween(-months, -months))


def month_over_month_delay_change(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Each month's minutes against the calendar month just before."""
    cur = _monthly(region_rows(spark, data_dir, rows), F.coalesce(F.sum(_m()), F.lit(0.0)), "total_minutes")
    with_prev = cur.withColumn("prev_minutes", _months_back("total_minutes", 1))
    change = F.col("total_minutes") - F.col("prev_minutes")
    return with_prev.select(
        "year",
        "month",
        "total_minutes",
        "prev_minutes",
        change.alias("change"),
        F.when(F.col("prev_minutes") != 0, change / F.col("prev_minutes")).alias("pct_change"),
    )


def year_over_year_weather_change(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Each month's weather minutes against the same month a year earlier."""
    weather = F.coalesce(F.sum(F.when(F.col("is_weather_related"), _m())), F.lit(0.0))
    cur = _monthly(region_rows(spark, data_dir, rows), weather, "weather_minutes")
    with_last = cur.withColumn("last_year_minutes", _months_back("weather_minutes", 12))
    return with_last.select(
        "year",
        "month",
        "weather_minutes",
        "last_year_minutes",
        (F.col("weather_minutes") - F.col("last_year_minutes")).alias("difference"),
    )


def approx_distinct_trains_per_day(spark: SparkSession, data_dir: str, lg_config_k: int = 14, rows: DataFrame | None = None) -> DataFrame:
    """Estimated distinct train runs per departure date from an HLL sketch per day.

    The DataSketches HLL sketch keeps small sets exactly and switches to 2**lg_config_k registers
    (relative standard error about 0.8% at 14) as a day grows, so memory per day stays bounded and
    partial sketches merge across tasks.
    """
    sketch = F.hll_sketch_agg("trust_train_id_affected", lg_config_k)
    return region_rows(spark, data_dir, rows).groupBy(F.col("departure_date").alias("day")).agg(
        F.hll_sketch_estimate(sketch).alias("est_trains")
    )


def approx_delay_minute_quantiles_by_month(spark: SparkSession, data_dir: str, accuracy: int = 10_000, rows: DataFrame | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row minutes per month (rank error 1/accuracy)."""
    rows = region_rows(spark, data_dir, rows).where(F.col(M).isNotNull())
    q = F.percentile_approx(M, [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy(*_year_month()).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("year", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_delay_start_stations(spark: SparkSession, data_dir: str, k: int = 20, rows: DataFrame | None = None) -> DataFrame:
    """The ``k`` start codes with the most rows.

    Counts come from a partial-then-final hash aggregation (bounded memory per task, spilling if
    needed), and the top ``k`` from a per-partition bounded heap merged at the end, so no task ever
    holds more than ``k`` candidates from another task. The counts are exact, well within the
    allowed estimate error.
    """
    rows = region_rows(spark, data_dir, rows).where(F.col("start_stanox").isNotNull())
    counts = rows.groupBy("start_stanox").agg(F.count(F.lit(1)).alias("est_rows"))
    top = counts.orderBy(F.desc("est_rows"), F.asc("start_stanox")).limit(k)
    w = Window.orderBy(F.desc("est_rows"), F.asc("start_stanox"))
    return top.select(F.row_number().over(w).alias("rank"), "start_stanox", "est_rows")


def sampled_delay_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A Bernoulli sample of the region's raw delay rows that depends on the seed and the input only.

    Each row's draw is a hash of the seed and the row's place in its file, so neither partitioning nor
    the order of tasks changes the sample.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1_000_000))
    drawn = tables.delay_records(spark, data_dir).where(draw < int(fraction * 1_000_000))
    return cleaning.region_filter(drawn)


def station_weather_exposure(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Per start station code (exact text): minutes, weather minutes, their share and a name.

    The name is the smallest listed name of the code, so a code listed twice in the lookup does not
    double its rows; the per-code names are aggregated from the fixed-size lookup before the join.
    """
    per = region_rows(spark, data_dir, rows).where(F.col("start_stanox").isNotNull()).groupBy("start_stanox").agg(
        _rows(), _sum_minutes(), _sum_weather()
    )
    names = tables.station_codes(spark, data_dir).groupBy(F.col("stanox_no").alias("start_stanox")).agg(
        F.min("full_name").alias("station_name")
    )
    share = F.when(F.col("minutes") != 0, F.col("weather_minutes") / F.col("minutes"))
    return per.join(names, "start_stanox", "left").select(
        "start_stanox", "station_name", "rows", "minutes", "weather_minutes", share.alias("weather_share")
    )


def cancellations_by_financial_period(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Cancelled services per four-weekly financial period of departure and weather flag."""
    rows = region_rows(spark, data_dir, rows).withColumn("period", financial_period_label(F.col("departure_date")))
    per = rows.groupBy("period", "is_weather_related").agg(_rows(), _count_cancelled())
    return per.withColumn("cancel_share", F.col("cancelled_rows") / F.col("rows"))


def weather_reason_breakdown(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Weather-flagged delay minutes per reason code, with each code's share of all weather minutes.

    Shows which weather causes (wind, flooding, heat, ...) drive the region's weather delays. The
    total comes from a window over the aggregated table, one row per reason code.
    """
    weather = region_rows(spark, data_dir, rows).where(F.col("is_weather_related"))
    per = weather.groupBy("incident_reason").agg(_rows(), _sum_minutes())
    descriptions = tables.incident_reasons(spark, data_dir).groupBy("incident_reason").agg(
        F.min("incident_reason_description").alias("incident_reason_description")
    )
    total = F.sum("minutes").over(Window.partitionBy())
    return per.join(descriptions, "incident_reason", "left").select(
        "incident_reason",
        "incident_reason_description",
        "rows",
        "minutes",
        F.when(total != 0, F.col("minutes") / total).alias("share_of_weather_minutes"),
    )


def incident_duration_profile(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Per incident in the region: how long it went on delaying trains against the minutes it caused.

    ``incident_start`` is the earliest readable incident start time of the incident's rows and
    ``last_event`` the latest readable delay event time; ``hours`` is the time between them (null if
    either is unknown).
    """
    kept = region_rows(spark, data_dir, rows).where(F.col("incident_number").isNotNull())
    per = kept.groupBy("incident_number").agg(
        F.min(parse_rail_datetime(F.col("incident_start_datetime"))).alias("incident_start"),
        F.max(parse_rail_datetime(F.col("event_datetime"))).alias("last_event"),
        _rows(),
        _sum_minutes(),
    )
    # Times carry no zone, so their difference does not depend on the session time zone.
    seconds = F.timestamp_diff("SECOND", F.col("incident_start"), F.col("last_event"))
    return per.select("incident_number", "incident_start", "last_event", (seconds / 3600.0).alias("hours"), "rows", "minutes")
