"""How figures changed as extracts landed, and which days no source covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeforce import tables
from galeforce.functions.calendar import PERIOD_LABEL, financial_period_end, financial_period_label, financial_period_start
from galeforce.operators import cleaning, storms
from galeforce.operators.lookups import bounded_broadcast, decode_reasons
from galeforce.plans.calls import daily_area_calls
from galeforce.session import shared_work_dir


def delay_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's delay minutes as they were known after every landing of extracts.

    The records are read once, for the monthly totals of each issue of a period. An issue counts from its landing until
    the next issue of its period lands, so its totals are spread over those landings and added up. That table
    has a few rows per pair of landings, whatever the number of records.
    """
    shared_work_dir(spark)
    checked = cleaning.with_checks(tables.delay_records(spark, data_dir))
    decoded = decode_reasons(checked, tables.incident_reasons(spark, data_dir), keep_description=False)
    kept = F.col("_in_region") & F.col("_problem").isNull()
    minutes = F.coalesce("_minutes", F.lit(0.0))
    totals = decoded.groupBy(
        "financial_year_period", "loaded_at", F.when(kept, F.year("_date")).alias("year"), F.when(kept, F.month("_date")).alias("month")
    ).agg(F.count("*").alias("rows"), F.sum(minutes).alias("minutes"), F.sum(F.when(F.col("is_weather_related"), minutes).otherwise(0.0)).alias("weather_minutes"))
    totals = totals.checkpoint()

    landings = totals.select("loaded_at").distinct().withColumn("landing", F.row_number().over(Window.orderBy("loaded_at")))
    last = landings.count()
    issues = totals.select("financial_year_period", "loaded_at").distinct().join(landings, "loaded_at")
    following = F.lead("landing").over(Window.partitionBy("financial_year_period").orderBy("landing"))
    issues = issues.withColumn("until", F.coalesce(following - 1, F.lit(last)))
    counted = totals.where("year is not null").join(issues, ["financial_year_period", "loaded_at"])
    spread = counted.select("year", "month", "rows", "minutes", "weather_minutes", F.explode(F.sequence("landing", "until")).alias("landing"))
    known = spread.groupBy("landing", "year", "month").agg(*(F.sum(c).alias(c) for c in ("rows", "minutes", "weather_minutes")))
    is_last = F.col("landing") == last
    final = F.max(F.when(is_last, F.col("minutes"))).over(Window.partitionBy("year", "month"))
    share = F.when(final != 0, F.col("minutes") / final)
    return known.withColumn("share_of_final", share).join(landings, "landing").select(
        "loaded_at", "year", "month", "rows", "minutes", "weather_minutes", "share_of_final"
    )


def delay_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delay record with the span of time in which it was the published figure.

    A record that an issue holds several times has numbered copies. A copy's row lasts over all successive issues of its period that hold
    it; ``valid_to`` is null while it stands. The records are shuffled once, for their number of copies in each issue: one counter per issue,
    as a period is issued a few times at most. Copies are told apart last, so a record that repeats without end is sorted nowhere.
    """
    fields = [c for c in cleaning.RAW_COLUMNS if c != "loaded_at"]
    records = tables.delay_records(spark, data_dir)
    issues = records.select("financial_year_period", "loaded_at").distinct()
    # One row per period, of which a year has 13.
    periods = bounded_broadcast(issues.groupBy("financial_year_period").agg(F.array_sort(F.collect_list("loaded_at")).alias("landings")))
    most = periods.agg(F.max(F.size("landings"))).first()[0] or 1

    issue = F.array_position("landings", F.col("loaded_at"))
    numbered = records.join(periods, "financial_year_period").select(*fields, issue.alias("issue"))
    held = F.array(*(F.count_if(F.col("issue") == number).cast("int") for number in range(1, most + 1)))
    counted = numbered.groupBy(*fields).agg(held.alias("held")).join(periods, "financial_year_period")

    # An issue begins the copies that it has beyond those of the issue before it.
    begun = counted.select("*", F.posexplode("held").alias("first", "n"))
    begun = begun.withColumn("before", F.coalesce(F.get("held", F.col("first") - 1), F.lit(0))).where("n > before")
    copies = begun.withColumn("copy", F.explode(F.sequence(F.col("before") + 1, F.col("n"))))
    without = F.filter("landings", lambda _, place: (place > F.col("first")) & (F.get("held", place) < F.col("copy")))
    return copies.select(*fields, "copy", F.get("landings", F.col("first")).alias("valid_from"), F.array_min(without).alias("valid_to"))


def period_days(labels: DataFrame) -> DataFrame:
    """first_day and last_day of each distinct financial period named in ``label``; other texts name none."""
    year, number = (F.regexp_extract("label", PERIOD_LABEL, group).try_cast("int") for group in (1, 3))
    april = F.try_make_timestamp_ntz(year, F.lit(4), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    found = labels.distinct().withColumn("day", F.date_add(april, (number - 1) * 28)).where(F.col("day").isNotNull())
    found = found.where(financial_period_label("day") == F.col("label"))
    return found.select(financial_period_start("day").alias("first_day"), financial_period_end("day").alias("last_day"))


def gaps_between(covered: DataFrame) -> DataFrame:
    """Runs of days that no range (source, first_day, last_day) covers, between the first and last covered day of a source."""
    before = Window.partitionBy("source").orderBy("first_day", "last_day").rowsBetween(Window.unboundedPreceding, -1)
    reached = covered.distinct().withColumn("reached", F.max("last_day").over(before))
    gaps = reached.where(F.col("first_day") > F.date_add("reached", 1))
    return gaps.select("source", F.date_add("reached", 1).alias("first_day"), F.date_sub("first_day", 1).alias("last_day"))


def source_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days without delay extracts or without the area's call counts, and how many storm days they hide.

    Both sources come down to at most one range per period or day before they are ordered.
    """
    labels = tables.delay_records(spark, data_dir).select(F.col("financial_year_period").alias("label"))
    extracts = period_days(labels).select(F.lit("delays").alias("source"), "first_day", "last_day")
    called = daily_area_calls(spark, data_dir).where("day is not null").select(F.lit("calls").alias("source"), F.col("day").alias("first_day"), F.col("day").alias("last_day"))
    shared_work_dir(spark)
    gaps = gaps_between(extracts.unionByName(called)).checkpoint()
    stormy = storms.window_days(tables.storm_windows(spark, data_dir)).select("day").distinct()
    hidden = gaps.withColumn("day", F.explode(F.sequence("first_day", "last_day"))).join(stormy, "day")
    hidden = hidden.groupBy("source", "first_day").agg(F.count("*").cast("int").alias("storm_days"))
    return gaps.join(hidden, ["source", "first_day"], "left").select(
        "source", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"), F.coalesce("storm_days", F.lit(0)).alias("storm_days")
    )
