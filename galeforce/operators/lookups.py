"""Decoding delay rows with the station and reason lookups.

Lookups are small, fixed-size tables. Spark knows their size from their files and broadcasts them
below ``spark.sql.autoBroadcastJoinThreshold``, so the fact table is not shuffled; a lookup that has
grown past it is joined by a shuffle.

Keys match on their exact text, as the extracts carry them: ``04311`` does not match ``4311`` and
``xw`` does not match ``XW``. A key listed k times yields k output rows for that role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.session import shared_work_dir

DEFAULT_BROADCAST_ROWS = 2_000_000

# The four roles a station code plays in a delay row: (code column, name column).
STATION_ROLES = [
    ("planned_origin_location_code", "planned_origin_location_name"),
    ("planned_dest_location_code", "planned_dest_location_name"),
    ("start_stanox", "delay_start_station"),
    ("end_stanox", "delay_end_station"),
]


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df``, stored in the shared work folder, and marked for broadcast if it holds at most ``max_rows`` rows.

    For small aggregates of large tables, whose size Spark cannot tell from files. The rows counted
    are the stored ones, so the table is computed once.
    """
    shared_work_dir(df.sparkSession)
    stored = df.checkpoint()
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def station_lookup(stations: DataFrame) -> DataFrame:
    """(stanox_no, full_name) with the key as text, whatever case the source columns have."""
    cols = {c.lower(): c for c in stations.columns}
    return stations.select(
        F.col(f"`{cols['stanox_no']}`").cast("string").alias("stanox_no"),
        F.col(f"`{cols['full_name']}`").cast("string").alias("full_name"),
    )


def reason_lookup(reasons: DataFrame) -> DataFrame:
    cols = {c.lower(): c for c in reasons.columns}
    return reasons.select(
        F.col(f"`{cols['incident_reason']}`").cast("string").alias("incident_reason"),
        F.col(f"`{cols['incident_reason_description']}`").cast("string").alias("incident_reason_description"),
        F.col(f"`{cols['is_weather_related']}`").cast("boolean").alias("is_weather_related"),
    )


def decode_stations(
    rows: DataFrame,
    stations: DataFrame,
    roles: list[tuple[str, str]] = STATION_ROLES,
) -> DataFrame:
    """Add a station name column per role by left-joining the lookup on the exact code text."""
    lookup = station_lookup(stations)
    out = rows
    for code_col, name_col in roles:
        key = f"__key_{name_col}"
        role_lookup = lookup.select(F.col("stanox_no").alias(key), F.col("full_name").alias(name_col))
        out = out.join(role_lookup, out[code_col] == role_lookup[key], "left").drop(key)
    return out


def decode_reasons(
    rows: DataFrame,
    reasons: DataFrame,
    code_col: str = "incident_reason",
    keep_description: bool = True,
) -> DataFrame:
    """Add the looked-up reason description and weather flag by the exact reason code."""
    lookup = reason_lookup(reasons).withColumnRenamed("incident_reason", "__reason_key")
    if not keep_description:
        lookup = lookup.drop("incident_reason_description")
    return rows.join(lookup, rows[code_col] == lookup["__reason_key"], "left").drop("__reason_key")


def duplicated_keys(stations: DataFrame, reasons: DataFrame) -> DataFrame:
    """Lookup keys listed more than once, with their copies and distinct names.

    Each extra copy of a key multiplies every delay row that uses it, so an empty result is the
    precondition for one output row per delay row.
    """
    st = station_lookup(stations).select(
        F.lit("station_codes").alias("lookup"), F.col("stanox_no").alias("key"), F.col("full_name").alias("name")
    )
    rs = reason_lookup(reasons).select(
        F.lit("incident_reasons").alias("lookup"),
        F.col("incident_reason").alias("key"),
        F.col("incident_reason_description").alias("name"),
    )
    return (
        st.unionByName(rs)
        .groupBy("lookup", "key")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"), F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.col("copies") > 1)
    )
