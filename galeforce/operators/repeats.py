"""Finding rows that occur more than once, without shuffling every row when repeats are rare.

Grouping by all columns moves every row through a shuffle, even though only a small share of
rows repeat. Instead:

1. Each row is reduced to a 64-bit hash of all its columns and the hashes are counted with a
   partial-then-final aggregation: the shuffle carries one small record per hash and map task.
2. Hashes seen at least twice are the candidates. Only rows whose hash is a candidate reach the
   exact grouping by all columns (hash collisions are harmless: that grouping is exact). Up to
   ``max_candidates`` hashes are broadcast for this; more are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.operators.lookups import bounded_broadcast

DEFAULT_MAX_CANDIDATES = 2_000_000


def repeated_rows(df: DataFrame, columns: list[str], count_col: str = "copies", max_candidates: int = DEFAULT_MAX_CANDIDATES) -> DataFrame:
    """Distinct rows over ``columns`` occurring at least twice, with their number of copies."""
    hashed = df.select(*columns).withColumn("__h", F.xxhash64(*columns))
    candidates = (
        hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= 2).select("__h")
    )
    rows = hashed.join(bounded_broadcast(candidates, max_candidates), "__h", "left_semi")
    grouped = rows.groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias(count_col))
    return grouped.where(F.col(count_col) >= 2)
