"""Reference SQL (DuckDB dialect) stating what a job returns, used to test the Spark jobs.

Each ``<job>.sql`` file names its job. A file whose first line reads ``-- after: <prefix>`` is
appended to ``<prefix>.sql``, a shared opening list of common table expressions.
"""

from __future__ import annotations

from importlib import resources

AFTER = "-- after: "


def reference_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith(AFTER):
        return reference_sql(first[len(AFTER):].strip()) + "\n" + text
    return text


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[: -len(".sql")] not in PREFIXES
    )


# Files that only open a CTE list for others.
PREFIXES = {"kept_region_rows", "clean_rows", "call_rows", "weather_series", "weather_day_rows"}
