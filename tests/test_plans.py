"""Physical plans: cleaning stays narrow, lookups broadcast, scans pruned, no Python in hot paths."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from galeforce.plans import analysis, history, rail, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_has_no_shuffle_and_no_python(spark, sf01):
    text = plan_text(rail.clean_rail_delays(spark, sf01))
    assert "Exchange hashpartitioning" not in text and "Exchange rangepartitioning" not in text
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, re.M)) == 5
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_cleaning_reads_only_the_columns_it_needs(spark, sf01):
    text = plan_text(rail.clean_rail_delays(spark, sf01))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "origin_departure_date" in line]
    assert schemas, text
    assert all("responsible_manager" not in s and "loaded_at" not in s and "section_code" not in s for s in schemas)


def test_monthly_grid_aggregates_before_its_single_shuffle(spark, sf01):
    text = plan_text(reports.monthly_delay_grid(spark, sf01))
    assert "HashAggregate" in text and "partial_sum" in text
    assert "EvalPython" not in text


def test_region_analyses_push_no_python_and_broadcast_reasons(spark, sf01):
    for job in (analysis.weather_share_by_month, analysis.incident_impact, analysis.top_reasons_by_month):
        text = plan_text(job(spark, sf01))
        assert "BroadcastHashJoin" in text and "EvalPython" not in text


def test_top_k_per_month_is_limited_before_its_shuffle(spark, sf01):
    for job in (analysis.worst_incidents_per_month, analysis.top_reasons_by_month):
        text = plan_text(job(spark, sf01))
        assert "WindowGroupLimit" in text and "Partial" in text


def test_repeated_rows_group_only_candidate_rows(spark, sf01):
    text = plan_text(rail.repeated_delay_rows(spark, sf01))
    assert re.search(r"BroadcastHashJoin LeftSemi", text)
    assert "xxhash64" in text


def test_record_history_shuffles_the_records_once_and_sorts_none(spark, sf01):
    text = plan_text(history.delay_record_history(spark, sf01))
    assert len(re.findall(r"^Arguments: hashpartitioning", text, re.M)) == 1
    assert not re.search(r"^\(\d+\) (Sort|SortAggregate|Window)\b", text, re.M)
# Jobs that read the records twice on purpose: an aggregate broadcast back instead of a shuffle.
TWO_PASS = {"latest_extract_issue", "repeated_delay_rows", "reissue_restatement_audit", "delay_record_history"}


def test_large_cluster_settings_apply_and_leave_results_unchanged(spark, tables_root):
    from galeforce.session import LARGE_CLUSTER_CONF
    from tests.helpers import rows_of

    data_dir = f"{tables_root}/sf0.001"
    expected = rows_of(reports.monthly_delay_grid(spark, data_dir).collect())
    before = {key: spark.conf.get(key, None) for key in LARGE_CLUSTER_CONF}
    try:
        for key, value in LARGE_CLUSTER_CONF.items():
            spark.conf.set(key, value)
        assert rows_of(reports.monthly_delay_grid(spark, data_dir).collect()) == expected
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
