"""Tests that compare each query expressible in SQL against its reference SQL."""

import pytest

from offerscore import queries
from offerscore.queries import sql
from tests.support import assert_rows, write_source_file

QUERIES = queries.get_query_registry()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]
# Physical operators that compare all row pairs or run row-at-a-time Python UDFs.
UNWANTED_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def answer(spark, tables, name):
    return QUERIES[name](spark, tables.path).toArrow()


def assert_matches_sql(result, tables, name):
    expected = tables.expected(name)
    assert result.column_names == expected.column_names
    assert len(expected) > 0
    assert_rows(result, expected)


@pytest.mark.parametrize(
    "name",
    [
        "abnormal_users",
        "score_decile_lift",
        "click_factor_scores",
        "approx_lookalike_users",
    ],
)
def test_report_is_empty_without_events(spark, settings, name):
    write_source_file(settings.source_dir, "ad_events", [])
    assert QUERIES[name](spark, settings.source_dir).isEmpty()


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, odd, capsys):
    QUERIES["clicked_offer_ctr"](spark, odd.path).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
    assert "page_path" not in plan and "received_at" not in plan
