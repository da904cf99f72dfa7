"""Test the physical plan properties that queries need in order to scale to large tables."""

import re

import pytest

from tests.support import get_physical_plan, settings
from tillhouse.catalog import discover_queries
from tillhouse.operators.admission import judge_keys
from tillhouse.schema import TRANS_FEED, TRANSACTIONS
from tillhouse.sources.lake import Export

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, sample):
    """Yield a function that returns a query's physical plan with automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("decode_gender", 0),
        ("known_merchant_transactions", 0),
        ("vouchers_outside_campaign", 0),
        ("check_required_columns", 0),
        ("check_value_domains", 0),
        ("current_user_profiles", 1),
        ("preview_batches", 1),
        ("approx_amount_quantiles", 1),
        ("enriched_transactions", 2),
        ("transactions_with_profile", 2),
    ],
)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_cross_joins(plan, name, most):
    plan_text = plan(name)
    assert count_shuffles(plan_text) <= most
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)


def test_key_validation_shuffles_once_without_hot_keys(spark, sample):
    export = Export(spark, sample)
    validated_df = judge_keys(
        export.feed(TRANS_FEED).dropna(subset="transid"),
        "transid",
        export.table(TRANSACTIONS),
    )
    assert count_shuffles(get_physical_plan(validated_df)) == 1


@pytest.mark.parametrize("name", ["preview_batches", "top_users_per_merchant"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "PushedFilters: [Or(IsNull(userid),IsNull(updatedtime))]" in plan(
        "check_required_columns"
    )
    assert "ReadSchema: struct<file_path:string,line_no:bigint>" in plan(
        "check_file_headers"
    )
    assert "ReadSchema: struct<userid:bigint,transactiontime:timestamp_ntz>" in plan(
        "cohort_retention"
    )
