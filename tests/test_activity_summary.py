"""User activity aggregation uses memory proportional to the number of users, not transactions."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import to_multiset, get_physical_plan, create_table_df
from tillhouse.analytics.segments import summarize_user_activity
from tillhouse.schema import PROMOTIONS, TRANSACTIONS, USERS


def test_active_days_and_top_app_are_exact_without_sort_after_union(spark):
    epoch = datetime(1970, 1, 1)
    day_offsets = [-65, -64, -1, 0, 0, 1, 63, 64, 127, 128, 20_000]
    visits = [(1, 9 - i % 2, offset) for i, offset in enumerate(day_offsets)] + [
        (2, appid, 5) for appid in (4, -3, 4, -3)
    ]
    transactions = [
        (
            str(i),
            1,
            userid,
            epoch + timedelta(offset, i),
            appid,
            1,
            Decimal("1.50"),
            None,
            None,
        )
        for i, (userid, appid, offset) in enumerate(visits)
    ]
    summary_df = summarize_user_activity(
        create_table_df(spark, USERS, [(3, None, 2, None, epoch, None, None)]),
        create_table_df(spark, PROMOTIONS, []),
        create_table_df(spark, TRANSACTIONS, transactions),
    )
    plan_above_union, union, _ = get_physical_plan(summary_df).partition("Union")
    assert union and "Sort" not in plan_above_union
    assert to_multiset(
        summary_df.select(
            "userid", "transaction_count", "total_amount", "active_days", "top_appid"
        )
    ) == to_multiset(
        [(1, 11, Decimal("16.50"), 10, 9), (2, 4, 6, 1, -3), (3, 0, 0, 0, None)]
    )
