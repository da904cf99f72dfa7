"""Run the streaming jobs over all staged files in a data folder.

Each job stores its checkpoint and tables in `state`. Reusing the same folder resumes the job and processes
only new files. Without `state`, the job starts from the beginning in scratch storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import CAMPAIGNS, GENDER_CODES, PROMO_FEED, TRANS_FEED, USER_FEED
from tillhouse.sources.lake import open_data
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.streaming.transactions import HourlyVolume, NewTransactions
from tillhouse.streaming.users import ProfileUpserts, Sessions
from tillhouse.streaming.vouchers import FirstPayments, Redemptions


def _path(spark: SparkSession, state: str | None) -> str:
    return state or new_scratch_path(spark, "stream")
