"""A small test export with a high density of edge cases and invalid records.

All data is synthetic, including the corrupted lines. Values are sampled from short lists, so ties, duplicates
and key conflicts are common. The data is skewed towards one user, one timestamp and one record.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillhouse.schema import FEED_REPAIRS, PROMO_FEED, TRANS_FEED, USER_FEED, Feed

SKEWED_USER_ID = 7
# This local time does not exist in New York, the test session's time zone, because of the DST transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

_USERS = [SKEWED_USER_ID] * 12 + list(range(10, 34)) + [-(2**63), 2**63 - 1]
_BATCH_DATES = [date(2024, 1, day) for day in (1, 2, 3, 9, 10, 12, 20, 21, 31)] + [
    date(2024, 2, 2),
    date(2024, 3, 10),
]
_BIRTHDATES = [
    date(1900, 1, 1),
    date(1994, 1, 1),
    date(1994, 1, 2),
    date(2024, 1, 1),
    date(2024, 1, 2),
    None,
]
_AMOUNTS = [
    1.005,
    -0.125,
    0.0,
    -0.0,
    2.675,
    19.99,
    250.0,
    1e-7,
    9999999999.99,
    9999999999.994,
]
_INVALID_AMOUNTS = [
    9999999999.995,
    -1e10,
    1e300,
    float("nan"),
    float("inf"),
    float("-inf"),
    None,
]
_EDGE_CASE_KEYS = [
    "",
    " ",
    "k" * 64,
    "k" * 64 + "  ",
    "k" * 65,
    "😀" * 64,
    "😀" * 65,
    "～",
    "k1 ",
    " k1",
    "K1",
    "é",
    "É",
]
_STATUSES = ["USED"] * 6 + [
    "used",
    " Used ",
    "USED\t",
    "uſed",
    "ISSUED",
    "s" * 32 + " ",
    "s" * 33,
]
_TIME_JITTERS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 30, 60, 61, 24 * 60, 48 * 60, 168 * 60, -168 * 60)
]
_BASE_TIMES = [
    DST_GAP_TIME,
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 9, 30, 23, 30),
    datetime(2024, 1, 9),
]

_LOOKUPS = {
    "gender_codes": [(1, "woman"), (2, "man"), (3, " não dito ")],
    "profile_levels": [(1, "guest"), (2, "verified"), (3, "business")],
    "trans_types": [(1, "top-up"), (2, "purchase"), (5, "unused")],
    "merchants": [
        (app_id, f"Shop {app_id % 4}") for app_id in (-3, 1, 2, 3, 10, 20, 99)
    ],
    "campaigns": [
        (1, 2, datetime(2023, 10, 31, 23, 59, 59, 999999), 86400 * 40),
        (2, 1, datetime(2023, 11, 1), 0),
        (3, None, DST_GAP_TIME + timedelta(days=1), 86400),
        (4, 2, datetime(2024, 1, 9), 2**63 - 1),
        (5, 2, datetime(2024, 1, 9), -(2**63)),
        (6, 2, datetime(2023, 1, 1, 0, 0, 0, 500000), -3600),
    ],
}

_USER_HEADER = "userid\tbirthdate\tprofileLevel\tgender\tupdatedTime"
_PROMO_HEADER = "userid\tvoucherCode\tstatus\tcampaignID\tpromoTime"
_TRANS_HEADER = (
    "transId\ttransStatus\tuserid\ttransactionTime\tappId\ttransType\tamount\tpmcId"
)
_INTEGER_STRINGS = [
    "-0",
    "007",
    "9223372036854775807",
    "9223372036854775808",
    "+1",
    " 1",
    "1 ",
    "1.0",
    "١",
    "1\u2028",
]
_TIMESTAMP_STRINGS = [
    "2024-03-10 02:30:00.123456",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59.9",
    "2024-03-01 10:00:00.1234567",
    "2024-03-01 24:00:00",
    "2024-03-01 23:59:60",
    "2024-02-30 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00Z",
    "2024-03-01",
    "0000-01-01 00:00:00",
]

FILES = {
    "users/2024-03-01/a.csv": [
        _USER_HEADER,
        *[
            f"{text}\t1990-01-01\t1\t1\t2024-03-01 10:00:00"
            for text in _INTEGER_STRINGS
        ],
        *[f"11\t1990-01-01\t2\t2\t{text}" for text in _TIMESTAMP_STRINGS],
        *[
            f"12\t{text}\t\t3\t2024-03-01 10:00:00"
            for text in ("2024-02-29", "2023-02-29", "1582-10-10", "1990-1-1")
        ],
        "",
        "\t\t\t\t",
        _USER_HEADER,
        "13\t1990-01-01\t1",
        "13\t1990-01-01\t1\t1\t2024-03-01 10:00:00\t",
        "x\ty\t1\t1\t2024-03-01 10:00:00",
    ],
    "users/2024-03-01/b c+d%20e.csv": [
        "UPDATEDTIME\tUserID\tgender",
        "2024-03-01 11:00:00\t14\t1",
        "soon\tx\t1",
    ],
    "users/2024-03-02/header only.csv": [_USER_HEADER],
    "users/2024-03-03/unknown.csv": [
        "userid\tamount\t Gender\tbatch_date\ta.b",
        "1\t2.5\tx\t1\t",
        "1\tfree\t1\t2\t",
    ],
    "users/2024-03-03/repeated.csv": ["userid\tgender\tUSERID", "1\t1\t1", "1\t1\tx"],
    "users/2024-03-04/blank first line.csv": ["", _USER_HEADER, "solo"],
    "users/2024-03-05/only repeated.csv": ["gender\tgender", "1\t1"],
    "users/2024-02-30/a.csv": [_USER_HEADER, "1\t\t\t1\t2024-03-01 10:00:00"],
    "users/2024-03-01/deeper/a.csv": [_USER_HEADER, "1\t\t\t1\t2024-03-01 10:00:00"],
    "Users/2024-03-01/a.csv": [_USER_HEADER, "1\t\t\t1\t2024-03-01 10:00:00"],
    "promotions/2024-03-01/a.csv": [
        _PROMO_HEADER,
        '7\t"quoted\t USED \t1\t2024-03-01 10:00:00',
        "7\tnew\tUSED\t1\t2024-03-01 10:00:00",
        "7\tnew\tUSED\t1\t2024-03-01 10:00:00.0",
        "8\tclash\tUSED\t1\t2024-03-01 10:00:00",
        "9\tclash\tUSED\t1\t2024-03-01 10:00:00",
        f"9\t{'😀' * 65}\tUSED\t1\t2024-03-01 10:00:00",
    ],
    "promotions/2024-03-03/_é:[1]*.csv": [
        _PROMO_HEADER,
        "9\tclash\tUSED\t2\t2024-03-01 10:00:00",
        "9\tcut",
    ],
    "promotions/2024-03-03/_hidden.csv": [
        _PROMO_HEADER,
        "9\thidden\tUSED\t2\t2024-03-01 10:00:00",
    ],
    "promotions/2024-03-05/.only.csv": [
        _PROMO_HEADER,
        "9\tpadded \tUSED\t2\t2024-03-01 10:00:00",
    ],
    "promotions/2024-03-03/text only.csv": [
        "voucherCode\tstatus",
        "voucherCode\tstatus",
        "#1\t\\N",
    ],
    "promotions/2024-03-04/a.CSV": [
        _PROMO_HEADER,
        "1\tignored\tUSED\t1\t2024-03-01 10:00:00",
    ],
    "promotions/2024-03-07/a.csv.tmp": [
        _PROMO_HEADER,
        "1\tignored\tUSED\t1\t2024-03-01 10:00:00",
    ],
    "transactions/2024-02-28/a.csv": [
        _TRANS_HEADER,
        *[
            f"t{i}\t1\t7\t2024-03-01 10:00:00\t1\t1\t{amount}\t"
            for i, amount in enumerate(
                ["1.005", "-0", "9" * 400, "1.", ".5", "1e3", "NaN", "9999999999.995"]
            )
        ],
    ],
    "transactions/2024-03-01/a.csv": [
        _TRANS_HEADER,
        "t0\t1\t7\t2024-03-01 10:00:00\t1\t1\t2\t2147483648",
    ],
    "transactions/2024-03-01/b.csv": ["transId\ttransactionTime", "t9\t2024-03-01"],
    "mapping/gender.csv": [
        "9\theader",
        "1\trenamed",
        "4\tfirst",
        "4\t last ",
        "4\t",
        "5\ta\tb",
        f"6\t{'x' * 64} ",
    ],
    "mapping/appid.csv": [
        "appid appname",
        "7   Two  Words\t",
        "8  ",
        " 9 Indented",
        "-0 😀",
        "1 Stored",
    ],
    "mapping/transtype.csv": ["transtype\ttranstypename"],
    "configs/campaign.csv": [
        '"campaignID\tcampaignType\texpireDate\texpireTime"',
        '"1\t1\t2030-01-01 00:00:00\t0"',
        '"8\t1\t2030-01-01 00:00:00\t0"',
        '"8\t\t2024-03-11 02:30:00.25\t86400"',
        '"8\tx\t2031-01-01 00:00:00\t0"',
        "9\t1\t2030-01-01 00:00:00\t0",
        '"10\t1\t0001-01-01 00:00:00\t1"',
        '"',
    ],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_timestamp() -> datetime:
        return choice(_BASE_TIMES) + choice(_OFFSETS) + choice(_TIME_JITTERS)

    def random_key() -> str:
        return (
            choice(_EDGE_CASE_KEYS) if rng.random() < 0.15 else f"k{rng.randrange(150)}"
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        duplicates = [
            (*row[:-1], choice([row[-1], choice(_BATCH_DATES)]))
            for row in rng.sample(rows, len(rows) // 4)
        ]
        return rng.sample(rows + duplicates, len(rows) + len(duplicates))

    def random_amount() -> Decimal:
        return Decimal(
            choice(
                [
                    "1.01",
                    "-0.13",
                    "0.00",
                    "19.99",
                    "250.00",
                    "9999999999.99",
                    "-9999999999.99",
                ]
            )
        )

    def make_user_row() -> tuple:
        lookup_codes = maybe_null(choice([1, 1, 2, 3, 9])), maybe_null(
            choice([1, 1, 2, 3, 9])
        )
        return (
            maybe_null(choice(_USERS)),
            choice(_BIRTHDATES),
            *lookup_codes,
            maybe_null(random_timestamp()),
            choice(_BATCH_DATES),
        )

    def make_promo_row() -> tuple:
        values = (
            random_key(),
            choice(_USERS + [50, 51]),
            choice(_STATUSES),
            choice([1, 1, 2, 3, 3, 4, 5, 8, 9]),
            random_timestamp(),
        )
        return *map(maybe_null, values), choice(_BATCH_DATES)

    def make_trans_row() -> tuple:
        amount = choice(_AMOUNTS if rng.random() < 0.9 else _INVALID_AMOUNTS)
        values = (
            random_key(),
            choice([1, 0]),
            choice(_USERS + [52]),
            random_timestamp(),
            choice([1, 2, 4, 5, 6]),
            choice([1, 1, 2, 9]),
        )
        return (
            *map(maybe_null, values),
            amount,
            choice([None, 51]),
            choice(_BATCH_DATES),
        )

    def make_chained_batches(row: tuple) -> list[tuple]:
        """Build valid batches with overlapping keys, so whether a batch is accepted depends on the previous one."""
        batch_keys = [["a", "b"], ["b", "c"], ["c", "d"], ["d", "a"], ["e"]]
        return [
            (key, *row, date(2024, 2, 10 + day_offset))
            for day_offset, keys in enumerate(batch_keys)
            for key in keys
        ]

    voucher_codes = sorted(
        {random_key() for _ in range(70)} | {"k1", "K1", "k1 ", " tidy me "}
    )
    stored_promotions = [
        (
            code,
            choice(_USERS),
            choice(_STATUSES),
            choice([1, 2, 3, 4, 9]),
            random_timestamp(),
            None,
        )
        for code in voucher_codes
    ] + [(f"same{i}", SKEWED_USER_ID, "USED", 1, DST_GAP_TIME, None) for i in range(15)]
    user_voucher_codes = [
        "k1",
        " tidy me ",
        " tidy me ",
        "K1",
        "dangling",
        *rng.sample(voucher_codes, 6),
    ]
    stored_users = [
        (
            user_id,
            choice(_BIRTHDATES),
            choice([1, 2, 9, None]),
            choice(["man", "Man", "", None]),
            random_timestamp(),
            code,
            None,
        )
        for user_id, code in zip(
            sorted(set(_USERS))[:20], [None] * 9 + user_voucher_codes, strict=True
        )
    ]
    app_ids = [-3, 1, 2, 3, 10, 20, 4]
    stored_transactions = [
        (
            trans_id,
            choice([1, 0]),
            choice(_USERS),
            random_timestamp(),
            choice(app_ids),
            choice([1, 2, 9]),
            random_amount(),
            None,
            None,
        )
        for trans_id in sorted({random_key() for _ in range(40)})
        + [f"s{i}" for i in range(400)]
    ] + [
        (f"same{i}", 1, SKEWED_USER_ID, DST_GAP_TIME, 1, 1, random_amount(), 51, None)
        for i in range(30)
    ]

    hot_record = (
        "hot",
        1,
        SKEWED_USER_ID,
        DST_GAP_TIME,
        1,
        1,
        1.005,
        None,
        _BATCH_DATES[0],
    )
    injected_rows = [hot_record] * 150 + make_chained_batches(hot_record[1:-1])
    tables = {
        **_LOOKUPS,
        "user_feed": add_duplicates([make_user_row() for _ in range(400)]),
        "promo_feed": add_duplicates([make_promo_row() for _ in range(250)])
        + make_chained_batches((10, "USED", 1, DST_GAP_TIME)),
        "trans_feed": add_duplicates([make_trans_row() for _ in range(400)])
        + injected_rows,
        "stored_users": stored_users,
        "stored_promotions": stored_promotions,
        "stored_transactions": stored_transactions,
        "source_lines": [
            (path, 3 * i - 4, line)
            for path, lines in FILES.items()
            for i, line in enumerate(lines)
        ],
    }

    def make_repair_row(feed: Feed, values: tuple) -> tuple:
        """Build a repair row that also sets a column of another feed. Its feed name and batch are usually valid."""
        record = {
            "pmcid": choice([1, 2]),
            "status": "stray",
            **dict(zip(feed.staged.columns, values, strict=True)),
        }
        record["feed"] = feed.name if rng.random() < 0.9 else feed.name.upper()
        record["batch_date"] = (
            record["batch_date"] if rng.random() < 0.9 else date(2020, 1, 1)
        )
        return tuple(map(record.get, FEED_REPAIRS.columns))

    row_factories = (
        (USER_FEED, make_user_row),
        (PROMO_FEED, make_promo_row),
        (TRANS_FEED, make_trans_row),
    )
    repairs = [
        make_repair_row(feed, values)
        for feed, make_row in row_factories
        for values in add_duplicates([make_row() for _ in range(60)])
    ]
    return tables | {"feed_repairs": repairs}
