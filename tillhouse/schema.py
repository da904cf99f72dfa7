"""The wallet's data model: three daily feeds, their target tables and the constraints on those tables.

Parquet does not enforce constraints, so these declarations drive parsing, validation, defaults and cascades.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

BATCH_DATE = "batch_date"
SLICE = "slice"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(12,2)"
TOTAL = "decimal(38,2)"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Setting `parent` makes it a cascading foreign key to that table."""

    name: str
    type: str = "bigint"
    required: bool = False
    max_length: int | None = None
    unique: bool = False
    parent: Table | None = None
    defaults_to_load_time: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key, and `noun` names the entity that a row represents.

    `filed_by` partitions a large table by batch date or into size-bounded slices, so a change rewrites only some partitions.
    """

    name: str
    fields: tuple[Field, ...]
    noun: str = "row"
    is_lookup: bool = False
    filed_by: str | None = None

    @classmethod
    def plain(cls, name: str, /, **column_types: str) -> Table:
        """Build a table without constraints from column names and their types."""
        return cls(
            name,
            tuple(
                Field(column, data_type) for column, data_type in column_types.items()
            ),
        )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


@dataclass(frozen=True)
class Feed:
    """A daily source feed.

    `header` lists the columns in their default file order, `staged` is the typed but unvalidated staging
    table and `target` is the table the feed loads. `aliases` maps alternative header names to canonical columns.
    """

    name: str
    header: tuple[str, ...]
    event_time: str
    staged: Table
    target: Table
    aliases: tuple[tuple[str, str], ...] = ()

    @property
    def key(self) -> str:
        return self.target.key

    def with_aliases(self, **aliases: str) -> Feed:
        """Return a copy of the feed with additional header aliases, e.g. `with_aliases(time="promotime")`."""
        if unknown_columns := set(aliases.values()) - set(self.header):
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        new_aliases = tuple(
            (alias.lower(), column) for alias, column in aliases.items()
        )
        return replace(self, aliases=self.aliases + new_aliases)


def _build_lookup_table(
    name: str, entity_name: str, key_col: str, label_col: str
) -> Table:
    fields = (
        Field(key_col, required=True),
        Field(label_col, "string", required=True, max_length=64),
    )
    return Table(name, fields, entity_name, is_lookup=True)


_MODIFIED_DATE_FIELD = Field("modifieddate", TIMESTAMP, defaults_to_load_time=True)

GENDER_CODES = _build_lookup_table("gender_codes", "gender", "gender", "gendername")
MERCHANTS = _build_lookup_table("merchants", "merchant", "appid", "appname")
PROFILE_LEVELS = _build_lookup_table(
    "profile_levels", "level", "profilelevel", "profilelevelname"
)
TRANS_TYPES = _build_lookup_table("trans_types", "type", "transtype", "transtypename")

CAMPAIGNS = Table(
    "campaigns",
    (
        Field("campaignid", required=True),
        Field("campaigntype"),
        Field("expiredate", TIMESTAMP, required=True),
        Field("expiretime", required=True),
        Field("startdate", TIMESTAMP),
        _MODIFIED_DATE_FIELD,
    ),
    noun="campaign",
    is_lookup=True,
)

# userid and appid are deliberately not foreign keys: most vouchers and payments come from users
# without a profile, and most apps are not listed as merchants.
PROMOTIONS = Table(
    "stored_promotions",
    (
        Field("vouchercode", "string", required=True, max_length=64),
        Field("userid", required=True),
        Field("status", "string", required=True, max_length=32),
        Field("campaignid", required=True, parent=CAMPAIGNS),
        Field("promotime", TIMESTAMP, required=True),
        _MODIFIED_DATE_FIELD,
    ),
    noun="voucher",
    filed_by=BATCH_DATE,
)

USERS = Table(
    "stored_users",
    (
        Field("userid", required=True),
        Field("birthdate", "date"),
        Field("profilelevel", parent=PROFILE_LEVELS),
        Field("gender", "string", max_length=32),
        Field("updatedtime", TIMESTAMP, required=True),
        Field("vouchercode", "string", max_length=64, unique=True, parent=PROMOTIONS),
        _MODIFIED_DATE_FIELD,
    ),
    noun="user",
    filed_by=SLICE,
)

TRANSACTIONS = Table(
    "stored_transactions",
    (
        Field("transid", "string", required=True, max_length=64),
        Field("transstatus", required=True),
        Field("userid", required=True),
        Field("transactiontime", TIMESTAMP, required=True),
        Field("appid", required=True),
        Field("transtype", required=True, parent=TRANS_TYPES),
        Field("amount", MONEY, required=True),
        Field("pmcid"),
        _MODIFIED_DATE_FIELD,
    ),
    noun="transaction",
    filed_by=BATCH_DATE,
)

# In dependency order: parent tables come before their children.
TABLES = (
    GENDER_CODES,
    MERCHANTS,
    PROFILE_LEVELS,
    TRANS_TYPES,
    CAMPAIGNS,
    PROMOTIONS,
    USERS,
    TRANSACTIONS,
)
FACTS = (PROMOTIONS, TRANSACTIONS)

USER_FEED = Feed(
    "users",
    header=("userid", "birthdate", "profilelevel", "gender", "updatedtime"),
    event_time="updatedtime",
    staged=Table.plain(
        "user_feed",
        userid="bigint",
        birthdate="date",
        profilelevel="bigint",
        gender="bigint",
        updatedtime=TIMESTAMP,
        batch_date="date",
    ),
    target=USERS,
)

PROMO_FEED = Feed(
    "promotions",
    header=("userid", "vouchercode", "status", "campaignid", "promotime"),
    event_time="promotime",
    staged=Table.plain(
        "promo_feed",
        vouchercode="string",
        userid="bigint",
        status="string",
        campaignid="bigint",
        promotime=TIMESTAMP,
        batch_date="date",
    ),
    target=PROMOTIONS,
)

TRANS_FEED = Feed(
    "transactions",
    header=(
        "transid",
        "transstatus",
        "userid",
        "transactiontime",
        "appid",
        "transtype",
        "amount",
        "pmcid",
    ),
    event_time="transactiontime",
    staged=Table.plain(
        "trans_feed",
        transid="string",
        transstatus="bigint",
        userid="bigint",
        transactiontime=TIMESTAMP,
        appid="bigint",
        transtype="bigint",
        amount="double",
        pmcid="bigint",
        batch_date="date",
    ),
    target=TRANSACTIONS,
)

# In load order: a user may reference a voucher, so promotions are loaded first.
FEEDS = (PROMO_FEED, USER_FEED, TRANS_FEED)

# Rejected rows from any feed that were corrected and resubmitted, each with the batch that it corrects.
FEED_REPAIRS = Table.plain(
    "feed_repairs",
    feed="string",
    **USER_FEED.staged.types | PROMO_FEED.staged.types | TRANS_FEED.staged.types,
)

# Transactions sent for review. The verdict is 'sound', 'fraud' or 'mistake', or null while pending.
REVIEWS = Table.plain(
    "reviewed_transactions",
    reviewid="bigint",
    **{name: TRANS_FEED.staged.types[name] for name in TRANS_FEED.header},
    verdict="string",
)

# A randomized trial of voucher offers, with each user's spend over the following four weeks.
VOUCHER_TRIAL = Table.plain(
    "voucher_trial", userid="bigint", wave="bigint", offered="boolean", spend=MONEY
)

# Source files stored as a table, one row per line.
SOURCE_LINES = Table.plain(
    "source_lines", file_path="string", line_no="bigint", line_text="string"
)
