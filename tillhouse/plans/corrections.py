"""Upserts of corrected transactions from redelivered batches, with version history preserved."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import is_in_dates
from tillhouse.operators.admission import count_variants, deduplicate_records
from tillhouse.operators.bloom import sifted
from tillhouse.operators.conform import conform_to_schema, current_load_time
from tillhouse.operators.constraints import padding_rules, with_rejection_reason
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.loading import ValidationOptions, Sink, count_by_day
from tillhouse.plans.repairs import content_based_name, row_hash
from tillhouse.plans.staging import resolve_source_files, write_by_delivery
from tillhouse.schema import BATCH_DATE, MONEY, TRANS_FEED, TRANSACTIONS, Table
from tillhouse.sources.key_index import read_pruned_by_index
from tillhouse.sources.lake import Lake
from tillhouse.sources.ledger import BatchCounts, Delivery, Ledger
from tillhouse.sources.scratch import materialized
from tillhouse.sources.warehouse import FOLDER, WriteTransaction, Snapshot

_KEY = TRANSACTIONS.key
_VALUE_TYPES = {
    name: dtype
    for name, dtype in TRANSACTIONS.types.items()
    if name not in (_KEY, "modifieddate")
}
_NAME_PREFIX = "corrections-"

# Append-only history of every version a correction load wrote or replaced. Each is valid until the next one starts.
VERSIONS = Table.plain(
    "transaction_versions",
    transid="string",
    version_no="bigint",
    **_VALUE_TYPES,
    valid_from="date",
)


def _validate_corrections(
    rows: DataFrame, snapshot: Snapshot, checks: ValidationOptions
) -> DataFrame:
    """Validate and deduplicate the batches, adding each record's `copies` count and rejection `reason`, if any."""
    extra_rules = padding_rules(rows, TRANSACTIONS) if checks.padding else ()
    validated_df = with_rejection_reason(rows, TRANSACTIONS, snapshot.read, extra_rules)
    is_valid = F.col("reason").isNull()
    valid_df = count_variants(
        validated_df.filter(is_valid).drop("reason"), _KEY
    ).withColumns(
        {
            "rows_valid": F.col("copies"),
            "reason": F.when(F.col("variants") > 1, "key_clash"),
        }
    )
    return union_by_name(
        [valid_df.drop("variants"), deduplicate_records(validated_df.filter(~is_valid))]
    )


def _build_new_versions(accepted_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return new or changed records, numbered after the `stored` version. Expects at most one per key per day."""

    def prefilter(df: DataFrame) -> DataFrame:
        return sifted(df, accepted_df, [_KEY])

    candidates_df = prefilter(read_pruned_by_index(snapshot, TRANSACTIONS, accepted_df))
    existing_df = candidates_df.select(
        _KEY, F.struct(*_VALUE_TYPES).alias("stored"), BATCH_DATE, FOLDER
    )
    max_versions_df = (
        prefilter(snapshot.read(VERSIONS).select(_KEY, "version_no"))
        .groupBy(_KEY)
        .agg(F.max("version_no").alias("logged"))
    )
    rounded_df = accepted_df.withColumn("amount", F.col("amount").cast(MONEY))
    incoming_df = rounded_df.select(
        _KEY,
        F.col(BATCH_DATE).alias("valid_from"),
        F.struct(*_VALUE_TYPES).alias("values"),
    )
    window = Window.partitionBy(_KEY).orderBy("valid_from")
    joined_df = incoming_df.join(existing_df, _KEY, "left").join(
        max_versions_df, _KEY, "left"
    )
    joined_df = joined_df.withColumn(
        "before", F.coalesce(F.lag("values").over(window), "stored")
    )
    base_version = F.coalesce("logged", F.col("stored").isNotNull().cast("bigint"))
    return joined_df.filter(~F.col("values").eqNullSafe(F.col("before"))).withColumns(
        {
            "version_no": base_version + F.row_number().over(window),
            "is_current": F.lead("valid_from").over(window).isNull(),
            BATCH_DATE: F.when(
                F.isnull("stored"), F.first("valid_from").over(window)
            ).otherwise(F.col(BATCH_DATE)),
        }
    )


def _get_pending_deliveries(rows: DataFrame, ledger: Ledger) -> dict[date, str]:
    """Name each batch's delivery by content hash and run number, skipping batches identical to their last correction."""
    base_names = dict(
        rows.groupBy(BATCH_DATE)
        .agg(content_based_name(_NAME_PREFIX, row_hash(rows.columns)))
        .collect()
    )
    pending = {}
    for day, delivery_names in ledger.delivery_names(TRANS_FEED, base_names).items():
        previous_runs = [
            name for name in delivery_names if name.startswith(_NAME_PREFIX)
        ]
        if f"{base_names[day]}-{len(previous_runs)}" not in previous_runs:
            pending[day] = f"{base_names[day]}-{len(previous_runs) + 1}"
    return pending


def _write_versions(
    txn: WriteTransaction,
    versions_df: DataFrame,
    folders: list[str],
    load_time: datetime,
    sink: Sink | None,
) -> None:
    """Append versions to the history and upsert the current ones, rewriting only the `folders` with superseded rows."""
    current_df = versions_df.filter("is_current")
    originals_df = current_df.filter(
        "stored IS NOT NULL AND logged IS NULL"
    ).selectExpr(_KEY, "1 AS version_no", "stored.*")
    txn.append(
        VERSIONS,
        union_by_name(
            [
                versions_df.select(_KEY, "version_no", "values.*", "valid_from"),
                originals_df,
            ]
        ),
    )
    upserts_df = conform_to_schema(
        current_df.select(_KEY, "values.*", BATCH_DATE),
        TRANSACTIONS,
        load_time,
        ignore=[BATCH_DATE],
    )
    # Materialize the replaced keys for an accurate size estimate, so a small set avoids shuffling the stored rows.
    with materialized(
        current_df.filter("stored IS NOT NULL").select(_KEY)
    ) as replaced_keys_df:
        txn.rewrite(
            TRANSACTIONS, folders, gone=replaced_keys_df, rows=upserts_df, regroup=True
        )
    if sink:
        sink(TRANSACTIONS, upserts_df.drop(BATCH_DATE))


def correct_transactions(
    lake: Lake,
    rows: DataFrame,
    load_time: datetime | None = None,
    *,
    checks: ValidationOptions = ValidationOptions(),
    sink: Sink | None = None,
) -> dict[date, BatchCounts]:
    """Upsert staged transactions in date order, inserting new records and updating changed ones.

    Invalid rows, and valid rows with conflicting values for a key within a batch, are quarantined. The table keeps
    each transaction's current version under its original batch date, and `VERSIONS` keeps the history. Both are
    committed atomically with the ledger, which records the run as one delivery per batch. Delivery names are derived
    from content, so retries are idempotent, while different rows count as a new correction. If given, `sink` receives
    the written rows before the commit.
    """
    load_time = load_time or current_load_time()
    is_valid = F.col("reason").isNull()
    rows = rows.select(*TRANS_FEED.staged.columns)
    with lake.warehouse.change() as txn:
        ledger, observation = Ledger(txn), Observation()
        if not (delivery_names := _get_pending_deliveries(rows, ledger)):
            return {}
        folders_metric = F.collect_set(FOLDER).alias("folders")
        with (
            materialized(
                _validate_corrections(
                    rows.filter(is_in_dates(BATCH_DATE, delivery_names)), txn, checks
                )
            ) as validated_df,
            materialized(
                _build_new_versions(validated_df.filter(is_valid), txn).observe(
                    observation, folders_metric
                )
            ) as versions_df,
        ):
            written_df = versions_df.select(
                F.col("valid_from").alias(BATCH_DATE), F.lit(1).alias("rows_written")
            )
            counts = count_by_day(
                union_by_name(
                    [validated_df.withColumnRenamed("copies", "rows_read"), written_df]
                )
            )
            corrected_counts = dict(
                versions_df.filter(F.col("version_no") > 1)
                .groupBy("valid_from")
                .count()
                .collect()
            )
            rejected_df = validated_df.filter(~is_valid).select(
                *TRANS_FEED.staged.columns, "copies", "reason"
            )
            write_by_delivery(
                lake.refused_rows(TRANS_FEED), rejected_df, delivery_names
            )
            _write_versions(
                txn, versions_df, observation.get.get("folders", []), load_time, sink
            )
        staged_deliveries = resolve_source_files(
            lake, TRANS_FEED, {day: batch.rows_read for day, batch in counts.items()}
        )
        deliveries = {
            day: Delivery(
                name,
                staged_deliveries.get(day, Delivery()).files,
                rows_corrected=corrected_counts.get(day, 0),
            )
            for day, name in delivery_names.items()
        }
        ledger.record(
            txn, {TRANS_FEED: counts}, load_time, deliveries={TRANS_FEED: deliveries}
        )
    return counts


def transaction_history(snapshot: Snapshot) -> DataFrame:
    """Return the SCD Type 2 history of all transactions. Each version is valid from its batch date until the next.

    `valid_from` is null for a version written by a regular load, and `valid_to` is null for the current version.
    """
    valid_to = F.lead("valid_from").over(Window.partitionBy(_KEY).orderBy("version_no"))
    history_df = snapshot.read(VERSIONS).withColumn("valid_to", valid_to)
    latest_df = history_df.filter(F.col("valid_to").isNull()).select(
        _KEY, "version_no", "valid_from"
    )
    current_df = (
        snapshot.read(TRANSACTIONS)
        .drop("modifieddate")
        .join(latest_df, _KEY, "left")
        .fillna({"version_no": 1})
    )
    return union_by_name([history_df.filter(F.col("valid_to").isNotNull()), current_df])
