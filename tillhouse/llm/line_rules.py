"""Text quality rules: per-document metrics and removal of boilerplate lines repeated across a host's documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    attach,
    column,
    let,
    null_to_empty,
    row_key,
    unused,
    with_column_no_pushdown,
    words,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize, materialized

_WINDOW_WORDS = 8
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    # A line is boilerplate if it appears in more than this many of its host's documents,
    line_documents: int = 10
    # or in more than this fraction of them, provided the count also exceeds `least_line_documents`.
    line_share: float = 0.3
    least_line_documents: int = 4
    least_words: int = 20
    repeated_percent: int = 30
    removed_percent: int = 50

    def depletes(self, n_removed: Column, n_words: Column) -> Column:
        return (n_removed * 100 > n_words * self.removed_percent) | (
            n_words - n_removed < self.least_words
        )


def _window_hashes(items: Column, width: int = 1) -> Column:
    """Hash each sliding window of `_WINDOW_WORDS` items by recursively merging adjacent windows of size `width`."""
    count = F.size(items) - width
    paired = F.zip_with(
        F.slice(items, 1, count),
        F.slice(items, width + 1, count),
        lambda a, b: F.xxhash64(a, b),
    )
    return (
        paired
        if width * 2 == _WINDOW_WORDS
        else let(paired, lambda hashes: _window_hashes(hashes, width * 2))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows whose hash occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_windows, i - 1)["hash"] == entry["hash"]) | (
                F.get(sorted_windows, i + 1)["hash"] == entry["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    sorted_windows = F.sort_array(
        F.transform(
            windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(sorted_windows, find_duplicate_starts), count_covered_words)
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text metrics, all 0 for null or blank text. Runs in O(n log n) in the text length.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols` (occurrences of #*$%&|<>), `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by repeated 8-word windows).
    """
    text = null_to_empty(text)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
    )

    def build_metrics(tokens: Column) -> Column:
        n_repeat_words = F.when(
            F.size(tokens) > _WINDOW_WORDS,
            let(_window_hashes(tokens), _count_repeated_words),
        ).otherwise(0)
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": n_repeat_words,
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return let(words(text), build_metrics)


def _hash_lines(
    documents: DataFrame, key: Column, host: Column, text: Column
) -> DataFrame:
    """Return one row per non-blank line. The `line` and `content` hashes ignore case, spacing and numeric values."""
    normalized_text = F.regexp_replace(F.lower(text), "[0-9]+", "0")
    keyed = documents.select(
        key.alias("key"), F.xxhash64(host).alias("host"), normalized_text.alias("text")
    )

    def summarize_document(tokens: Column) -> Column:
        return F.struct(
            F.xxhash64(tokens).alias("content"), F.size(tokens).alias("total")
        )

    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    lines = with_column_no_pushdown(
        keyed, "whole", let(words(F.col("text")), summarize_document)
    ).select("key", "host", "whole", numbered_lines)
    non_blank_lines = with_column_no_pushdown(
        lines, "words", words(F.col("text"))
    ).filter(F.size("words") > 0)
    return non_blank_lines.select(
        "key",
        "host",
        "whole.*",
        "line_no",
        F.xxhash64("host", "words").alias("line"),
        F.size("words").alias("n"),
    )


def _find_frequent_lines(lines: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Find lines above the frequency thresholds. Duplicate documents count once to avoid being flagged as boilerplate."""
    occurrences = lines.select("host", "line", "content")
    line_counts = occurrences.groupBy("host", "line").agg(
        F.count_distinct("content").alias("holders")
    )
    host_counts = materialize(
        occurrences.groupBy("host").agg(F.count_distinct("content").alias("documents"))
    )
    candidates = line_counts.filter(
        F.col("holders")
        > min(thresholds.line_documents, thresholds.least_line_documents)
    )
    is_frequent = (F.col("holders") > thresholds.line_documents) | (
        F.col("holders") > F.col("documents") * thresholds.line_share
    )
    return (
        lookup_join(candidates, host_counts, "host").filter(is_frequent).select("line")
    )


def _select_lines_to_remove(
    matched_lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Collect the frequent lines to drop from each document into a `removed` column.

    If most documents containing a line would be depleted (lose too many words), the line is treated as body text shared
    by near-duplicates. To avoid losing it entirely, it is retained in the first document that would be depleted.
    """
    lines_by_doc = matched_lines.groupBy("key", "total").agg(
        F.collect_set(F.struct("line_no", "n", "line")).alias("lines")
    )
    is_depleted = thresholds.depletes(
        _word_count(F.col("lines")), F.col("total").cast("bigint")
    )
    with materialized(lines_by_doc.withColumn("depleted", is_depleted)) as flagged_docs:
        doc_lines = flagged_docs.select("key", "total", "depleted", F.inline("lines"))
        retained_key = F.min(
            F.when(
                F.col("depleted") & (F.col("total") >= thresholds.least_words),
                F.col("key"),
            )
        )
        line_stats = doc_lines.groupBy("line").agg(
            retained_key.alias("key"),
            F.avg(F.col("depleted").cast("int")).alias("share"),
        )
        with materialized(line_stats.filter(F.col("share") > 0.5)) as retained_lines:
            removals_by_doc = doc_lines.join(
                retained_lines, ["line", "key"], "left_anti"
            ).groupBy("key")
            return materialize(
                removals_by_doc.agg(
                    F.collect_list(F.struct("line_no", "n")).alias("removed")
                )
            )


def _word_count(lines: Column) -> Column:
    return F.coalesce(
        F.aggregate(lines["n"], F.lit(0).cast("bigint"), lambda acc, x: acc + x),
        F.lit(0),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def apply_line_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    id: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add the `compute_text_metrics` columns, a boilerplate-free `clean_text` and quality flags to `documents`.

    `base_failed` flags texts that are too short or repetitive. The rest are `kept` unless line removal depletes them,
    meaning it drops too large a fraction of their words or leaves too few. `reason` gives the rejection reason, and
    `n_removed_lines` and `n_removed_words` count what was removed. Among near-duplicates that would deplete each other,
    the one with the smallest id keeps its text.

    Null and blank texts fail as too short and are left unchanged; long texts are not truncated. A line exactly at a
    threshold is retained. Null is treated as a separate host. Rows with null or duplicate ids are evaluated on their
    own text, and duplicate rows get the same result. Empty input returns no rows. Other columns pass through unless
    they collide with an output column. Texts are shuffled only if `clean_text` or `text` is read downstream; skew from
    frequent lines is handled by Spark's adaptive join.
    """
    key = row_key(column(id), column(host), column(text))
    with (
        materialized(_hash_lines(documents, key, column(host), column(text))) as lines,
        materialized(_find_frequent_lines(lines, thresholds)) as frequent_lines,
    ):
        removals = _select_lines_to_remove(
            lines.join(frequent_lines, "line", "left_semi"), thresholds
        )

    key_col, metrics_col, removed_col = unused(documents, "key", "measured", "gone")
    annotated = with_column_no_pushdown(
        documents.withColumn(key_col, key),
        metrics_col,
        compute_text_metrics(column(text)),
    )
    annotated = attach(
        annotated, F.col(key_col), removals.withColumnRenamed("removed", removed_col)
    )
    metrics = {
        name: F.col(metrics_col)[name]
        for name in annotated.schema[metrics_col].dataType.names
    }
    n_words = metrics["n_words"]
    n_removed_words = _word_count(F.col(removed_col))
    is_too_short = n_words < thresholds.least_words
    is_repetitive = (
        metrics["n_repeat_words"] * 100 > n_words * thresholds.repeated_percent
    )
    is_depleted = thresholds.depletes(n_removed_words, n_words)
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(is_depleted, "depleted")
    )
    result_columns = {
        "base_failed": is_too_short | is_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
        "n_removed_lines": F.coalesce(F.array_size(removed_col), F.lit(0)).cast(
            "bigint"
        ),
        "n_removed_words": n_removed_words,
        "clean_text": _remove_lines(column(text), F.col(removed_col)["line_no"]),
    }
    return annotated.withColumns(metrics | result_columns).drop(
        key_col, metrics_col, removed_col
    )
