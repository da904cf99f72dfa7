"""Reconstruct conversation threads from messages that quote each other, as in email and forums.

Quoted passages are hashed and joined to their most recent source message, which determines each message's parent.
Pointer jumping then resolves its thread and depth. No step holds a whole conversation in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    column,
    let,
    null_to_empty,
    with_column_no_pushdown,
    words,
)
from tillhouse.operators.bloom import apply_bloom_filter
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ranking import with_cumulative_sums
from tillhouse.sources.scratch import materialize, materialized

_QUOTE_MARKS = r"^[ \t>]*"
# Attribution lines that email clients put before a quote, in English, French, German and Spanish.
_ATTRIBUTION = r"(?iu)\b(wrote|writes|said|a écrit|schrieb|escribió) ?:\s*$"
_FENCE = r" {0,3}(```|~~~)"
# Matches a fenced code block (up to its closing fence or the end of the text) or a single line.
_BLOCK_OR_LINE = rf"(?sd)(?:\A|\G(?<=\n))((?={_FENCE}[^`\n]*\n).*?(?:\n {{0,3}}\2[^\n]*|\z)|[^\n]*)\n?"


def _parse_lines(text: Column) -> Column:
    """Parse each line into its `raw` text, quote `level`, normalized `plain` text and an `own` flag for author text.

    Fenced code is never treated as a quote. Attribution lines have `own` set to false and an empty `plain`.
    """

    def parse_line(line: Column, is_fenced: Column) -> Column:
        prefix = F.when(is_fenced, "").otherwise(
            F.regexp_extract(line, _QUOTE_MARKS, 0)
        )
        plain = F.array_join(words(F.lower(F.ltrim(line, F.lit(" \t>")))), " ")
        return F.struct(
            line.alias("raw"),
            F.length(F.translate(prefix, " \t", "")).alias("level"),
            plain.alias("plain"),
        )

    def parse_block(block: Column) -> Column:
        return let(
            F.split(block, "\n"),
            lambda lines: F.transform(
                lines, lambda line: parse_line(line, F.size(lines) > 1)
            ),
        )

    def mark_attributions(lines: Column) -> Column:
        def mark_line(line: Column, i: Column) -> Column:
            precedes_quote = F.coalesce(
                F.get(lines, i + 1)["level"] > line["level"], F.lit(False)
            )
            attribution = line.withField("plain", F.lit("")).withField(
                "own", F.lit(False)
            )
            is_attribution = precedes_quote & line["raw"].rlike(_ATTRIBUTION)
            return F.when(is_attribution, attribution).otherwise(
                line.withField("own", line["level"] == 0)
            )

        return F.transform(lines, mark_line)

    blocks = F.regexp_extract_all(
        F.replace(null_to_empty(text), F.lit("\r\n"), F.lit("\n")),
        F.lit(_BLOCK_OR_LINE),
    )
    return let(F.flatten(F.transform(blocks, parse_block)), mark_attributions)


def _find_line_indices(
    lines: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    return F.array_compact(
        F.transform(lines, lambda line, i: F.when(predicate(line, i), i))
    )


def _find_quoted_line_indices(lines: Column) -> Column:
    return _find_line_indices(
        lines, lambda line, _: (line["level"] > 0) & (line["plain"] != "")
    )


def _extract_passages(lines: Column, scope: Column) -> Column:
    """Return the `hash`, `level`, `chars`, and `first` and `last` line index of each paragraph and each line.

    Paragraph hashes still match when the quoted text has been rewrapped.
    """

    def find_boundaries(step: int) -> Column:
        def is_boundary(line: Column, i: Column) -> Column:
            adjacent = F.get(lines, i + step)
            same_paragraph = F.coalesce(
                (adjacent["level"] == line["level"]) & (adjacent["plain"] != ""),
                F.lit(False),
            )
            return (line["plain"] != "") & ~same_paragraph

        return _find_line_indices(lines, is_boundary)

    def build_passage(first: Column, last: Column) -> Column:
        def to_struct(plain: Column) -> Column:
            fields = {
                "hash": F.xxhash64(scope, plain),
                "level": lines[first]["level"],
                "chars": F.length(plain),
            }
            return F.struct(
                *[
                    value.alias(name)
                    for name, value in (fields | {"first": first, "last": last}).items()
                ]
            )

        return let(
            F.array_join(
                F.transform(F.sequence(first, last), lambda i: lines[i]["plain"]), " "
            ),
            to_struct,
        )

    def expand_paragraph(first: Column, last: Column) -> Column:
        paragraph = F.array(build_passage(first, last))
        per_line = F.transform(F.sequence(first, last), lambda i: build_passage(i, i))
        return F.when(first == last, paragraph).otherwise(F.concat(paragraph, per_line))

    return F.flatten(
        F.zip_with(find_boundaries(-1), find_boundaries(1), expand_paragraph)
    )


def _extract_author_text(lines: Column, unmatched_indices: Column) -> Column:
    """Return the author's own text, plus the quoted lines at `unmatched_indices` and their lead-in lines."""
    empty_indices = _find_line_indices(lines, lambda line, _: line["plain"] == "")
    lead_ins = F.array_intersect(
        empty_indices,
        F.flatten(F.transform(unmatched_indices, lambda i: F.array(i - 1, i - 2))),
    )
    retained = F.sort_array(
        F.array_union(
            _find_line_indices(lines, lambda line, _: line["own"]),
            F.concat(unmatched_indices, lead_ins),
        )
    )
    return F.btrim(
        F.array_join(F.transform(retained, lambda i: lines[i]["raw"]), "\n"),
        F.lit("\n\r\t "),
    )


def _find_quote_sources(quotes: DataFrame, authored: DataFrame) -> DataFrame:
    """Set each quote's `parent` to the latest earlier message that authored its passage, however many did."""
    sources = (
        authored.join(quotes.select("hash").distinct(), "hash")
        .distinct()
        .withColumn("level", F.lit(0))
    )
    # Sort a message's quotes before its own text so that it cannot become its own parent.
    order = [F.col("message"), F.col("level").desc(), F.col("first")]
    is_source = F.col("level") == 0
    ranked = with_cumulative_sums(
        union_by_name([quotes.distinct(), sources]),
        ["hash"],
        order,
        nth=is_source.cast("int"),
    )
    parents = ranked.filter(is_source).select(
        "hash", "nth", F.col("message").alias("parent")
    )
    return (
        ranked.filter(~is_source)
        .join(parents, ["hash", "nth"])
        .select(*quotes.columns, "parent")
    )


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Return the `parent` and `matched` line indices of each message that quotes earlier messages.

    The parent is the source of the most quoted text at the shallowest matched quote level.
    """
    passages = parsed.select("scope", "message", F.inline("passages"))
    message = F.col("message")
    authored = passages.filter("level = 0").select("hash", "message")
    quoted = passages.filter("level > 0")
    source_ranges = authored.groupBy("hash").agg(
        F.min(message).alias("earliest"), F.max(message).alias("parent")
    )
    with (
        materialized(source_ranges) as sources,
        materialized(
            quoted.join(sources, "hash")
            .filter(message > F.col("earliest"))
            .drop("earliest")
        ) as quotes,
    ):
        # Fast path: a passage's latest source nearly always precedes the quote, so no as-of lookup is needed.
        resolved, unresolved = quotes.filter(message > F.col("parent")), quotes.filter(
            message <= F.col("parent")
        )
        if not unresolved.isEmpty():
            resolved = union_by_name(
                [resolved, _find_quote_sources(unresolved.drop("parent"), authored)]
            )
        by_source = resolved.repartition("scope", "message").groupBy(
            "scope", "message", "parent", "level"
        )
        scores = by_source.agg(
            F.sum("chars").alias("chars"),
            F.collect_set(F.sequence("first", "last")).alias("at"),
        )
        best_parent = F.max(F.struct(-F.col("level"), "chars", "parent"))["parent"]
        matched = F.array_distinct(F.flatten(F.flatten(F.collect_list("at"))))
        return materialize(
            scores.groupBy("scope", "message").agg(
                best_parent.alias("parent"), matched.alias("matched")
            )
        )


def _strip_matched_quotes(
    keyed: DataFrame, parsed: DataFrame, parents: DataFrame
) -> DataFrame:
    """Remove matched quotes from each message's text. Only messages with unmatched quotes are parsed again."""
    join_keys = ["scope", "message"]
    empty_array = F.array().cast("array<int>")
    joined = (
        parsed.select(*join_keys, "quoted")
        .filter(F.size("quoted") > 0)
        .distinct()
        .join(parents, join_keys, "left")
    )
    unmatched = joined.select(
        *join_keys,
        F.array_except("quoted", F.coalesce("matched", empty_array)).alias("strange"),
    )
    unmatched = materialize(unmatched.filter(F.size("strange") > 0))
    texts = parsed.select(*join_keys, "text").dropDuplicates(join_keys)
    if unmatched.isEmpty():
        return texts
    to_reparse = (
        apply_bloom_filter(keyed, unmatched, join_keys)
        .dropDuplicates(join_keys)
        .join(unmatched, join_keys)
    )
    cleaned_text = let(
        _parse_lines(F.col("text")),
        lambda lines: _extract_author_text(lines, F.col("strange")),
    )
    return union_by_name(
        [
            texts.join(unmatched, join_keys, "left_anti"),
            to_reparse.select(*join_keys, cleaned_text.alias("text")),
        ]
    )


def _resolve_threads(parents: DataFrame) -> DataFrame:
    """Add each reply's `root` and `depth` using pointer jumping.

    Each iteration doubles the distance covered along the ancestor chain. A reply drops out once it reaches the root or
    an already resolved reply, so a few deep threads do not cause the many shallow ones to be recomputed.
    """
    pending = parents.withColumns(
        {
            "root": F.col("parent"),
            "depth": F.lit(1).cast("bigint"),
            "arrived": F.lit(False),
        }
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = union_by_name([pending, *resolved]).select(
            "scope",
            F.col("message").alias("root"),
            F.struct("root", "depth", "arrived").alias("above"),
        )
        updates = {
            "root": F.coalesce("above.root", "root"),
            "depth": F.col("depth") + F.coalesce("above.depth", F.lit(0)),
            "arrived": F.coalesce("above.arrived", F.lit(True)),
        }
        jumped = (
            pending.join(ancestors, ["scope", "root"], "left")
            .withColumns(updates)
            .drop("above")
        )
        metrics = Observation()
        checkpoint = materialize(
            jumped.observe(metrics, F.count_if(~F.col("arrived")).alias("climbing"))
        )
        resolved.append(checkpoint.filter("arrived"))
        pending = checkpoint.filter(~F.col("arrived"))
        if not metrics.get.get("climbing"):
            return union_by_name(resolved).drop("arrived")


def link_quotations(
    messages: DataFrame,
    *,
    scope: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per message with `conv_id`, `turn`, `role`, its `text` without quotes, and its thread position.

    A message can quote messages in the same `scope` that precede it by `order`. `reply_to` is the quoted turn,
    `thread` is the root turn, and `depth` is the distance from the root. `position` is a zero-based index within the
    scope, ordered by thread and then depth, so a reply always follows its parent. If the directly quoted message is
    missing, a deeper quote level links to the nearest available ancestor.

    Only quotes matched to a message are removed, along with their attribution lines. Fenced code and unmatched quotes
    are preserved. A passage with several sources is attributed to the latest one before the quote, and ties between
    parents go to the later message. A message with no matched quote starts a thread, so a conversation without quotes
    keeps its order. Null text is treated as empty, long text is not truncated, null scopes form one group, and null
    turns sort first. Identical rows are deduplicated, and empty input returns no rows. Other columns are ignored.
    """
    message_key = F.struct(
        column(order).alias("turn"),
        column(role).alias("role"),
        F.xxhash64(null_to_empty(column(text))).alias("content"),
    )
    keyed = messages.select(
        F.struct(column(scope).alias("id")).alias("scope"),
        message_key.alias("message"),
        column(text).alias("text"),
    )
    lines = F.col("lines")
    derived_cols = {
        "text": _extract_author_text(lines, F.array().cast("array<int>")),
        "passages": _extract_passages(lines, F.col("scope")),
        "quoted": _find_quoted_line_indices(lines),
    }
    parsed = materialize(
        with_column_no_pushdown(keyed, "lines", _parse_lines(F.col("text")))
        .withColumns(derived_cols)
        .drop("lines")
    )
    parents = _resolve_parents(parsed)

    threads = _resolve_threads(parents.drop("matched"))
    threaded = (
        parsed.select("scope", "message")
        .distinct()
        .join(threads, ["scope", "message"], "left")
    )
    threaded = threaded.withColumns(
        {"root": F.coalesce("root", "message"), "depth": F.coalesce("depth", F.lit(0))}
    )
    ordered = with_cumulative_sums(
        threaded,
        ["scope"],
        [F.col("root"), F.col("depth"), F.col("message")],
        position=F.lit(1),
    )
    return ordered.join(
        _strip_matched_quotes(keyed, parsed, parents), ["scope", "message"]
    ).select(
        F.col("scope.id").alias("conv_id"),
        "message.turn",
        "message.role",
        "text",
        F.col("parent.turn").alias("reply_to"),
        F.col("root.turn").alias("thread"),
        "depth",
        (F.col("position") - 1).alias("position"),
    )


def format_chats(linked: DataFrame, part_messages: int = 256) -> DataFrame:
    """Format the output of `link_quotations` as chats with `conv_id`, `part`, `messages` in reply order, and `text`.

    Conversations longer than `part_messages` are split into several parts. In `text`, each message is rendered as
    <|role|> on its own line, followed by its content. A null role is rendered as "unknown".
    """
    message = F.struct(
        "position", "turn", "reply_to", "role", F.col("text").alias("content")
    )
    part = F.expr(f"position div {part_messages}").alias("part")
    chats = linked.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )

    def render_message(msg: Column) -> Column:
        return F.concat(
            F.lit("<|"),
            F.coalesce(msg["role"], F.lit("unknown")),
            F.lit("|>\n"),
            msg["content"],
        )

    return chats.withColumn(
        "text", F.array_join(F.transform("messages", render_message), "\n")
    )
