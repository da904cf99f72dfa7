"""Detect license notices anywhere in a text, even if they are reworded, rewrapped or have placeholders filled in."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.columns import column, with_column_no_pushdown
from tillhouse.llm.license_templates import (
    ALL_TEMPLATES,
    FILLER_WORDS,
    NEGATIONS,
    QUALIFIERS,
    Template,
)
from tillhouse.llm.patience import Pair, align_words

# The SPDX term for a notice whose license cannot be determined.
UNKNOWN_LICENSE = "NOASSERTION"

_WORD_PATTERN = re.compile("[0-9A-Za-z]+")
_MATCHES_TYPE = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)
# Maximum length of a notice, as a multiple of its template's word count.
_MAX_SPAN_RATIO = 1.5
_NEGATED = ""


class LicenseMatch(NamedTuple):
    """A detected notice with its span in code points.

    `coverage` is the matched fraction of the template's words or of the notice's words, whichever is lower.
    """

    license: str
    coverage: float
    start: int
    end: int


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _select_seed_positions(
    template_words: Sequence[str], keywords: Sequence[str], min_coverage: float
) -> list[int]:
    """Select template positions such that every match includes at least one.

    Use the first keyword if there is one. Otherwise use the rarest words, one more than a match is allowed to miss.
    """
    if keywords:
        return [template_words.index(keywords[0])]
    counts = Counter(template_words)
    rarest_first = sorted(
        range(len(template_words)),
        key=lambda pos: (counts[template_words[pos]], -len(template_words[pos])),
    )
    return rarest_first[
        : sum(
            num_matched / len(template_words) >= min_coverage
            for num_matched in range(1, len(template_words) + 1)
        )
    ]


def _resolve_license(
    template: Template,
    keywords: set[str],
    words: Sequence[str],
    alignment: Sequence[Pair],
) -> str:
    """Determine the license for an alignment by checking the words it skipped.

    Skipped words can negate a declaration or indicate a different license. Quoted texts have no license name to alter.
    """
    positions = [pos for _, pos in alignment]
    if not (keyword_positions := [pos for pos in positions if words[pos] in keywords]):
        return template.license
    skipped_positions = set(range(positions[0], positions[-1])).difference(positions)
    preceding_words = words[max(0, positions[0] - alignment[0][0] - 1) : positions[0]]
    if NEGATIONS.intersection(
        [
            *preceding_words,
            *[words[pos] for pos in skipped_positions if pos < keyword_positions[0]],
        ]
    ):
        return _NEGATED
    skipped_in_name = {
        words[pos]
        for pos in skipped_positions
        if keyword_positions[0] < pos < keyword_positions[-1]
    }
    skipped_near_name = {
        words[pos] for pos in skipped_positions if pos >= keyword_positions[0] - 1
    }
    return (
        UNKNOWN_LICENSE
        if skipped_in_name - FILLER_WORDS or skipped_near_name & QUALIFIERS
        else template.license
    )


class LicenseScanner:
    """Seed-and-extend matcher that aligns each template around every occurrence of its seed words."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._least_coverage = min_coverage
        self._by_seed = defaultdict(list)
        for template in templates:
            template_words = _tokenize(template.text)
            keywords = _tokenize(template.key_words)
            for seed_pos in _select_seed_positions(
                template_words, keywords, min_coverage
            ):
                self._by_seed[template_words[seed_pos]].append(
                    (template, template_words, seed_pos, set(keywords))
                )

    def _matches(
        self, words: Sequence[str], text_pos: int, aligned: set[tuple]
    ) -> Iterator[tuple[int, LicenseMatch]]:
        """Yield (matched word count, match) for each template that matches around `text_pos`. Spans are word offsets.

        `aligned` accumulates the matched word pairs, so that a notice is not realigned from each of its seeds.
        """
        for template, template_words, seed_pos, keywords in self._by_seed[
            words[text_pos]
        ]:
            if (template, seed_pos, text_pos) in aligned:
                continue
            window_start = max(0, text_pos - int(seed_pos * _MAX_SPAN_RATIO) - 1)
            window_end = (
                text_pos + int((len(template_words) - seed_pos) * _MAX_SPAN_RATIO) + 1
            )
            window_words = set(words[window_start:window_end])
            if not keywords <= window_words or sum(
                word in window_words for word in template_words
            ) < self._least_coverage * len(template_words):
                continue
            # Align both sides outwards from the seed, so that the match cannot drift into a neighbouring notice.
            left_alignment = [
                (seed_pos - 1 - i, text_pos - 1 - j)
                for i, j in align_words(
                    template_words[:seed_pos][::-1], words[window_start:text_pos][::-1]
                )
            ]
            alignment = left_alignment[::-1] + [
                (seed_pos + i, text_pos + j)
                for i, j in align_words(
                    template_words[seed_pos:], words[text_pos:window_end]
                )
            ]
            positions = [pos for _, pos in alignment]
            if len(positions) / len(
                template_words
            ) >= self._least_coverage and keywords <= {words[pos] for pos in positions}:
                aligned.update((template, *pair) for pair in alignment)
                license = _resolve_license(template, keywords, words, alignment)
                start = positions[0]
                end = positions[-1] + 1
                yield len(positions), LicenseMatch(
                    license,
                    len(positions) / max(len(template_words), end - start),
                    start,
                    end,
                )

    def scan(self, text: str) -> list[LicenseMatch]:
        """Return the license notices in `text`, in order of appearance.

        When matches overlap, prefer those that are not unknown, then the highest word count weighted by coverage.
        """
        words, aligned = _tokenize(text), set()
        seed_hits = (pos for pos, word in enumerate(words) if word in self._by_seed)
        matches = [
            match for pos in seed_hits for match in self._matches(words, pos, aligned)
        ]
        covered_mask, selected = bytearray(len(words)), []
        ranked = sorted(
            (match.license == UNKNOWN_LICENSE, -num_matched * match.coverage**2, match)
            for num_matched, match in matches
        )
        for *_, candidate in ranked:
            if not any(covered_mask[candidate.start : candidate.end]):
                covered_mask[candidate.start : candidate.end] = b"\1" * (
                    candidate.end - candidate.start
                )
                selected.append(candidate)
        word_spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if selected else []
        )
        selected = sorted(
            (match for match in selected if match.license != _NEGATED),
            key=lambda match: match.start,
        )
        return [
            match._replace(
                start=word_spans[match.start][0], end=word_spans[match.end - 1][1]
            )
            for match in selected
        ]

    def scan_all(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        """Run `scan` on each text. Texts without any seed word cannot match, so they are not tokenized."""
        seed_pattern = rf"(^|[^0-9a-z])({'|'.join(self._by_seed)})($|[^0-9a-z])"
        seed_mask = pc.match_substring_regex(
            pc.ascii_lower(texts), seed_pattern
        ).to_pylist()
        return [
            self.scan(text.as_py()) if has_seed else []
            for text, has_seed in zip(texts, seed_mask, strict=True)
        ]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = ALL_TEMPLATES,
    *,
    min_coverage: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add each document's license `notices`, plus the `license` and `coverage` of the one with the highest coverage.

    Each notice has a license, a coverage and a 0-based, end-exclusive span in code points. It must match at least
    `min_coverage` of a template's words; extra words lower the reported coverage. A notice with an unrecognized
    qualifier is `UNKNOWN_LICENSE`, and a negated one ("not licensed under") is dropped. Words are case-insensitive
    runs of ASCII letters and digits.

    Ties in coverage go to the earlier notice. Null and empty texts have no notices and a null license. Each row is
    scanned in full and independently, without a shuffle, so ids may be null or duplicated and empty input returns no
    rows. Other columns pass through unless an output column has the same name.
    """
    scanner = LicenseScanner(templates, min_coverage)
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))

    @F.arrow_udf(_MATCHES_TYPE)
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(scanner.scan_all(texts), arrow_type)

    scanned = with_column_no_pushdown(documents, "notices", find_notices(column(text)))
    max_coverage = F.array_max(F.col("notices.coverage"))
    best_notice = F.get(
        "notices",
        F.array_position(F.col("notices.coverage"), max_coverage).cast("int") - 1,
    )
    return scanned.withColumns(
        {"license": best_notice["license"], "coverage": max_coverage}
    )
