"""Alignment of two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def _find_unique_positions(items: Sequence[str], span: range) -> dict[str, int | None]:
    """Map each item in `span` to its position, or to None if it occurs more than once in the span."""
    positions: dict[str, int | None] = {}
    for i in span:
        positions[items[i]] = None if items[i] in positions else i
    return positions


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of `pairs` whose second elements increase, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def align_words(template: Sequence[str], text: Sequence[str]) -> list[Pair]:
    """Return the (template, text) index pairs of aligned words in ascending order.

    The common prefix and suffix are matched first. In between, words that occur once on each side are candidate
    anchors, and their longest common subsequence is kept. The process repeats on each gap between anchors, where
    more words are unique.
    """
    matches: list[Pair] = []
    gaps = [(range(len(template)), range(len(text)))]
    while gaps:
        template_span, text_span = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(None, -1))):
            while (
                template_span
                and text_span
                and template[template_span[end]] == text[text_span[end]]
            ):
                matches.append((template_span[end], text_span[end]))
                template_span, text_span = template_span[rest], text_span[rest]
        if not template_span or not text_span:
            continue
        text_index = _find_unique_positions(text, text_span)
        candidates = (
            (i, text_index.get(word))
            for word, i in _find_unique_positions(template, template_span).items()
        )
        if anchors := longest_increasing_subsequence(
            [pair for pair in candidates if None not in pair]
        ):
            matches += anchors
            bounds = [
                (template_span.start - 1, text_span.start - 1),
                *anchors,
                (template_span.stop, text_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return sorted(matches)
