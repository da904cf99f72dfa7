"""Test patience alignment and the detection of license notices embedded in synthetic text."""

import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, records
from tillhouse.llm.license_templates import (
    ALL_TEMPLATES,
    TEMPLATES,
    FULL_TEXT_TEMPLATES,
)
from tillhouse.llm.licenses import UNKNOWN_LICENSE, LicenseScanner, scan_licenses
from tillhouse.llm.patience import align_words, longest_increasing_subsequence

SCANNER = LicenseScanner(TEMPLATES, 0.8)
FILLER = generate_text(random.Random(8), 50)


@given(st.permutations(range(7)))
def test_finds_longest_increasing_subsequence(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    max_length = max(
        n
        for n in range(8)
        for candidate in combinations(values, n)
        if list(candidate) == sorted(candidate)
    )
    assert (
        subsequence
        == sorted(subsequence)
        == [value for value in values if value in subsequence]
        and len(subsequence) == max_length
    )


@given(st.text("abcde", max_size=12), st.text("abcde", max_size=12))
def test_alignment_pairs_equal_words_in_order(template, text):
    pairs = align_words(template, text)
    assert all(template[i] == text[j] for i, j in pairs) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(pairs)
    )
    assert len(align_words(template, template)) == len(template)


def test_alignment_matches_repeated_words_between_anchors():
    assert align_words("1 the 2 A 3 the 4".split(), "5 the 6 A 7 the 8".split()) == [
        (1, 1),
        (3, 3),
        (5, 5),
    ]


def test_every_template_matches_its_own_license():
    for template in TEMPLATES:
        text = f"{FILLER} 😀\n{template.text}\n{FILLER}"
        ((license, coverage, start, end),) = SCANNER.scan(text)
        assert (license, coverage, text[start:end]) == (
            template.license,
            1.0,
            template.text.rstrip("."),
        )


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("RELEASED\n * under the permissive MIT\n * license", ["MIT"]),
        (
            "All rights reserved. All rights reserved.\nLicensed under CC BY-NC 4.0.",
            ["LicenseRef-All-Rights-Reserved"] * 2 + ["CC-BY-NC-4.0"],
        ),
        ("Released under the Other License, mit dem", []),
        ("This work is licensed under the GNU General Public License, version 9.", []),
        ("reserved rights all", []),
    ],
)
def test_scan_tolerates_rewording_but_requires_keywords_in_order(text, licenses):
    assert [finding.license for finding in SCANNER.scan(text)] == licenses


def test_shortened_license_has_partial_coverage():
    full_text = max((template.text for template in TEMPLATES), key=len)
    (finding,) = SCANNER.scan(
        full_text.replace("free of charge, ", "").replace("publish", "print")
    )
    assert finding.license == "MIT" and 0.9 < finding.coverage < 1


def test_scans_full_text_and_finds_no_notices_in_edge_case_rows(spark):
    long_text = generate_text(random.Random(9), 40_000)
    rows = [
        (1, f"{long_text} All rights reserved. Released under the MIT License."),
        *make_edge_case_rows(),
    ]
    results = records(scan_licenses(documents(spark, rows, clashing=True)))
    (licensed_row,) = [row for row in results if row["notices"] != [] or row["license"]]
    assert len(results) == len(rows) and licensed_row["_key"] == "mine"
    assert (
        licensed_row["license"],
        len(licensed_row["notices"]),
        licensed_row["notices"][0]["start"],
    ) == ("LicenseRef-All-Rights-Reserved", 2, len(long_text) + 1)


@pytest.mark.parametrize("license", ["MIT", "ISC", "BSD"])
def test_detects_quoted_license_with_any_single_word_changed(license):
    license_words = max(
        (template.text for template in TEMPLATES if template.license == license),
        key=len,
    ).split()
    # Replace one word at a time with a synthetic misspelling.
    texts = [
        " ".join(
            [FILLER, *license_words[:n], "mis spelt", *license_words[n + 1 :], FILLER]
        )
        for n in range(len(license_words))
    ]
    for (finding,) in LicenseScanner(ALL_TEMPLATES, 0.8).scan_all(pa.array(texts)):
        assert finding.license == license and 0.9 < finding.coverage < 1


def test_distinguishes_full_licenses_with_common_prefix_even_when_adjacent():
    scanner = LicenseScanner(ALL_TEMPLATES, 0.8)
    for template in ALL_TEMPLATES:
        text = f"{FILLER}\n{template.text}\n{FILLER}"
        ((license, coverage, start, end),) = scanner.scan(text)
        assert (license, coverage, text[start:end]) == (
            template.license,
            1.0,
            template.text.rstrip("."),
        )
    findings = scanner.scan(
        "\n".join(template.text for template in FULL_TEXT_TEMPLATES)
    )
    assert [(finding.license, finding.coverage) for finding in findings] == [
        (template.license, 1.0) for template in FULL_TEXT_TEMPLATES
    ]


def make_gnu_header(subject: str, name: str, version: str) -> str:
    return (
        f"This {subject} is free software; you can redistribute it and/or modify it under the terms of the {name} "
        f"General Public License as published by the Free Software Foundation; either version {version} of the "
        "License, or (at your option) any later version."
    )


def commons(name: str) -> str:
    return f"This work is licensed under a Creative Commons {name} License."


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (make_gnu_header("program", "GNU Affero", "3"), ["AGPL-3.0-or-later"]),
        (make_gnu_header("library", "GNU Lesser", "3"), ["LGPL-3.0-or-later"]),
        (make_gnu_header("library", "GNU Lesser", "2.1"), ["LGPL-2.1-or-later"]),
        (make_gnu_header("library", "GNU Lesser", "2"), [UNKNOWN_LICENSE]),
        (make_gnu_header("program", "Affero GNU", "3"), [UNKNOWN_LICENSE]),
        (commons("Attribution-NoDerivs 3.0 Unported"), ["CC-BY-ND-3.0"]),
        (commons("Attribution-Share Alike 3.0"), ["CC-BY-SA-3.0"]),
        (commons("Attribution-Non-Commercial 4.0 International"), ["CC-BY-NC-4.0"]),
        (commons("Attribution-NoRobots 4.0"), [UNKNOWN_LICENSE]),
        ("Licensed under the Apache Software License, Version 2.0", ["Apache-2.0"]),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1-or-later"]),
        ("This file is not licensed under the MIT License.", []),
        (
            "It is no longer released under the terms of the GNU General Public License, version 3.",
            [],
        ),
    ],
)
def test_scan_respects_qualifiers_and_ignores_negated_notices(text, licenses):
    assert [
        finding.license for finding in SCANNER.scan(f"{FILLER} {text} {FILLER}")
    ] == licenses


def lcs_length(left: list[str], right: list[str]) -> int:
    """Return the length of the longest common subsequence."""
    current_row = [0] * (len(right) + 1)
    for left_word in left:
        previous_row = current_row[:]
        for j, right_word in enumerate(right):
            current_row[j + 1] = (
                previous_row[j] + 1
                if left_word == right_word
                else max(previous_row[j + 1], current_row[j])
            )
    return current_row[-1]


@pytest.mark.parametrize("seed", range(12))
def test_scan_of_reworded_notice_matches_brute_force_alignment(seed):
    def tokenize(text: str) -> list[str]:
        return re.findall("[0-9a-z]+", text.lower())

    rng = random.Random(seed)
    source_template = rng.choice(
        [template for template in TEMPLATES if 10 <= len(tokenize(template.text)) <= 16]
    )
    notice = tokenize(source_template.text)
    notice[
        rng.choice(
            [
                i
                for i, word in enumerate(notice[:4])
                if word not in tokenize(source_template.key_words)
            ]
        )
    ] = "changed"
    words = [*generate_text(rng, 3).split(), *notice, *generate_text(rng, 3).split()]
    candidates = []
    for template in TEMPLATES:
        template_words = tokenize(template.text)
        key_words = set(tokenize(template.key_words))
        for start, end in (
            combinations(range(len(words) + 1), 2) if key_words <= set(words) else ()
        ):
            if (
                num_matched := lcs_length(template_words, words[start:end])
            ) >= 0.8 * len(template_words):
                coverage = num_matched / max(len(template_words), end - start)
                candidates.append(
                    (num_matched * coverage**2, template.license, coverage)
                )
    (finding,) = SCANNER.scan(" ".join(words))
    assert (
        finding[:2] == max(candidates)[1:]
        and finding.license == source_template.license
    )
