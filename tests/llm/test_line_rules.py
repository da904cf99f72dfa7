"""Test the quality rules against a pure Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    tokenize_words,
)
from tests.support import get_physical_plan
from tillhouse.llm.line_rules import QualityThresholds, apply_line_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_and_other_columns_pass_through(spark):
    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(
                ["a ", "b ", "a\n", "<#>\r\n", "\n", " \n"], [9, 1, 2, 1, 1, 1], k=n
            )
        )
        for n in range(90)
    ]
    repeated_text = generate_text(rng, 15)
    texts += [
        f"{repeated_text} {generate_text(rng, n_filler_words)} {repeated_text}"
        for n_filler_words in (69, 70)
    ] + [" ".join(["a"] * n) for n in (8, 9, 50_000)]
    rows = [
        (n, text, f"host {n}") for n, text in enumerate(texts)
    ] + make_edge_case_rows()
    result_df = apply_line_rules(documents(spark, rows, clashing=True))
    actual = records(result_df)

    assert Counter(
        (row["doc_id"], *(row[name] for name in METRIC_COLUMNS)) for row in actual
    ) == Counter((doc_id, *compute_expected_metrics(text)) for doc_id, text, _ in rows)
    assert all(
        row["kept"] is not row["base_failed"] and row["clean_text"] == row["text"]
        for row in actual
    )
    assert {(row["_key"], row["odd.name"]) for row in actual} == {("mine", "mine")}
    assert "Python" not in get_physical_plan(result_df)


def test_removes_lines_above_host_thresholds_and_rejects_depleted_documents(
    spark, as_on_a_cluster
):
    rng = random.Random(4)
    bodies = [generate_text(rng, 30) for _ in range(80)]
    banner = generate_text(rng, 35)
    footer = "Page {} of   OUR site"
    rows = [
        (n, f"{footer.format(n)}\n\n{bodies[n]}\n{footer.lower().format(7)}", "big")
        for n in range(11)
    ]
    rows += [(n, f"{banner}\n{bodies[n]}", None) for n in range(11, 16)]
    # Lines at the threshold, on another host, or in exact duplicates do not count as boilerplate.
    rows += [(n, f"{bodies[n]}\nrare enough", "big") for n in range(20, 30)]
    rows += [(30, f"{footer.format(1)}\n{bodies[30]}", "other")] + [
        (n, bodies[31], "big") for n in range(31, 50)
    ]
    rows += [(n, bodies[n], "big") for n in range(50, 80)]
    actual = {
        row["doc_id"]: row
        for row in records(
            apply_line_rules(documents(spark, rows), QualityThresholds())
        )
    }

    def get_result(doc_id: int) -> tuple:
        return tuple(
            actual[doc_id][name]
            for name in ("clean_text", "n_removed_lines", "n_removed_words", "reason")
        )

    assert [get_result(n) for n in range(11)] == [
        (f"\n{bodies[n]}", 2, 10, None) for n in range(11)
    ]
    assert get_result(11) == (f"{banner}\n{bodies[11]}", 0, 0, None)
    assert [get_result(n) for n in range(12, 16)] == [
        (bodies[n], 1, 35, "depleted") for n in range(12, 16)
    ]
    assert all(
        get_result(doc_id) == (text, 0, 0, None)
        for doc_id, text, _ in rows
        if doc_id >= 20
    )
    assert all(row["kept"] == (row["reason"] is None) for row in actual.values())


def compute_expected_clean_texts(rows: list[tuple]) -> dict[int, str]:
    """Return each document's text with boilerplate lines removed using the default thresholds."""

    def normalize(text: str) -> tuple:
        return tuple(tokenize_words(re.sub("[0-9]+", "0", text.lower())))

    host_texts = defaultdict(set)
    postings = defaultdict(list)
    texts = {doc_id: text for doc_id, text, _ in rows}
    lines = {
        doc_id: [(host, normalize(line)) for line in text.split("\n")]
        for doc_id, text, host in rows
    }
    for doc_id, text, host in rows:
        host_texts[host].add(normalize(text))
        for line in filter(lambda line: line[1], lines[doc_id]):
            postings[line].append(doc_id)
    doc_freqs = {
        line: len({normalize(texts[doc_id]) for doc_id in ids})
        for line, ids in postings.items()
    }
    frequent = {
        line
        for line, n in doc_freqs.items()
        if n > 10 or n > max(4, 0.3 * len(host_texts[line[0]]))
    }
    n_words = {doc_id: len(normalize(text)) for doc_id, text in texts.items()}
    n_removed = {
        doc_id: sum(len(line[1]) for line in doc_lines if line in frequent)
        for doc_id, doc_lines in lines.items()
    }
    canonical_ids = {}
    for line in frequent:
        depleted = [
            doc
            for doc in postings[line]
            if 2 * n_removed[doc] > n_words[doc] or n_words[doc] - n_removed[doc] < 20
        ]
        if 2 * len(depleted) > len(postings[line]):
            canonical_ids[line] = min(
                (doc for doc in depleted if n_words[doc] >= 20), default=None
            )

    def remove_boilerplate(doc_id: int) -> str:
        line_pairs = zip(texts[doc_id].split("\n"), lines[doc_id])
        return "\n".join(
            raw
            for raw, line in line_pairs
            if line not in frequent or canonical_ids.get(line) == doc_id
        )

    return {doc_id: remove_boilerplate(doc_id) for doc_id in texts}


def test_line_removal_matches_reference_and_preserves_one_copy_of_near_duplicate_text(
    spark,
):
    rng = random.Random(6)
    common = [generate_text(rng, rng.randint(1, 15)) for _ in range(25)]
    article = [generate_text(rng, 12) for _ in range(12)]
    pages = [
        [
            *rng.choices(common, k=rng.randrange(6)),
            generate_text(rng, rng.randrange(50)),
        ]
        for _ in range(200)
    ]
    rows = [
        (n, "\n".join(page), rng.choice(["a", "a", "a", "b", None]))
        for n, page in enumerate(pages)
    ]
    rows += [
        (
            300 + n,
            "\n".join([*article[:n], generate_text(rng, 12), *article[n + 1 :]]),
            "a",
        )
        for n in range(12)
    ]
    rows += [(400 + n, "\n".join([*article, f"{n} views"]), "c") for n in range(11)]
    actual = {
        row["doc_id"]: row for row in records(apply_line_rules(documents(spark, rows)))
    }

    assert {
        doc_id: row["clean_text"] for doc_id, row in actual.items()
    } == compute_expected_clean_texts(rows)
    intact_ids = [
        n
        for n, row in actual.items()
        if n >= 300 and row["kept"] and row["clean_text"] == row["text"]
    ]
    assert sorted(intact_ids) == [300, *range(400, 411)]
