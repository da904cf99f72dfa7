"""Test linking replies to the messages they quote. All messages are synthetic."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, records
from tests.support import to_multiset
from tillhouse.llm.quotations import format_chats, link_quotations
from tillhouse.operators.frames import create_dataframe

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_links_replies_through_rewrapped_trimmed_and_nested_quotes(spark):
    question = "How long should the dough rest?\nMine never rises in winter."
    rows = [
        (1, 0, "ann", question),
        (1, 1, "bo", "An unrelated notice"),
        (
            1,
            2,
            "cy",
            "On Monday, Ann wrote:\r\n> how long should\r\n>  the dough rest? Mine never rises in winter."
            "\r\n\r\nTwo hours.",
        ),
        (
            1,
            3,
            "di",
            "> Mine never rises in winter.\nThen keep it warm.\nMy baker wrote:\nuse the oven",
        ),
        (
            1,
            4,
            "ann",
            ">> How long should the dough rest?\n> Two hours.\nThanks, 3 > 2.",
        ),
        (1, 5, "bo", "> > Two hours.\n> a message that was lost\nAgreed."),
        (1, 6, "cy", "> Said only later\nToo early."),
        (1, 7, "di", "Said only later"),
        (2, 8, "eve", "> Two hours.\nAnother conversation."),
    ]
    linked_df = link_quotations(create_dataframe(spark, MESSAGES_SCHEMA, rows))
    assert to_multiset(linked_df.drop("role")) == to_multiset(
        [
            (1, 0, question, None, 0, 0, 0),
            (1, 2, "Two hours.", 0, 0, 1, 1),
            (1, 3, "Then keep it warm.\nMy baker wrote:\nuse the oven", 0, 0, 1, 2),
            (1, 4, "Thanks, 3 > 2.", 2, 0, 2, 3),
            (1, 5, "> a message that was lost\nAgreed.", 2, 0, 2, 4),
            (1, 1, "An unrelated notice", None, 1, 0, 5),
            (1, 6, "> Said only later\nToo early.", None, 6, 0, 6),
            (1, 7, "Said only later", None, 7, 0, 7),
            (2, 8, "> Two hours.\nAnother conversation.", None, 8, 0, 0),
        ]
    )
    chats = {
        (row["conv_id"], row["part"]): row
        for row in records(format_chats(linked_df, part_messages=5))
    }
    assert [
        [message["turn"] for message in chats[1, part]["messages"]] for part in (0, 1)
    ] == [[0, 2, 3, 4, 5], [1, 6, 7]]
    assert chats[2, 0]["text"] == "<|eve|>\n> Two hours.\nAnother conversation."


def test_preserves_code_blocks_and_external_quotes_but_strips_quoted_code(spark):
    code = "Try this:\n```python\n>>> 1 + 2\n\n> three\n```\nIt adds."
    external_quote = "My grandmother said:\n> Haste makes waste.\n>\n> And waste makes want.\nSo wait."
    reply = "Bo wrote:\n> " + code.replace("\n", "\n> ") + f"\n{external_quote}"
    texts = ["three", code, external_quote, reply, "~~~\n> three"]
    linked_df = link_quotations(
        create_dataframe(
            spark,
            MESSAGES_SCHEMA,
            [(1, n, "user", text) for n, text in enumerate(texts)],
        )
    )
    assert to_multiset(linked_df.select("turn", "text", "reply_to")) == to_multiset(
        [
            (0, "three", None),
            (1, code, None),
            (2, external_quote, None),
            (3, external_quote, 1),
            (4, texts[4], None),
        ]
    )


def test_short_and_repeated_quotes_link_to_latest_matching_message(
    spark, as_on_a_cluster
):
    rng = random.Random(5)
    phrases = ["Yes.", "No", "Yes, please go ahead.", "Why?"]
    authored, quoted = ([rng.choice(phrases) for _ in range(80)] for _ in range(2))
    bodies = [f"{generate_text(rng, 3)}\n{phrase}" for phrase in authored]
    rows = [(1, n, "user", f"> {quoted[n]}\n{bodies[n]}") for n in range(80)]
    parents = [
        max(
            (earlier for earlier in range(n) if authored[earlier] == quoted[n]),
            default=None,
        )
        for n in range(80)
    ]
    assert to_multiset(
        link_quotations(create_dataframe(spark, MESSAGES_SCHEMA, rows)).select(
            "turn", "reply_to", "text"
        )
    ) == to_multiset(
        (n, parent, rows[n][3] if parent is None else bodies[n])
        for n, parent in enumerate(parents)
    )


def test_reconstructs_thread_with_deep_chain_and_high_fan_out(spark, as_on_a_cluster):
    rng = random.Random(12)
    texts = [generate_text(rng, 6) for _ in range(150)]
    parents = [None] + [
        n - 1 if n < 70 else rng.choice([0, 0, rng.randrange(n)]) for n in range(1, 150)
    ]
    rows = [
        (1, n, "user", text if parents[n] is None else f"> {texts[parents[n]]}\n{text}")
        for n, text in enumerate(texts)
    ]
    depths = [0]
    for parent in parents[1:]:
        depths.append(depths[parent] + 1)
    order = sorted(range(150), key=lambda n: (depths[n], n))
    linked_df = link_quotations(
        create_dataframe(spark, MESSAGES_SCHEMA, rows).repartition(3)
    )
    assert to_multiset(linked_df) == to_multiset(
        (1, n, "user", texts[n], parents[n], 0, depths[n], order.index(n))
        for n in range(150)
    )


def test_handles_nulls_duplicates_and_very_long_messages(spark):
    long_text = "\n".join(generate_text(random.Random(n), 5) for n in range(5000))
    rows = [
        (None, None, None, "first"),
        (None, 1, "a", "> first"),
        (None, 1, "a", "> first"),
        (None, 2, "b", None),
    ]
    rows += [
        (3, 0, "a", long_text),
        (3, 1, "b", "> " + long_text.replace("\n", "\n> ") + "\nyes"),
    ]
    linked_df = link_quotations(
        create_dataframe(spark, MESSAGES_SCHEMA, rows).withColumns(
            dict.fromkeys(("scope", "depth", "lines"), F.lit(0))
        )
    )
    assert to_multiset(
        linked_df.select("conv_id", "turn", "text", "depth", "position")
    ) == to_multiset(
        [
            (None, None, "first", 0, 0),
            (None, 1, "", 1, 1),
            (None, 2, "", 0, 2),
            (3, 0, long_text, 0, 0),
            (3, 1, "yes", 1, 1),
        ]
    )
    assert (
        format_chats(linked_df).filter("conv_id IS NULL").first().text
        == "<|unknown|>\nfirst\n<|a|>\n\n<|b|>\n"
    )
    assert format_chats(
        link_quotations(create_dataframe(spark, MESSAGES_SCHEMA))
    ).isEmpty()
