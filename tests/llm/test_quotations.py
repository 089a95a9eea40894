"""Tests for quote-based reply threading. All messages are synthetic."""

from cabstand.llm.quotations import format_chats, link_replies
from cabstand.session import temporary_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import random_words, table, with_conflicting_columns

MESSAGES_SCHEMA = "message_id long, sent_at long, text string, role string"


def make_messages_df(spark, *texts: str | None):
    return table(
        spark,
        reversed([(i, i, text, "user") for i, text in enumerate(texts)]),
        MESSAGES_SCHEMA,
    )


def test_links_replies_with_rewrapped_trimmed_and_nested_quotes(spark):
    messages = make_messages_df(
        spark,
        "Does the kettle descale itself?\nMine never does.\n\nAlso, the lid rattles.",
        "Which ferry runs in winter?",
        "On Monday, Kim wrote:\r\n> does the KETTLE descale\r\n> itself? Mine never does\r\n\r\nYes.",
        "Yes.\n\n> Which ferry runs in winter?",
        "> Yes.\n> > Does the kettle descale itself?\n>> Mine never does.\nHow often?",
        "> Mine never does.\nUse vinegar.\n> Also, the lid rattles.\nBend the hinge; 2 > 1.",
        "> This message is not in the archive.\n>> Which ferry runs in winter?\nThe early one.",
        "> Yes.\n> And a long passage from a message that nobody has kept.\nWho said that?",
    )
    expected = [
        (
            0,
            0,
            0,
            0,
            None,
            "Does the kettle descale itself?\nMine never does.\n\nAlso, the lid rattles.",
        ),
        (0, 1, 1, 2, 0, "Yes."),
        (0, 2, 1, 5, 0, "Use vinegar.\nBend the hinge; 2 > 1."),
        (0, 3, 2, 4, 2, "How often?"),
        (1, 0, 0, 1, None, "Which ferry runs in winter?"),
        (1, 1, 1, 3, 1, "Yes."),
        (1, 2, 1, 6, 1, "The early one."),
        (7, 0, 0, 7, None, "Who said that?"),
    ]
    linked = link_replies(messages)
    assert_same_rows(linked.drop("role", "opening"), expected)
    chats = format_chats(linked, max_turns=3).select(
        "conversation_id", "part", "messages.message_id"
    )
    assert_same_rows(
        chats, [(0, 0, [0, 2, 5]), (0, 1, [4]), (1, 0, [1, 3, 6]), (7, 0, [7])]
    )


def test_links_deep_chains_and_skewed_parents_and_passages_across_partitions(spark):
    chain = ["step 0", *(f"> step {step}\nstep {step + 1}" for step in range(39))]
    texts = [*chain, *["> step 39\nMe too"] * 200, *["Hello", "> Hello\nHi"] * 100]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        linked = link_replies(make_messages_df(spark, *texts)).select(
            "message_id", "conversation_id", "turn", "depth"
        )
    expected = [(i, 0, i, min(i, 40)) for i in range(240)]
    expected += [(i, i - i % 2, i % 2, i % 2) for i in range(240, 440)]
    assert_same_rows(linked, expected)


def test_handles_nulls_timestamp_ties_duplicates_and_long_messages(spark):
    long_message_lines = random_words("long", 30_000)
    rows = [
        (None, None, "Anyone here?", None),
        (1, 5, "> Anyone here?\n> I am.\nWho is?", "user"),
        (1, 5, "> Anyone here?\n> I am.\nWho is?", "user"),
        (2, 5, "> Who is?\nI am.", "assistant"),
        (3, 6, None, "user"),
        (4, 6, "", "user"),
        (5, 7, "\n".join(long_message_lines), "user"),
        (6, 8, "".join(f"> {line}\n" for line in long_message_lines), "assistant"),
        (7, 9, "Echo\n> Echo", "user"),
        (None, 9, "Another topic", "user"),
    ]
    linked = link_replies(
        with_conflicting_columns(
            table(spark, rows, MESSAGES_SCHEMA), "turn", "depth", "content"
        )
    )
    expected = [
        (None, 0, None, "Anyone here?"),
        (None, 1, 1, "Who is?"),
        (None, 2, 2, "I am."),
        (3, 0, 3, ""),
        (4, 0, 4, ""),
        (5, 0, 5, "\n".join(long_message_lines)),
        (5, 1, 6, ""),
        (7, 0, 7, "Echo"),
        (None, 0, None, "Another topic"),
    ]
    assert_same_rows(
        linked.select("conversation_id", "turn", "message_id", "content"), expected
    )
    assert format_chats(linked).count() == 6


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_replies(make_messages_df(spark))).collect() == []
