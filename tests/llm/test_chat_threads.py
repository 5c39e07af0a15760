"""Tests for linking replies to the messages they quote. All messages are synthetic."""

from __future__ import annotations

import math
import random
import textwrap

import pytest

from navloom.llm.chat_threads import build_conversations, link_replies, render_chat
from navloom.llm.queries import build_transcripts
from navloom.llm.quotes import parse_message
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import random_text, with_clashing_columns


def messages(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(make_df(spark, schema, rows))


def test_separates_reply_text_from_quoted_text(spark):
    cases = {
        "Yes.\n\nOn Monday, Kim wrote:\n> Really?\n> > It is.\n>>> No.": ("Yes.", 2),
        "> One?\r\n\r\nFirst.\n  > Two?\nSecond.": ("First.\nSecond.", 0),
        "> Sam wrote:\n> > Only this.": ("", 0),
        "Kim wrote:\n\n> [...]\n> Sam wrote:\n> > Only this.\n> ...\n\nSo?": ("So?", 0),
        ">\n> Only this.\n> ...\n>>> print(1)\n1": ("> ...\n>>> print(1)\n1", 0),
    }
    unchanged_texts = [
        "\n as it is, a > b \n",
        "Try:\n```\n>>> Really?\n```",
        "This is what Sam wrote:",
        ">\n> ...",
        "Run this:\n>>> print(1)\n1\n>= 3 is needed",
        "A verse:\n\n> The moon is one of the lamps\n> that nobody lit\n\nNice?",
        "> Said here only.\nSaid here only.",
    ]
    cases |= {text: (text, 0) for text in unchanged_texts}
    first_message = "Really? One? Two? Only this. It is one of the best. 3 is needed."
    rows = [(conv_id, 0, "user", first_message) for conv_id in range(len(cases))]
    rows += [(conv_id, 1, "user", text) for conv_id, text in enumerate(cases)]
    linked_df = link_replies(messages(spark, rows)).filter("turn = 1")
    expected = [(conv_id, *result) for conv_id, result in enumerate(cases.values())]
    assert_rows_equal(
        linked_df.select("conv_id", "text", "n_unsourced_lines"), expected
    )


def test_parses_nested_quote_depths():
    message = parse_message("Yes.\n\nKim wrote:\n> Really?\n> > It is.\n>>> No.")
    assert [mention.depth for mention in message.mentions] == [0, 1, 2, 3]


def test_parsing_is_lossless_without_attribution_line():
    rng = random.Random(18)
    for _ in range(3000):
        text = "".join(
            rng.choices([*"\n\n\n>> .=\r", "ab", "c d", "```"], k=rng.randrange(25))
        )
        assert "\n".join(parse_message(text).pieces) == text


@pytest.mark.parametrize("block_messages", [4096, 16])
def test_links_partial_quotes_of_any_offset_and_length(spark, block_messages):
    rng = random.Random(19)
    bodies = [random_text(rng, rng.randint(30, 90)) for _ in range(400)]
    rows = [(1, 0, "user", bodies[0])]
    expected = [(0, None, bodies[0])]
    for turn in range(1, 400):
        parent = rng.randrange(turn)
        n_words = rng.randint(4, 25)
        start = rng.randrange(len(bodies[parent].split()) - n_words)
        fragment = " ".join(bodies[parent].split()[start : start + n_words])
        lines = textwrap.wrap(fragment.upper(), rng.randint(20, 80))
        rows.append(
            (1, turn, "user", "".join(f"> {line}\n" for line in lines) + bodies[turn])
        )
        expected.append((turn, parent, bodies[turn]))
    linked_df = link_replies(messages(spark, rows), block_messages=block_messages)
    assert_rows_equal(linked_df.select("turn", "parent", "text"), expected)


def test_branch_includes_ancestor_messages_as_context(spark):
    texts = [
        "Which pear?",
        "The red.",
        "Why?",
        "> Which pear?\nAny.",
        "> The red.\nThanks.",
    ]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    assert_rows_equal(
        build_conversations(messages(spark, rows)).select(
            "context.turn", "messages.turn"
        ),
        [([], [0, 1, 2]), ([0], [3]), ([0, 1], [4])],
    )
    prompt = "<|user|>\nWhich pear?<|end|>\n"
    assert_rows_equal(
        build_transcripts(messages(spark, rows))
        .filter("branch = 3")
        .select("text", "context_length"),
        [(f"{prompt}<|assistant|>\nAny.<|end|>\n", len(prompt))],
    )


def test_links_replies_to_quoted_messages(spark):
    texts = [
        "How do I prune a pear tree? And when do plums ripen?",
        "> How do I prune a\n> PEAR tree?\nIn winter, above a bud. Thanks.",
        "In August. Thanks.\n\nKim wrote:\n> And when do plums ripen?",
        ">> How do I prune a pear tree? And when do plums ripen?\n> In winter, above a bud.\nAny?",
        "An outward one.",
        "> In August. Thanks.\nNot here.",
        "> Said by nobody.\n> Said only later.\nPardon?",
        "Said only later.",
    ]
    rows = [(1, 10 * turn, "user", text) for turn, text in enumerate(texts)]
    rows += [
        (2, 0, "user", "Hello."),
        (2, 1, "assistant", "> In August.\nAnother thread."),
    ]
    linked_rows = (
        link_replies(messages(spark, rows))
        .filter("conv_id = 1")
        .orderBy("turn")
        .collect()
    )
    assert [row.parent for row in linked_rows] == [None, 0, 0, 1, 3, 2, 5, 6]
    assert [row.position for row in linked_rows if row.quotes_parent] == [1, 2, 3, 5]

    conversations_df = build_conversations(messages(spark, rows))
    assert_rows_equal(
        conversations_df.select("conv_id", "branch", "replies_to", "messages.turn"),
        [
            (1, 0, None, [0, 10, 30, 40]),
            (1, 2, 0, [20, 50, 60, 70]),
            (2, 0, None, [0, 1]),
        ],
    )
    rendered_df = conversations_df.filter("conv_id = 2").select(
        render_chat("messages", "%s: %s|")
    )
    assert_rows_equal(
        rendered_df, [("user: Hello.|assistant: > In August.\nAnother thread.|",)]
    )


def test_links_quote_spanning_sentence_boundary(spark):
    # The messages are synthetic. The quote does not contain a complete sentence.
    texts = [
        "We upgraded last night and the\nimport job failed. It seems that the new\nreader is slow.",
        "Unrelated.",
        "> import job failed. It seems that the new\nWhich job?",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    linked_df = link_replies(messages(spark, rows)).select(
        "turn", "parent", "quotes_parent"
    )
    assert_rows_equal(linked_df, [(0, None, False), (1, 0, False), (2, 0, True)])


@pytest.mark.parametrize("block_messages", [4096, 7])
def test_links_repeated_passage_to_latest_preceding_message(spark, block_messages):
    rng = random.Random(15)
    sentences = ["no", "it fails", "try it once more", "that does not help at all"]
    rows, bodies, expected = [], [], []
    for turn in range(60):
        quotes, weights = rng.sample(sentences, rng.randrange(3)), {}
        for sentence in set(quotes) & set(bodies):
            source_turns = [i for i, body in enumerate(bodies) if body == sentence]
            weights[source_turns[-1]] = math.ceil(len(sentence) / len(source_turns))
        if weights:
            expected.append((turn, max(weights, key=lambda i: (weights[i], i))))
        bodies.append(rng.choice(sentences))
        rows.append(
            (1, turn, "user", "".join(f"> {quote}.\n" for quote in quotes) + bodies[-1])
        )
    linked_df = link_replies(messages(spark, rows), block_messages=block_messages)
    assert_rows_equal(
        linked_df.filter("quotes_parent").select("position", "parent"), expected
    )


def test_splits_large_thread_into_bounded_parts(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(12)
    bodies = [f"Thanks. Point {turn} is {random_text(rng, 6)}" for turn in range(400)]
    rows = [(7, 0, "user", bodies[0])]
    branches = [[0]]
    for turn in range(1, 400):
        parent = (
            turn - 1 if turn < 70 else rng.choice([0, turn - 1, rng.randrange(turn)])
        )
        quote = "> " + bodies[parent].replace("\n", "\n> ")
        rows.append((7, turn, "user", f"{quote}\n{bodies[turn]}"))
        parent_branches = [branch for branch in branches if branch[-1] == parent]
        parent_branches[0].append(turn) if parent_branches else branches.append([turn])
    starts = range(0, 400, 32)
    parts = [
        (branch[0], i // 32, branch[i : i + 32]) for branch in branches for i in starts
    ]
    expected = [
        (*part_key, [bodies[turn] for turn in turns])
        for *part_key, turns in parts
        if turns
    ]
    result_df = build_conversations(messages(spark, rows), max_messages=32)
    assert_rows_equal(result_df.select("branch", "part", "messages.text"), expected)
    assert_rows_equal(
        result_df.filter("size(context) <> 1").select("branch", "part"), [(0, 0)]
    )


def test_handles_nulls_duplicates_and_ties(spark):
    long_text = random_text(random.Random(13), 50_000)
    rows = [
        (1, 0, "b", "x"),
        (1, 0, "b", "x"),
        (1, 0, "a", long_text),
        (1, None, None, None),
    ]
    rows += [
        (None, 5, "a", "Who is it?"),
        (None, 6, "b", ""),
        (None, 7, "c", "> who is it\nMe."),
    ]
    assert_rows_equal(
        link_replies(messages(spark, rows)).drop("n_unsourced_lines"),
        [
            (1, None, "unknown", "", 0, None, False),
            (1, 0, "a", long_text, 1, 0, False),
            (1, 0, "b", "x", 2, 1, False),
            (None, 5, "a", "Who is it?", 0, None, False),
            (None, 6, "b", "", 1, 0, False),
            (None, 7, "c", "Me.", 2, 0, True),
        ],
    )
    assert not build_conversations(messages(spark, [])).collect()
