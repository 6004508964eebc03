"""Test that message resolution matches an in-order log replay and that rendering round-trips.

All conversations in these tests are synthetic.
"""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from jamcast.llm import chat
from tests.support import (
    count_shuffles,
    frame,
    sort_nulls_first,
    get_physical_plan,
    collect_records,
    collect_sorted_rows,
)

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
ANGLE_BRACKET_TEMPLATE = chat.ChatTemplate(
    (("user", "<|user|>", "<|end|>"), ("assistant", "<|assistant|>", "<|end|>")),
    ("<|role|>", "<|text|>", "<|end|>"),
)


def replay_events(events):
    messages = {}
    for *key, _, kind, role, text in sorted(set(events), key=lambda event: event[3]):
        old_role, old_text = messages.get(tuple(key), ("", ""))
        if kind == chat.DELETE or (kind == chat.DELTA and old_text is None):
            new_text = None
        else:
            new_text = (old_text if kind == chat.DELTA else "") + (text or "")
        messages[tuple(key)] = (old_role if role is None else role, new_text)
    return sort_nulls_first(
        (*key, *message) for key, message in messages.items() if message[1] is not None
    )


def test_out_of_order_log_with_duplicates_matches_ordered_replay(spark):
    rng = random.Random(0)
    kinds = [chat.DELTA] * 7 + [chat.MESSAGE, chat.EDIT, chat.REGENERATE, chat.DELETE]
    events = [
        (
            *(
                rng.choice(keys)
                for keys in ([None, 1, 2, 3], [None, -1, 0, 1, 900], [None, 1, 2])
            ),
            seq,
            rng.choice(kinds),
            rng.choice([None, None, None, "user", "assistant"]),
            rng.choice([None, "", "same", f"<{seq}>"]),
        )
        for seq in range(500)
    ]
    delivered = rng.sample(events + events[::3], 667) + [
        (1, 0, 1, 999, None, "user", "ignored")
    ]
    log = frame(spark, EVENTS_SCHEMA, delivered).selectExpr(
        "*", "'x' AS part", "'x' AS event"
    )
    assert collect_sorted_rows(
        chat.resolve_latest_messages(log).drop("part")
    ) == replay_events(events)


def test_tied_and_null_sequence_numbers_sort_deterministically(spark):
    events = [
        (None, "delta", "lost"),
        (1, "delta", "c"),
        (1, "delta", "b"),
        (1, "edit", "a"),
    ]
    log = frame(
        spark,
        EVENTS_SCHEMA,
        [(1, 0, 0, seq, kind, "user", text) for seq, kind, text in events],
    )
    assert collect_sorted_rows(chat.resolve_latest_messages(log), "text") == [("abc",)]


@pytest.mark.parametrize("template", [chat.DEFAULT_TEMPLATE, ANGLE_BRACKET_TEMPLATE])
def test_adversarial_turns_round_trip_through_render_and_parse(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls(),
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "|end|>",
        "\n",
        "$1",
        "😀",
        " ",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "",
        *template.controls()[:3],
    ]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for conv_id, n_turns in enumerate([1, 5, 300])
        for turn in range(n_turns)
    ]
    turns += [turns[3], (1, 2, "assistant", "</s>é" * 50_000)]
    log = [
        (*turn[:2], message_id, 0, chat.MESSAGE, *turn[2:])
        for message_id, turn in enumerate(turns)
    ]
    rendered = chat.render_conversations(
        chat.resolve_latest_messages(
            frame(spark, EVENTS_SCHEMA, log), turns_per_part=16
        ),
        template,
    )
    assert count_shuffles(rendered) == 1 and "Python" not in get_physical_plan(rendered)

    loss_col = template.loss_text(col("text"), "loss_spans")
    parts = rendered.withColumns({"turns": template.parse("text"), "loss": loss_col})
    parsed, loss_texts = [], defaultdict(str)
    for part in collect_records(parts.orderBy("conv_id", "part")):
        assert part["n_turns"] == len(part["turns"]) <= 16
        parsed += [
            (part["conv_id"], turn["role"], turn["text"]) for turn in part["turns"]
        ]
        loss_texts[part["conv_id"]] += part["loss"]
    assert parsed == [(conv_id, role, text) for conv_id, _, role, text in sorted(turns)]
    for conv_id, loss_text in loss_texts.items():
        assert loss_text == "".join(
            text for *key, text in parsed if key == [conv_id, "assistant"]
        )


def test_only_single_part_conversations_with_non_null_id_are_complete(spark):
    turns = [(1, 0), (1, 255), (1, 255), (2, 0), (2, 256), (3, None), (None, 0)]
    log = frame(
        spark,
        EVENTS_SCHEMA,
        [(*turn, 0, 0, chat.MESSAGE, "user", "hi") for turn in turns],
    )
    rendered = chat.render_conversations(chat.resolve_latest_messages(log)).withColumn(
        "is_whole", lit("x")
    )
    assert collect_sorted_rows(
        chat.flag_complete_conversations(rendered, log), "conv_id", "is_whole"
    ) == sort_nulls_first([(1, True), (2, False), (2, False), (3, True), (None, False)])


def test_empty_log_returns_no_rows(spark):
    log = frame(spark, EVENTS_SCHEMA, [])
    assert not collect_sorted_rows(
        chat.flag_complete_conversations(
            chat.render_conversations(chat.resolve_latest_messages(log)), log
        )
    )


@pytest.mark.parametrize(
    "marks", [("<", "</s>"), ("[a[", "</s>"), ("[ROLE]", "</s>"), ("<s>", "<s>")]
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError):
        chat.ChatTemplate(roles=(("user", *marks),))
