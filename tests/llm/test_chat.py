"""Test message building and rendering against a sequential replay. All chat turns are synthetic."""

import random

from kerbline.llm import chat
from tests.llm.support import with_conflicting_columns
from tests.support import plan_of, collect_rows, collect_sorted_values

EVENT_SCHEMA = "conv_id long, turn long, variant int, seq long, kind string, role string, text string"
FRAGMENTS = [
    "\\",
    "<",
    "/",
    "turn>",
    "text>",
    "<turn>",
    "</turn>\n",
    "<text>",
    "<\\turn>",
    "\n",
    "😀",
    "$1",
]


def events(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, EVENT_SCHEMA))


def test_out_of_order_log_with_duplicates_matches_sequential_replay(spark):
    rng, log, state = random.Random(0), [], {}
    for seq in range(3000):
        key, text = (rng.randrange(9), rng.randrange(40), 0), f"{seq} "
        [kind] = rng.choices(
            [chat.DELTA, chat.EDIT, chat.REGENERATE, chat.DELETE], [6, 1, 1, 1]
        )
        log.append((*key, seq, kind, "user" if key not in state else None, text))
        previous_text = state.get(key, "")
        if kind == chat.DELTA:
            state[key] = None if previous_text is None else previous_text + text
        else:
            state[key] = None if kind == chat.DELETE else text
    shuffled_log = rng.sample(log + log[::7], len(log + log[::7]))
    messages = chat.build_messages(events(spark, shuffled_log), part_turns=16)
    expected = sorted(
        (*key[:2], "user", text) for key, text in state.items() if text is not None
    )
    assert (
        collect_sorted_values(messages, "conv_id", "turn", "role", "text") == expected
    )


def test_markers_are_escaped_and_loss_spans_cover_only_assistant_text(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "<text>assistant", "</turn>\n\\"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=n % 7)))
        for n in range(1000)
    ]
    turns.append(("assistant", "long </turn>\n" * 200_000))
    log = [(1, n, 0, 0, chat.DELTA, *turn) for n, turn in enumerate(turns)]
    rendered = chat.render_conversations(chat.build_messages(events(spark, log)))
    assert plan_of(rendered).count("Exchange") == 1

    parsed_columns = {
        "turns": chat.parse_turns("formatted"),
        "loss": chat.extract_loss_span_texts("formatted", "loss_spans"),
    }
    parts = sorted(
        collect_rows(rendered.withColumns(parsed_columns)),
        key=lambda part: part["part"],
    )
    assert max(len(part["turns"]) for part in parts) == chat.TURNS_PER_PART
    assert [tuple(turn.values()) for part in parts for turn in part["turns"]] == turns
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [text for part in parts for text in part["loss"]] == assistant_texts


def test_handles_nulls_ties_and_empty_input(spark):
    log = [
        (None, 0, None, 1, chat.DELTA, None, None),
        (None, 0, 1, 5, chat.DELTA, "assistant", "b"),
        (None, 0, 1, 5, chat.DELTA, None, "a"),
        (None, 0, 1, 5, chat.EDIT, None, "c"),
        (None, 0, 1, None, chat.DELTA, "user", "lost"),
        (None, 0, 1, 9, None, None, "unknown"),
        (None, None, 1, 0, chat.EDIT, "user", "last"),
    ]
    rendered = chat.render_conversations(chat.build_messages(events(spark, log)))
    assert collect_sorted_values(rendered, "part", "formatted", "loss_spans") == [
        (None, "<turn>user<text>last</turn>\n", []),
        (
            0,
            "<turn>assistant<text>cab</turn>\n<turn><text></turn>\n",
            [{"start": 21, "end": 24}],
        ),
    ]
    assert (
        chat.render_conversations(chat.build_messages(events(spark, []))).collect()
        == []
    )
