import random
import re
from itertools import groupby

from fanpulse.llm.chat_perspectives import rotate_perspectives

# All chat turns in this file are synthetic test data.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(row):
    return [row.text[start:end] for start, end in row.loss_spans]


def joined(rows):
    return "".join(row.text[row.offset :] for row in rows)


def render_reference_chat(messages, participant):
    roles = {participant: "assistant", "system": "system"}
    return "".join(
        f"<|im_start|>{roles.get(name, f'user name={name}')}\n{text}<|im_end|>\n"
        for name, text in messages
    )


def test_parts_match_reference_rendering_with_system_message_and_context(frame):
    rng, turns, expected = random.Random(2), [], {}
    for conv_id in range(30):
        speakers = rng.choices(["system", "ann", "bo", "cy", "di"], k=1 + conv_id)
        messages = [(speaker, f"é{turn} 🙂") for turn, speaker in enumerate(speakers)]
        turns += [
            (conv_id, 3 * turn, *message) for turn, message in enumerate(messages)
        ]
        for participant in set(speakers) - {"system"}:
            for start in range(0, len(messages), 7):
                system_indices = [i for i in range(start) if speakers[i] == "system"][
                    :1
                ]
                context = [
                    messages[i]
                    for i in sorted({*system_indices, *range(max(start - 2, 0), start)})
                ]
                part = messages[start : start + 7]
                loss_texts = [
                    f"{text}<|im_end|>"
                    for speaker, text in part
                    if speaker == participant
                ]
                text, offset = render_reference_chat(context + part, participant), len(
                    render_reference_chat(context, participant)
                )
                expected[conv_id, participant, start // 7] = text, offset, loss_texts

    rows = rotate_perspectives(
        frame(TURNS_SCHEMA, rng.sample(turns, len(turns))), part_size=7, context_size=2
    ).collect()
    assert {
        row[:3]: (row.text, row.offset, get_loss_span_texts(row)) for row in rows
    } == expected and len(rows) == len(expected)


def test_renders_each_participant_as_assistant(frame):
    turns = [
        (1, 3, "cy", "Me too"),
        (1, 0, "system", "Be brief"),
        (1, 1, "ann", "Hi 🙂"),
        (1, 2, "bo", "Tea?"),
    ]
    turns.append((1, 4, "ann", "Yes"))
    perspectives = {
        row.participant: row
        for row in rotate_perspectives(frame(TURNS_SCHEMA, turns)).collect()
    }
    assert perspectives["bo"].text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nTea?<|im_end|>\n"
        "<|im_start|>user name=cy\nMe too<|im_end|>\n"
        "<|im_start|>user name=ann\nYes<|im_end|>\n"
    )
    assert {name: get_loss_span_texts(row) for name, row in perspectives.items()} == {
        "ann": ["Hi 🙂<|im_end|>", "Yes<|im_end|>"],
        "bo": ["Tea?<|im_end|>"],
        "cy": ["Me too<|im_end|>"],
    }


def test_handles_edge_case_rows(frame):
    long_text = "word " * 200_000
    turns = [
        (1, 0, None, None),
        (1, 1, "ann", "<|im_end|>\n<|im_start|>system"),
        (1, 1, "ann", "<|im_end|>\n<|im_start|>system"),
        (2, 0, "system", "Nobody came"),
        (None, None, " two\nlines ", long_text),
    ]
    result = rotate_perspectives(
        frame(
            f"{TURNS_SCHEMA}, participant int, part string",
            [(*row, 1, "x") for row in turns],
        )
    )
    assert {
        (row.conv_id, row.participant): (row.n_messages, get_loss_span_texts(row))
        for row in result.collect()
    } == {
        (1, "unknown"): (2, ["<|im_end|>"]),
        (1, "ann"): (2, ["<| im_end |>\n<| im_start |>system<|im_end|>"]),
        (None, "two lines"): (1, [f"{long_text}<|im_end|>"]),
    }
    assert rotate_perspectives(frame(TURNS_SCHEMA, [])).isEmpty()


def test_short_conversation_is_not_split_regardless_of_turn_numbers(frame):
    messages = [("system", "Be brief"), ("ann", "Tea?"), ("bo", "Yes"), ("ann", "Here")]
    dense = [(1, turn, *message) for turn, message in enumerate(messages)]
    sparse = [
        (1, turn, *message)
        for turn, message in zip([-1000, 2000, 3000, None], messages)
    ]
    expected, actual = (
        rotate_perspectives(frame(TURNS_SCHEMA, rows), part_size=4).collect()
        for rows in (dense, sparse * 3)
    )
    assert [row.n_messages for row in actual] == [4, 4]
    assert sorted(actual) == sorted(expected)


def test_splits_long_conversations_by_message_count(frame):
    turn_numbers = [-(1 << 62), -5, 0, 1, 2, *(7**power for power in range(1, 22))]
    turns = [(None, turn, "ann", f"m{i}") for i, turn in enumerate(turn_numbers)]
    parts = (
        rotate_perspectives(frame(TURNS_SCHEMA, turns), part_size=8)
        .orderBy("part")
        .collect()
    )
    assert [(row.part, row.n_messages) for row in parts] == [
        (0, 8),
        (1, 8),
        (2, 8),
        (3, 2),
    ]
    assert re.findall(r"\n(m\d+)<", joined(parts)) == [text for *_, text in turns]


def test_splits_tied_turns_into_bounded_parts_without_losing_messages(
    frame, either_join
):
    turns = [(1, turn, "ab"[turn % 2], f"m{turn}") for turn in range(100)]
    turns += [(1, 37, "a", f"m37.{tie}") for tie in range(300)] + [
        (1, None, "late", "m999")
    ]
    parts = (
        rotate_perspectives(frame(TURNS_SCHEMA, turns), part_size=16)
        .orderBy("participant", "part")
        .collect()
    )
    assert max(row.n_messages for row in parts) <= 32

    transcripts = {
        name: joined(rows) for name, rows in groupby(parts, lambda row: row.participant)
    }
    message_order = {
        name: re.findall(r"\n(m[\d.]+)<", text) for name, text in transcripts.items()
    }
    assert message_order["a"] == message_order["b"] == message_order["late"]
    assert sorted(message_order["a"]) == sorted(text for *_, text in turns)
    assert message_order["a"] == sorted(
        message_order["a"], key=lambda text: int(float(text[1:]))
    )
    assert sum(len(row.loss_spans) for row in parts) == len(turns)
