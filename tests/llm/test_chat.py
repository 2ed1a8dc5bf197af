import re
from collections import defaultdict

from tabwarden.llm import jobs
from tabwarden.llm.chat import render_per_speaker, with_token_masks
from tabwarden.llm.tokenizing import Encoder, load_vocabulary
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import read_input_records

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# All chat turns in this file are synthetic test data.
THREE_SPEAKER_TURNS = [
    (1, 3, "cy", "Ça va 🙂"),
    (1, 0, "system", "Be brief."),
    (1, 1, "ann lee", "Hello"),
    (1, 2, "bo", "Hi"),
    (1, 4, "ann lee", "Bye"),
]


def get_loss_span_texts(row):
    return [
        row.text[start:stop].removesuffix("<|im_end|>")
        for start, stop in row.loss_spans
    ]


def test_renders_each_speaker_as_assistant_once(table):
    actual = {
        row.speaker: row
        for row in render_per_speaker(
            table(TURNS_SCHEMA, THREE_SPEAKER_TURNS)
        ).collect()
    }
    assert {speaker: get_loss_span_texts(row) for speaker, row in actual.items()} == {
        "ann lee": ["Hello", "Bye"],
        "bo": ["Hi"],
        "cy": ["Ça va 🙂"],
    }
    assert actual["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann_lee\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=cy\nÇa va 🙂<|im_end|>\n"
        "<|im_start|>user name=ann_lee\nBye<|im_end|>\n"
    )


def test_rendered_chats_round_trip_to_original_turns(spark, small_dir):
    conversations = defaultdict(list)
    for turn in sorted(
        read_input_records(small_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        conversations[turn["conv_id"]].append((turn["role"], turn["text"]))
    actual = jobs.format_chats(spark, small_dir).collect()

    expected_keys = {
        (conv_id, role)
        for conv_id, turns in conversations.items()
        for role, _ in turns
        if role != "system"
    }
    assert sorted(row[:2] for row in actual) == sorted(expected_keys)
    for row in actual:
        messages = re.findall(
            r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", row.text, re.DOTALL
        )
        speaker_names = {"assistant": row.speaker}
        roles = [
            speaker_names.get(header, header).removeprefix("user name=")
            for header, _ in messages
        ]
        assert (
            list(zip(roles, (text for _, text in messages)))
            == conversations[row.conv_id]
        )
        assert get_loss_span_texts(row) == [
            text for role, text in conversations[row.conv_id] if role == row.speaker
        ]


def test_long_conversation_chunks_concatenate_to_full_text(table, as_if_huge):
    long_conversation = [
        (2, i, "ab"[i % 2] if i else "early", prose(i, 9)) for i in range(300)
    ]
    turns_df = table(TURNS_SCHEMA, THREE_SPEAKER_TURNS + long_conversation).repartition(
        4
    )
    chunks = sorted(render_per_speaker(turns_df, part_chars=2000).collect())
    concatenated = defaultdict(str)
    for row in chunks:
        concatenated[row[:2]] += row.text
    assert max(row.n_turns for row in chunks) < 25
    assert concatenated == {
        row[:2]: row.text for row in render_per_speaker(turns_df).collect()
    }


def test_handles_edge_case_turns(table):
    long_text = prose("long", 300_000)
    rows = [
        (None, None, "a", "last"),
        (None, 1, "b", None),
        (None, 1, "a", "tie"),
        (None, 1, "a", "tie"),
        (None, 2, None, "who?"),
        (3, 0, "system", "Nobody speaks."),
        (4, 0, "a", long_text),
    ]
    turns_df = with_conflicting_columns(table(TURNS_SCHEMA, rows))
    actual = {row[:2]: row for row in render_per_speaker(turns_df).collect()}
    expected = {(None, "a"): ["tie", "last"], (None, "b"): [""], (4, "a"): [long_text]}
    assert {key: get_loss_span_texts(row) for key, row in actual.items()} == expected
    assert "user name=unknown\nwho?" in actual[None, "a"].text
    assert render_per_speaker(table(TURNS_SCHEMA, [])).collect() == []


def test_loss_mask_selects_only_assistant_tokens(spark, table):
    vocabulary = load_vocabulary(spark, "byte_bpe_50k.json")
    rendered_df = render_per_speaker(table(TURNS_SCHEMA, THREE_SPEAKER_TURNS)).filter(
        "speaker = 'cy'"
    )
    (row,) = with_token_masks(rendered_df, vocabulary).collect()
    decode = Encoder(vocabulary).tokenizer.decode
    assert decode(row.input_ids) == row.text
    assert (
        decode(
            [token_id for token_id, mask in zip(row.input_ids, row.loss_mask) if mask]
        )
        == "Ça va 🙂<|im_end|>"
    )
