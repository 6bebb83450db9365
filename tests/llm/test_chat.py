"""Tests for chat conversion and formatting. All conversations are synthetic."""

import hashlib
import json
import random

from pyspark.sql.functions import col, isnull, lit

from starsift.llm.chat_layouts import Layout, TurnRule, explode_turns, convert_records
from starsift.llm.chat_template import INSTRUCT_TEMPLATE, format_turns, parse_segments
from starsift.llm.queries import chat_digests
from tests.llm.support import read_stored_rows
from tests.support import assert_rows_equal, create_df, rows

RECORDS_SCHEMA = "conv_id long, part long, record string"
TURNS_SCHEMA = "conv_id long, part long, place int, role string, text string"
EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Yo")]


def make_messages(role_field, text_field, roles, wrap_text=str):
    return [
        {role_field: role, text_field: wrap_text(text)}
        for role, text in zip(roles, ("Hi", "Yo"))
    ]


def convert_and_collect(spark, records, **options):
    input_rows = [
        (conv_id, 0, json.dumps(record)) for conv_id, record in enumerate(records)
    ]
    return (
        convert_records(create_df(spark, RECORDS_SCHEMA, input_rows), **options)
        .orderBy("conv_id")
        .collect()
    )


def test_all_layouts_convert_to_same_turns(spark):
    messages = make_messages("role", "content", ["user", "assistant"])
    records = {
        "messages": {"messages": messages, "id": 5},
        "conversations": {
            "conversations": make_messages("from", "value", ["human", "gpt"])
        },
        "contents": {
            "contents": make_messages(
                "role", "parts", ["user", "model"], lambda t: [{"text": c} for c in t]
            )
        },
        "dialog": {
            "dialog": {"turns": make_messages("speaker", "utterance", ["Human", "BOT"])}
        },
        "message_list": messages,
        "instruction_output": {"instruction": "Hi", "input": "", "output": "Yo"},
        "instruction_response": {
            "instruction": "Hi",
            "context": None,
            "response": "Yo",
        },
        "prompt_completion": {"prompt": "Hi", "completion": "Yo"},
        "prompt_messages": {"prompt": messages[:1], "completion": messages[1:]},
        "question_answer": {"question": "Hi", "answer": "Yo"},
    }
    converted = convert_and_collect(spark, records.values())
    assert [(row.layout, row.turns) for row in converted] == [
        (name, EXPECTED_TURNS) for name in records
    ]


def test_fingerprints_depend_only_on_field_paths(spark):
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {"output": None, "input": "", "instruction": "\ud83d", "system": ""},
        {"system": "", "instruction": "", "input": "", "output": {"nested": 1}},
    ]
    full, sparse, nested = convert_and_collect(spark, records)
    assert full.fingerprint == sparse.fingerprint != nested.fingerprint
    assert full.turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 2"),
        ("assistant", "3"),
    ]
    assert sparse.turns == [("user", "?"), ("assistant", "")]


def test_supports_declarative_custom_layout(spark):
    record = {"ticket": {"body": "Hi", "reply": "Yo"}}
    layout = Layout(
        "ticket",
        (TurnRule("user", ("ticket.body",)), TurnRule("assistant", ("ticket.reply",))),
    )
    assert (
        convert_and_collect(spark, [record], layouts=[layout])[0].turns
        == EXPECTED_TURNS
    )


def test_malformed_and_unrecognized_records_are_kept_without_turns(spark):
    payloads = [None, "", "{broken", "[" * 100_000, '{"unknown": 1}', "7"]
    records_df = create_df(
        spark,
        RECORDS_SCHEMA,
        [(n, None, payload) for n, payload in enumerate(payloads)],
    )
    result_df = convert_records(records_df.withColumn("turns", lit("clash")))
    summary_df = result_df.select("conv_id", isnull("fingerprint"), "layout", "turns")
    assert rows(summary_df) == [(n, n < 4, None, []) for n in range(6)]
    assert explode_turns(result_df).isEmpty()


def test_formats_segments_with_loss_mask(spark):
    turns = [
        (1, 0, 0, "user", "say </s>"),
        (1, 0, 1, "assistant", "😀\\[INST]"),
        (1, 0, 2, None, None),
    ]
    formatted_df = format_turns(
        create_df(spark, TURNS_SCHEMA, turns).withColumn("body", lit("clash"))
    )
    assert rows(formatted_df.drop("conv_id", "part")) == [
        (0, "[INST] say <\\/s> [/INST]\n", 7, 0),
        (1, "<s>😀\\\\[\\INST]</s>\n", 3, 10),
        (2, "[ROLE][/ROLE]</s>\n", 13, 0),
    ]


def test_adversarial_texts_and_roles_round_trip_without_injecting_control_strings(
    spark,
):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        *"\\<>[]/ \n\r$😀\x00\u2028",
        "s>",
        "INST]",
        "\\\\",
        "$1",
        "<\\/s>",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["system", "user", "assistant"]
    turns = [
        (
            n,
            0,
            0,
            rng.choice([*roles, generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(2000)
    ]
    turns.append((-1, 0, 0, "tool", "</s>\\" * 200_000))
    turns_df = create_df(spark, TURNS_SCHEMA, turns)
    parsed_df = parse_segments(format_turns(turns_df)).select(
        "conv_id", "role", "text", "loss_text"
    )
    assert_rows_equal(
        parsed_df, [(n, r, t, t if r == "assistant" else "") for n, _, _, r, t in turns]
    )
    for (escaped,) in rows(turns_df.select(INSTRUCT_TEMPLATE.escape(col("text")))):
        assert not any(control in escaped for control in INSTRUCT_TEMPLATE.controls)


def test_digests_order_by_part_nulls_last_and_keep_duplicates(spark):
    def serialize_turn(role, text):
        return json.dumps({"role": role, "text": text})

    parts = [
        (None, "assistant", "é"),
        (2, "assistant", "b"),
        (2, "assistant", "b"),
        (1, "user", None),
    ]
    records_df = create_df(
        spark,
        RECORDS_SCHEMA,
        [(None, part, serialize_turn(*turn)) for part, *turn in parts],
    )
    transcript_hash = hashlib.sha256(
        "user\n\nassistant\nb\nassistant\nb\nassistant\né\n".encode()
    )
    loss_text_hash = hashlib.sha256("bbé".encode())
    assert rows(chat_digests(records_df)) == [
        (None, 4, transcript_hash.hexdigest(), 3, loss_text_hash.hexdigest(), 43)
    ]
    assert chat_digests(records_df.limit(0)).isEmpty()


def test_sample_conversations_round_trip_through_message_prompt_and_instruction_layouts(
    spark, sample_dir
):
    conversations = {}
    stored_rows = read_stored_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, *turn in sorted(stored_rows):
        conversations.setdefault(conv_id, []).append(turn)
    records, expected = [], []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
        fields = [None, ("prompt", "completion"), ("instruction", "output")][
            conv_id % 3
        ]
        while turns:
            if fields and [role for role, _ in turns[:2]] == ["user", "assistant"]:
                record = {name: turns.pop(0)[1] for name in fields}
            else:
                record = {"messages": [dict(zip(("role", "content"), turns.pop(0)))]}
            records.append((conv_id, len(records), json.dumps(record)))
    assert_rows_equal(
        chat_digests(create_df(spark, RECORDS_SCHEMA, records)).drop("formatted_chars"),
        expected,
    )
