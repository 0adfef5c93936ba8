"""Tests for conversation formatting and JSON Schema validation. All chat turns in this module are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, get_physical_plan, collect_rows, collect_values
from tests.llm.texts import read_table_rows, with_conflicting_columns
from tradeloom.llm.chat import TOOL_CALLS_TYPE, format_conversations
from tradeloom.llm.json_schema import matches_schema, parse_json_strict

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    },
    "any": {},
}


def call(call_id, name="any", arguments="{}", needs=None):
    return {"id": call_id, "name": name, "arguments": arguments, "depends_on": needs}


def make_tool_call_message(turn, *calls):
    return {"turn": turn, "role": "assistant", "tool_calls": list(calls)}


def answers(turn, call_id, text="ok"):
    return {"turn": turn, "role": "tool", "text": text, "tool_call_id": call_id}


def format_and_collect(spark, conversations, **options):
    rows = [
        message | {"conv_id": conv_id}
        for conv_id, messages in enumerate(conversations)
        for message in messages
    ]
    records = format_conversations(
        create_df(spark, MESSAGES_SCHEMA, rows), TOOLS, **options
    )
    return records.orderBy("conv_id", "part", "piece").collect()


def test_orders_and_links_tool_calls_in_canonical_json(spark):
    calls = [
        call("b", "add", '{ "n": 2.0, "a": {"z": null, "y": "\\u00e9"} }', ["a"]),
        call("a"),
    ]
    user_message = {"turn": 0, "role": "user", "text": 'say "hi"\n'}
    messages = [
        answers(2, "b", "4"),
        answers(9, "a"),
        make_tool_call_message(1, *calls),
        user_message,
        {"turn": 5, "role": "assistant"},
    ]
    record, reordered_record = format_and_collect(spark, [messages, messages[::-1] * 2])
    expected_calls = [{"id": "a", "name": "any", "arguments": {}}]
    expected_calls.append(
        {"id": "b", "name": "add", "arguments": {"n": 2, "a": {"z": None, "y": "é"}}}
    )
    expected = [
        {"role": "user", "content": 'say "hi"\n'},
        {"role": "assistant", "content": "", "tool_calls": expected_calls},
        {"role": "tool", "content": "ok", "name": "any", "tool_call_id": "a"},
        {"role": "tool", "content": "4", "name": "add", "tool_call_id": "b"},
        {"role": "assistant", "content": ""},
    ]
    assert record.json == json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert record[1:] == reordered_record[1:] == (0, 0, 5, 2, 2, [], record.json)


def test_sorts_tool_calls_topologically(spark):
    rng, conversations = random.Random(1), []
    for _ in range(50):
        calls = [
            call(str(n), needs=[str(m) for m in range(n) if rng.random() < 0.25])
            for n in range(12)
        ]
        conversations.append(
            [
                make_tool_call_message(0, *rng.sample(calls, 12)),
                *(answers(rng.randrange(9), str(n)) for n in range(12)),
            ]
        )
    for (request, *_), record in zip(
        conversations, format_and_collect(spark, conversations), strict=True
    ):
        assistant_message, *results = json.loads(record.json)["messages"]
        order = [tool_call["id"] for tool_call in assistant_message["tool_calls"]]
        assert record.problems == [] and order == [
            result["tool_call_id"] for result in results
        ]
        assert all(
            order.index(dep) < order.index(c["id"])
            for c in request["tool_calls"]
            for dep in c["depends_on"]
        )


def test_reports_validation_problems_without_dropping_messages(spark):
    cyclic_message = make_tool_call_message(
        0, call("a", needs=["b"]), call("b", needs=["a"])
    )
    cases = [
        ("missing_result", [make_tool_call_message(0, call("a"))]),
        ("orphan_result", [answers(0, "a")]),
        ("orphan_result", [answers(0, None)]),
        (
            "duplicate_result",
            [make_tool_call_message(0, call("a")), answers(1, "a"), answers(2, "a")],
        ),
        (
            "duplicate_call_id",
            [
                make_tool_call_message(0, call("a")),
                answers(1, "a"),
                make_tool_call_message(2, call("a")),
            ],
        ),
        ("missing_call_id", [make_tool_call_message(0, call(None), None)]),
        ("unknown_tool", [make_tool_call_message(0, call("a", None)), answers(1, "a")]),
        (
            "malformed_arguments",
            [
                make_tool_call_message(0, call("a", "add", '{"n": 1} and more')),
                answers(1, "a"),
            ],
        ),
        (
            "malformed_arguments",
            [make_tool_call_message(0, call("a", "add", None)), answers(1, "a")],
        ),
        (
            "invalid_arguments",
            [
                make_tool_call_message(0, call("a", "add", '{"n": "1"}')),
                answers(1, "a"),
            ],
        ),
        ("dependency_cycle", [cyclic_message, answers(1, "a"), answers(2, "b")]),
        (
            "dependency_cycle",
            [make_tool_call_message(0, call("a", needs=["a", None])), answers(1, "a")],
        ),
        (
            "unmet_dependency",
            [make_tool_call_message(0, call("a", needs=["b"])), answers(1, "a")],
        ),
        (
            "unmet_dependency",
            [
                make_tool_call_message(0, call("a", needs=["b"])),
                answers(1, "a"),
                make_tool_call_message(2, call("b")),
                answers(3, "b"),
            ],
        ),
        (
            None,
            [
                make_tool_call_message(0, call("b")),
                answers(1, "b"),
                make_tool_call_message(2, call("a", needs=["b"])),
                answers(3, "a"),
            ],
        ),
        ("unknown_role", [{"turn": 0}]),
        (
            "missing_turn",
            [{"role": "user", "text": "x" * 10**6}, {"turn": 0, "role": "user"}],
        ),
    ]
    records = format_and_collect(spark, [messages for _, messages in cases])
    assert [record.problems for record in records] == [
        [problem] if problem else [] for problem, _ in cases
    ]
    assert [record.n_messages for record in records] == [
        len(messages) for _, messages in cases
    ]
    assert all(
        len(json.loads(record.json)["messages"]) == record.n_messages
        for record in records
    )


def test_splits_large_conversation_into_ordered_bounded_records(spark):
    tool_turns = [
        message
        for n in range(0, 400, 2)
        for message in (
            make_tool_call_message(n, call(str(n))),
            answers(n + 41, str(n)),
        )
    ]
    tied_turns = [
        {"turn": [None, 3, 4][n % 3], "role": "user", "text": str(n)}
        for n in range(900)
    ]
    records = format_and_collect(spark, [tool_turns + tied_turns], turns_per_record=16)
    (unsplit,) = format_and_collect(
        spark, [tool_turns + tied_turns], turns_per_record=999
    )
    assert max(record.n_messages for record in records) <= 32
    assert (
        sum((json.loads(record.json)["messages"] for record in records), [])
        == json.loads(unsplit.json)["messages"]
    )


def test_splits_records_by_message_count_not_turn_value(spark):
    def make_messages(turns):
        return [{"turn": turn, "role": "user", "text": str(turn)} for turn in turns]

    conversations = [
        make_messages([0, 1_000, 2_000]),
        make_messages(range(-5, 507)) * 2,
        make_messages(range(0, 600_000, 1_000)),
    ]
    sizes = [record[:4] for record in format_and_collect(spark, conversations)]
    assert sizes == [
        (0, 0, 0, 3),
        (1, 0, 0, 512),
        (2, 0, 0, 256),
        (2, 1, 0, 256),
        (2, 2, 0, 88),
    ]


def test_conversations_without_tools_round_trip(spark, small_dir):
    turns = with_conflicting_columns(
        spark.read.parquet(f"{small_dir}/conversations.parquet")
    )
    records = format_conversations(
        turns.withColumns(dict.fromkeys(["id", "place", "calls", "json"], F.lit(1))), {}
    )
    parsed_turns = [
        (conv_id, turn, message["role"], message["content"])
        for conv_id, text in collect_rows(records.select("conv_id", "json"))
        for turn, message in enumerate(json.loads(text)["messages"])
    ]
    assert sorted(parsed_turns) == sorted(
        read_table_rows(small_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(records)
    )


def test_handles_empty_table_and_null_rows(spark):
    assert format_and_collect(spark, []) == []
    records = format_conversations(
        create_df(
            spark,
            MESSAGES_SCHEMA,
            [{}, make_tool_call_message(0, call("a")), answers(1, "a")],
        ),
        TOOLS,
    )
    assert collect_rows(records.drop("json")) == [
        (None, 0, 0, 3, 1, 1, ["missing_turn", "unknown_role"])
    ]


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        (
            {"type": "integer", "minimum": 1, "maximum": 3},
            ["1", "3.0"],
            ["0", "4", "1.5", '"2"', "null", "true"],
        ),
        (
            {"type": ["string", "null"], "maxLength": 2, "pattern": "^a"},
            ['"aé"', "null"],
            ['"abc"', '"b"', "1"],
        ),
        ({"enum": ["a", 1, None]}, ['"a"', "1.0", "null"], ['"1"', "[]"]),
        (
            {"type": "array", "items": {"type": "number"}, "minItems": 1},
            ["[1, 2.5, 1e3]"],
            ["[]", "[1, null]", "{}"],
        ),
        (
            {"properties": {"a": {"required": ["b"]}}, "additionalProperties": False},
            ["{}", '{"a": {"b": null}}', "7"],
            ['{"a": {}}', '{"A": 1}'],
        ),
        (
            {"type": "integer", "exclusiveMinimum": 0, "exclusiveMaximum": 200},
            ["1", "1e2"],
            ["0", "2e2", "15e-1"],
        ),
        (
            {"anyOf": [{"type": "string"}, {"type": "null"}], "default": None},
            ['"a"', "null"],
            ["1", "[]"],
        ),
        (
            {"oneOf": [{"type": "integer"}, {"minimum": 2}]},
            ["1", "2.5", '"a"'],
            ["3", "1.5"],
        ),
        (
            {"allOf": [{"minLength": 2}, {"not": {"const": "no"}}]},
            ['"yes"', "null"],
            ['"a"', '"no"'],
        ),
        (
            {"const": {"a": 1, "b": [None]}},
            ['{"b": [null], "a": 1.0}'],
            ['{"a": 1}', "null"],
        ),
        (
            {"uniqueItems": True},
            ['[1, "1", null]', "[]"],
            ["[1, 1.0]", '[{"a": 1, "b": 2}, {"b": 2, "a": 1}]'],
        ),
        (
            {"prefixItems": [{"type": "null"}, True], "items": False},
            ["[null]", "[null, 1]"],
            ["[1]", "[null, 1, 2]"],
        ),
        (
            {"minProperties": 1, "maxProperties": 1},
            ['{"a": null}', "[]"],
            ["{}", '{"a": 1, "b": 2}'],
        ),
        (
            {
                "$defs": {"a/b": {"minimum": 1}},
                "$ref": "#/$defs/a~1b",
                "items": {"$ref": "#/$defs/a~1b"},
            },
            ["1", "[1, 2]"],
            ["0", "[1, 0]"],
        ),
    ],
)
def test_validates_values_against_json_schema(spark, schema, valid, invalid):
    json_df = create_df(spark, "x string", [(text,) for text in valid + invalid])
    result_df = json_df.select(
        matches_schema(parse_json_strict(F.col("x")), schema).alias("ok")
    )
    assert collect_values(result_df, "ok") == [True] * len(valid) + [False] * len(
        invalid
    )


def test_rejects_malformed_json_and_unknown_schema_keywords(spark):
    texts = [
        "",
        "{",
        "{}]",
        "{}}",
        "{},{}",
        '1,"a":2',
        "{'a': 1}",
        "NaN",
        '{"a": 1, "a": 2}',
        None,
    ]
    parsed_df = create_df(spark, "x string", [(text,) for text in texts]).filter(
        parse_json_strict(F.col("x")).isNotNull()
    )
    assert collect_rows(parsed_df) == []
    with pytest.raises(ValueError, match="unevaluatedItems"):
        matches_schema(F.col("x"), {"anyOf": [{"unevaluatedItems": False}]})


@pytest.mark.parametrize(
    "pointer", ["#", "#/items", "#/$defs/absent", "other.json#/items"]
)
def test_rejects_recursive_or_unresolvable_schema_reference(spark, pointer):
    with pytest.raises(ValueError, match="reference"):
        matches_schema(F.col("x"), {"items": {"$ref": pointer}})
