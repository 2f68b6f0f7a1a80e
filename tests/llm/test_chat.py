"""Tests for linking tool calls to their results, using synthetic chat turns."""

import json

import pytest
from pyspark.sql.types import StructType

from starsift.llm import tool_json
from starsift.llm.chat import TOOL_CALLS, format_chats, transcripts
from tests.support import assert_rows, collect_rows

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer", "maximum": 9}},
        "required": ["n"],
    }
}


@pytest.fixture
def chats(spark, frame):
    schema = StructType.fromDDL(
        f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS}, tool_call_id string, json string"
    )
    return lambda rows: frame(
        schema, [dict(zip(schema.names, row), json="clash") for row in rows]
    ).repartition(3)


def call(call_id, arguments='{"n": 1}', needs=(), tool="add"):
    return {
        "id": call_id,
        "name": tool,
        "arguments": arguments,
        "depends_on": list(needs),
    }


def test_results_follow_their_calls_in_dependency_order(chats):
    calls = [
        call("c", needs=["b"]),
        call("a", '{ "z": [1.50, "é"], "n": 2.0 }'),
        call("b", needs=["a"]),
    ]
    rows = [
        (1, 0, "user", '["sum"]\n😀\x1f'),
        (1, 1, "assistant", None, calls),
        (1, 2, "tool", "C", None, "c"),
        (1, 3, "user", "well?"),
        (1, 9000, "tool", "A", None, "a"),
        (1, -4, "tool", "B", None, "b"),
    ]
    (transcript,) = transcripts(format_chats(chats(rows + rows[1:3]), TOOLS)).collect()
    expected_calls = [
        {"id": call_id, "name": "add", "arguments": arguments}
        for call_id, arguments in (
            ("a", {"n": 2, "z": [1.5, "é"]}),
            ("b", {"n": 1}),
            ("c", {"n": 1}),
        )
    ]
    expected = [
        {"role": "user", "content": '["sum"]\n😀\x1f'},
        {"role": "assistant", "content": None, "tool_calls": expected_calls},
        *(
            {"role": "tool", "content": call_id.upper(), "tool_call_id": call_id}
            for call_id in "abc"
        ),
        {"role": "user", "content": "well?"},
    ]
    assert transcript.valid and json.loads(transcript.json) == {"messages": expected}
    assert transcript.json == json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )


def test_reports_validation_errors_without_dropping_turns(chats, without_broadcasts):
    cases = [
        (
            (1, 0, "assistant", "", [call("a", '{"n": 10}')]),
            ["invalid_arguments:a:$.n:maximum"],
        ),
        ((1, 1, "tool", "", None, "a"), []),
        ((1, 2, "tool", "", None, "a"), ["duplicate_result:a"]),
        (
            (1, 3, "assistant", "", [call("a", needs=["b"])]),
            ["duplicate_call:a", "unmet_dependency:b"],
        ),
        (
            (1, 4, "assistant", "", [call("b", "{", ["a"])]),
            ["malformed_arguments:b", "missing_result:b"],
        ),
        (
            (1, 5, "assistant", "", [call(None, None, tool="sub"), None]),
            ["missing_call_id:", "unknown_tool:"],
        ),
        (
            (1, 6, "assistant", "", [call("c", needs=["c", None])]),
            ["dependency_cycle:c", "missing_result:c"],
        ),
        ((2, 7, "tool", "", None, "a"), ["orphan_result:a"]),
        ((2, 8, "tool", ""), ["orphan_result:"]),
    ]
    result_df = format_chats(chats([row for row, _ in cases]), TOOLS).orderBy(
        "conv_id", "position"
    )
    assert collect_rows(result_df, "turn", "problems") == [
        (row[1], problems) for row, problems in cases
    ]


def test_formats_edge_case_and_long_conversations_without_tool_columns(chats):
    rows = [
        (None, None, None, None),
        (None, 5, "user", ""),
        *[(1, 0, "user", "x" * 500_000)] * 2,
        (1, 0, "user", "y"),
    ]
    rows += [(2, 100 * turn, "user", "hi") for turn in range(250)]
    formatted_df = format_chats(chats(rows).drop("tool_calls", "tool_call_id"))
    expected = [
        (None, 0, 5),
        (None, 1, None),
        (1, 0, 0),
        (1, 1, 0),
        *((2, i, 100 * i) for i in range(250)),
    ]
    assert_rows(collect_rows(formatted_df, "conv_id", "position", "turn"), expected)
    parts = (
        transcripts(formatted_df.filter("conv_id = 2"), 100).orderBy("part").collect()
    )
    assert [len(json.loads(part.json)["messages"]) for part in parts] == [100, 100, 50]
    assert format_chats(chats([])).collect() == []


@pytest.mark.parametrize(
    "value, schema, broken",
    [
        ("true", {"type": "integer"}, ["$:type"]),
        ("1", {"enum": [True, "1"]}, ["$:enum"]),
        ("null", {"anyOf": [{"type": "string"}, {"const": None}]}, []),
        (
            '["ab", 1]',
            {"items": {"type": "string", "pattern": "^b"}},
            ["$[0]:pattern", "$[1]:type"],
        ),
        (
            '{"a": ""}',
            {"required": ["b"], "additionalProperties": False},
            ["$.b:required", "$.a:unexpected"],
        ),
        ('""', {"minLength": 1, "minimum": 5}, ["$:minLength"]),
        (
            "5",
            {"minimum": 5, "exclusiveMinimum": 5, "exclusiveMaximum": 6},
            ["$:exclusiveMinimum"],
        ),
        ("[0.3, 0.35, true]", {"items": {"multipleOf": 0.1}}, ["$[1]:multipleOf"]),
        ("[1, 1.0]", {"uniqueItems": True}, ["$:uniqueItems"]),
        ("[1, true]", {"uniqueItems": True}, []),
        (
            '["a", 1, 2]',
            {"prefixItems": [{"type": "string"}, {"const": 1}], "items": False},
            ["$[2]:unexpected"],
        ),
        (
            "[1, 1.5, null]",
            {"items": {"oneOf": [{"type": "integer"}, {"maximum": 1}]}},
            ["$[0]:oneOf", "$[1]:oneOf"],
        ),
        (
            "{}",
            {"allOf": [{"minProperties": 1}, {"not": {"type": "object"}}]},
            ["$:minProperties", "$:not"],
        ),
        (
            "7",
            {"$ref": "#/$defs/a~1b%20c", "$defs": {"a/b c": {"maximum": 5}}},
            ["$:maximum"],
        ),
        ("[[], [[3]]]", {"type": "array", "items": {"$ref": "#"}}, ["$[1][0][0]:type"]),
    ],
)
def test_schema_keywords(value, schema, broken):
    tool_json.validate_schema(schema)
    assert tool_json.find_violations(tool_json.parse(value), schema) == broken


def test_validates_recursive_schema_and_reports_excessive_depth(chats):
    tools = {
        "nest": {
            "$ref": "#/$defs/tree",
            "$defs": {"tree": {"type": "array", "items": {"$ref": "#/$defs/tree"}}},
        }
    }
    arguments = {"a": "[[], [[]]]", "b": "[[1]]", "c": "[" * 700 + "]" * 700}
    rows = [
        (
            1,
            0,
            "assistant",
            "",
            [call(call_id, text, tool="nest") for call_id, text in arguments.items()],
        )
    ]
    rows += [(1, 1, "tool", "", None, call_id) for call_id in arguments]
    invalid_df = format_chats(chats(rows), tools).filter("size(problems) > 0")
    assert collect_rows(invalid_df, "problems") == [
        (["invalid_arguments:b:$[0][0]:type", "invalid_arguments:c:$:depth"],)
    ]


@pytest.mark.parametrize(
    "text",
    ['{"a": 1, "a": 2}', "NaN", "1e999", r'"\ud800"', "[" * 100_000],
    ids=range(5),
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        tool_json.parse(text)


@pytest.mark.parametrize(
    "schema, message",
    [
        ({"properties": {"a": {"oneOf": [{"contains": {}}]}}}, "contains"),
        ({"$ref": "#/$defs/a", "$defs": {"a": {"type": "float"}}}, "float"),
        ({"$ref": "#/$defs/missing"}, "no part"),
        ({"$ref": "https://example.com/schema.json"}, "no part"),
        ({"items": [{}]}, "no JSON Schema"),
        ({"pattern": "("}, "pattern"),
        ({"multipleOf": 0}, "positive"),
        ({"minimum": 0, "exclusiveMinimum": True}, "exclusive"),
    ],
)
def test_rejects_invalid_or_unsupported_schema(schema, message):
    with pytest.raises(ValueError, match=message):
        tool_json.validate_schema(schema)
