"""Tests for tool call linking, ordering, validation and serialization. All turns are synthetic."""

import json
import random

import pytest

from forecourt.llm.json_values import (
    canonical,
    check_schema,
    parse_json,
    iter_violations,
)
from forecourt.llm.tool_calls import format_conversations
from forecourt.session import session_settings
from forecourt.sources.tables import create_local_df
from tests.llm.support import CLUSTER_CONF, with_conflicting_columns

TOOLS = {
    "add": {
        "properties": {"terms": {"items": {"type": "number"}}},
        "additionalProperties": False,
    }
}


def call(
    call_id: str, *dependencies: str, name: str = "add", arguments: object = None
) -> tuple[str, str]:
    arguments = arguments or {"terms": [{"$result": dep} for dep in dependencies]}
    return "tool_call", json.dumps(
        {"name": name, "id": call_id, "arguments": arguments}
    )


def result(call_id: str, content: object = 1) -> tuple[str, str]:
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def format_turns(spark, turns: list[tuple], **options) -> list:
    turns_df = create_local_df(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    )
    return format_conversations(
        with_conflicting_columns(turns_df, "json", "slot"), TOOLS, **options
    ).collect()


def summarize_messages(text: str) -> list[str]:
    """Summarize calls as ``id?``, results as ``id!``, and other messages by their content."""
    return [
        (
            f"{m['tool_calls'][0]['id']}?"
            if "tool_calls" in m
            else f"{m['tool_call_id']}!" if "tool_call_id" in m else m["content"]
        )
        for m in json.loads(text)["messages"]
    ]


# Each case is (turns in logged order, expected message order, expected problems).
CASES = [
    ([result("a"), ("user", "hi"), call("a")], ["hi", "a?", "a!"], []),
    (
        [
            call("b", "a"),
            ("user", "wait"),
            call("a"),
            result("b"),
            ("user", "bye"),
            result("a"),
        ],
        ["wait", "a?", "a!", "b?", "b!", "bye"],
        [],
    ),
    (
        [("tool_call", f"[{call('z')[1]}, {call('a')[1]}]"), result("a"), result("z")],
        ["z?", "a?", "z!", "a!"],
        [],
    ),
    ([call("a"), result("b")], ["a?", "b!"], ["missing_result", "orphan_result"]),
    (
        [call("a"), result("a"), call("a"), result("a", 2)],
        ["a?", "a!", "a?", "a!"],
        ["duplicate_call", "duplicate_result"],
    ),
    (
        [call("a", "b"), call("b", "a"), result("a"), result("b")],
        ["a?", "a!", "b?", "b!"],
        ["unresolved_dependency"],
    ),
    ([call("a", "gone"), result("a")], ["a?", "a!"], ["unresolved_dependency"]),
    ([call("a", name="subtract"), result("a")], ["a?", "a!"], ["unknown_tool"]),
    (
        [call("a", arguments='{"terms": [1, "2"], "x": 0}'), result("a")],
        ["a?", "a!"],
        [
            "invalid_arguments: $.terms.1 breaks type",
            "invalid_arguments: $.x is not allowed",
        ],
    ),
    (
        [("tool_call", "{"), ("tool", "[]"), ("tool", None)],
        ["{", "[]", ""],
        ["malformed"],
    ),
]


def test_links_calls_per_conversation_and_reports_problems(spark):
    turns = [
        (n, turn, *message)
        for n, case in enumerate(CASES)
        for turn, message in enumerate(case[0])
    ]
    actual = sorted(format_turns(spark, turns[::-1] + turns))
    assert [(summarize_messages(row.json), row.problems) for row in actual] == [
        case[1:] for case in CASES
    ]
    assert all(row.valid != bool(row.problems) for row in actual)
    assert all(canonical(json.loads(row.json)) == row.json for row in actual)


def test_long_conversation_is_ordered_across_tasks_and_split_into_parts(spark):
    rng = random.Random(1)
    call_ids = [f"c{n}" for n in range(40)]
    dependencies = {
        call_id: rng.sample(call_ids[: n - n % 10], 2 * (n > 9))
        for n, call_id in enumerate(call_ids)
    }
    turns = [call(call_id, *dependencies[call_id]) for call_id in call_ids] + [
        result(call_id) for call_id in call_ids
    ]
    rng.shuffle(turns)
    with session_settings(spark, CLUSTER_CONF):
        parts = format_turns(
            spark, [(1, n, *turn) for n, turn in enumerate(turns)], turns_per_part=20
        )
    order = [
        message for part in sorted(parts) for message in summarize_messages(part.json)
    ]
    assert (
        len(parts) > 2
        and all(part.valid for part in parts)
        and len(order) == len(turns)
    )
    for call_id in call_ids:
        dep_positions = [order.index(f"{dep}!") for dep in dependencies[call_id]]
        assert (
            max(dep_positions, default=-1)
            < order.index(f"{call_id}?")
            < order.index(f"{call_id}!")
        )


def test_oversized_part_is_split_into_bounded_sections_without_losing_messages(spark):
    call_ids = [f"c{n}" for n in range(100)]
    turns = [(None, n % 2, "user", f"{n % 2}: {n}") for n in range(400)]
    turns += [
        (None, 2, *turn)
        for call_id in call_ids
        for turn in (result(call_id), call(call_id))
    ]
    duplicates = [(1, 0, "user", "a"), (1, 1, "user", "b")] * 200
    with session_settings(spark, CLUSTER_CONF):
        actual = format_turns(
            spark, [*turns, *duplicates, (2, 0, "user", "c")], messages_per_section=50
        )
    sections = sorted(
        (row.section, summarize_messages(row.json))
        for row in actual
        if row.conv_id is None
    )
    assert len(sections) == 12 and max(len(messages) for _, messages in sections) < 100
    order = [message for _, messages in sections for message in messages]
    assert [set(order[:200]), set(order[200:400])] == [
        {f"{turn}: {n}" for n in range(turn, 400, 2)} for turn in (0, 1)
    ]
    assert [sorted(order[400:500]), sorted(order[500:])] == [
        sorted(call_id + suffix for call_id in call_ids) for suffix in "?!"
    ]
    others = sorted(
        (row.conv_id, row.section, summarize_messages(row.json))
        for row in actual
        if row.conv_id
    )
    assert others == [(1, 0, ["a", "b"]), (2, 0, ["c"])]


def test_handles_nulls_ties_and_long_text(spark):
    long_text = 'é\x1f"' * 500_000
    turns = [(None, 0, "user", "b"), (None, 0, "user", "a"), (None, None, None, None)]
    actual = {
        row.conv_id: row.json
        for row in format_turns(spark, [*turns, (1, 0, "user", long_text)])
    }
    assert summarize_messages(actual[1]) == [long_text]
    assert actual[None] == (
        '{"messages":[{"content":"","role":"unknown"},'
        '{"content":"a","role":"user"},{"content":"b","role":"user"}]}'
    )


def test_empty_input_returns_no_rows(spark):
    assert format_turns(spark, []) == []


def test_serializes_values_as_canonical_json():
    value = parse_json('{ "b": [1.0, 1e2, 0.5], "a": "\\u00e9" }')
    assert canonical(value) == '{"a":"é","b":[1,100,0.5]}'


@pytest.mark.parametrize(
    "text", ["NaN", "1e999", '"\\ud800"', "[" * 101 + "]" * 101, "[" * 10**5], ids=len
)
def test_parse_json_rejects_unserializable_values(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    ("schema", "fits", "breaks"),
    [
        ({"type": "integer"}, 1, True),
        ({"type": ["string", "null"]}, None, 0),
        ({"enum": [1, "a"]}, 1, True),
        ({"const": [0]}, [0], [False]),
        ({"minimum": 1, "maximum": 2}, "no number", 2.5),
        ({"minLength": 1, "pattern": "^a"}, "ab", "ba"),
        ({"maxItems": 1}, [1], [1, 2]),
        ({"required": ["a"]}, {"a": None}, {"b": 1}),
        ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, 3, 2),
        ({"type": "array"}, {"$result": "later"}, {"$result": 1}),
    ],
)
def test_schema_keywords(schema, fits, breaks):
    check_schema(schema)
    assert not list(iter_violations(fits, schema)) and list(
        iter_violations(breaks, schema)
    )


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})
