"""Format chat logs as canonical JSON, with tool calls joined to results in dependency order.

A log has ``conv_id``, ``turn``, ``role`` and ``text``. Two roles carry JSON, one object or a list:

- ``tool_call``: ``{"id": ..., "name": ..., "arguments": ...}``. The arguments are an object or a
  JSON-encoded object. Within them, ``{"$result": id}`` references the result of another call.
- ``tool``: ``{"tool_call_id": ..., "content": ...}``.

Tools run concurrently, so calls and results can be logged in any order. A model must see each
result right after its call, and each call after the results it depends on.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.batches import arrow_schema, map_slices, with_computed_columns
from forecourt.llm.corpus import stored, sanitize_text
from forecourt.llm.json_values import (
    canonical,
    check_schema,
    members,
    parse_json,
    get_reference_id,
    iter_violations,
)
from forecourt.operators.joins import join_parent_tables, union_all

CALL, RESULT = "tool_call", "tool"

# Longer conversations are split into parts so that no task has to hold an entire one in memory.
TURNS_PER_PART = 2000

# Turn numbers can be duplicated or null, so a part with more messages than this is split further.
MESSAGES_PER_SECTION = 10_000

# ``link`` is the join key (conversation id plus call id). ``needs`` lists the dependencies' keys.
_EVENT_SCHEMA = """
    conv_id bigint, turn bigint, place int, is_result boolean, link string, needs array<string>,
    problems array<string>, json string
"""

# Columns that are updated while calls are being scheduled.
_SCHEDULE_STATE_COLUMNS = ["needs", "slot", "depth"]


def _collect_references(value: Any) -> set[str]:
    if (reference_id := get_reference_id(value)) is not None:
        return {reference_id}
    return set().union(*[_collect_references(child) for _, child in members(value)])


def _parse_identifier(entry: Any, key: str) -> str:
    identifier = entry.get(key) if isinstance(entry, dict) else None
    if type(identifier) not in (str, int):
        raise ValueError(f"no {key}")
    return str(identifier)


def _parse_call(
    entry: Any, tools: Mapping[str, Mapping]
) -> tuple[str, dict, set, list]:
    call_id = _parse_identifier(entry, "id")
    name = _parse_identifier(entry, "name")
    arguments = entry.get("arguments", {})
    if isinstance(arguments, str):
        with suppress(ValueError):
            arguments = parse_json(arguments)
    if name not in tools:
        problems = ["unknown_tool"]
    else:
        schema = {"type": "object", **tools[name]}
        problems = [
            f"invalid_arguments: {violation}"
            for violation in iter_violations(arguments, schema)
        ]
    call = {
        "id": call_id,
        "type": "function",
        "function": {"name": name, "arguments": arguments},
    }
    return (
        call_id,
        {"role": "assistant", "tool_calls": [call]},
        _collect_references(arguments),
        problems,
    )


def _parse_result(entry: Any) -> tuple[str, dict, set, list]:
    call_id = _parse_identifier(entry, "tool_call_id")
    message = {"role": RESULT, "tool_call_id": call_id, "content": entry.get("content")}
    return call_id, message, set(), []


def _parse_events(turn: dict, tools: Mapping[str, Mapping]) -> Iterator[dict]:
    """Yield the calls or results in a turn. A malformed turn is flagged and keeps its raw text."""
    base_event = {
        "conv_id": turn["conv_id"],
        "turn": turn["turn"],
        "is_result": turn["role"] == RESULT,
    }
    try:
        payload = parse_json(turn["text"])
        entries = payload if isinstance(payload, list) and payload else [payload]
        parsed = [
            (
                _parse_result(entry)
                if base_event["is_result"]
                else _parse_call(entry, tools)
            )
            for entry in entries
        ]
    except ValueError:
        message = canonical({"role": turn["role"], "content": turn["text"]})
        yield base_event | {"place": 0, "problems": ["malformed"], "json": message}
        return
    for position, (call_id, message, references, problems) in enumerate(parsed):
        call_key, *dependencies = (
            f"{turn['conv_id']}/{raw_id}" for raw_id in [call_id, *sorted(references)]
        )
        fields = {
            "link": call_key,
            "needs": dependencies,
            "problems": problems,
            "json": canonical(message),
        }
        yield base_event | fields | {"place": position}


def _event_sort_key() -> Column:
    """Return the key that distinguishes and orders events with the same id."""
    return struct("turn", "place", xxhash64("json").alias("digest"))


def _join_calls_to_results(events: DataFrame) -> DataFrame:
    """Return the first ``call``, its dependencies and the first ``result``, if any, per ``link``.

    Both sides are deduplicated before the join, so a log that reuses one id for all its calls
    causes neither data skew nor a many-to-many join.
    """
    keyed_events = events.filter(isnotnull("link"))
    first_call = F.min(
        struct(_event_sort_key().alias("call"), "conv_id", "needs")
    ).alias("first")
    calls = (
        keyed_events.filter(~col("is_result"))
        .groupBy("link")
        .agg(first_call)
        .select("link", "first.*")
    )
    results = (
        keyed_events.filter("is_result")
        .groupBy("link")
        .agg(F.min(_event_sort_key()).alias("result"))
    )
    return calls.join(results.hint("shuffle_hash"), "link", "left")


def _settle(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Run Kahn's algorithm on a batch of calls, removing the dependencies resolved within it."""
    calls = batch.select(["link", "answered", *_SCHEDULE_STATE_COLUMNS]).to_pylist()
    dependents = defaultdict(list)
    for call in calls:
        for dependency in call["needs"]:
            dependents[dependency].append(call)
    ready = [call for call in calls if not call["needs"]]
    while ready:
        call = ready.pop()
        for dependent in dependents[call["link"]] if call["answered"] else []:
            earliest = (call["slot"], call["depth"] + 1)
            dependent["slot"], dependent["depth"] = max(
                (dependent["slot"], dependent["depth"]), earliest
            )
            dependent["needs"].remove(call["link"])
            if not dependent["needs"]:
                ready.append(dependent)
    updated_state = [[call[name] for call in calls] for name in _SCHEDULE_STATE_COLUMNS]
    return pa.record_batch(
        [*batch.drop_columns(_SCHEDULE_STATE_COLUMNS).columns, *updated_state],
        schema=batch.schema,
    )


def _schedule_calls(calls: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each call a target turn (``slot``) and a ``depth`` in it, or nulls if unresolvable.

    Calls from nearby turns are resolved in the same partition. Another iteration is needed only
    when a dependency chain crosses a batch boundary.
    """
    initial_state = {
        "answered": isnotnull("result"),
        "slot": col("call.turn"),
        "depth": lit(1),
    }
    static_columns = ["link", "conv_id", "answered", "call", "result"]
    pending = calls.withColumns(initial_state).select(
        *static_columns, *_SCHEDULE_STATE_COLUMNS
    )
    resolved_dfs = []
    while True:
        partitioned = pending.repartition(
            "conv_id", floor(col("slot") / turns_per_part)
        )
        updated = partitioned.sortWithinPartitions("conv_id", "slot").mapInArrow(
            lambda batches: map(_settle, batches), pending.schema
        )
        updated = stored(updated, "call-order")
        resolved_dfs.append(updated.filter(size("needs") == 0))
        next_position = struct("slot", (col("depth") + 1).alias("depth")).alias("after")
        available = (
            resolved_dfs[-1]
            .filter("answered")
            .select(col("link").alias("need"), next_position)
        )
        dependencies = join_parent_tables(
            updated.withColumn("need", explode("needs")), {"need": available}
        )
        if dependencies.filter(isnotnull("after")).isEmpty():
            unresolved = updated.filter(size("needs") > 0).select(static_columns)
            return union_all([*resolved_dfs, unresolved]).select(
                "link", "call", "result", "slot", "depth"
            )
        merged = dependencies.groupBy(static_columns).agg(
            collect_list(when(isnull("after"), col("need"))).alias("needs"),
            F.max(greatest(struct("slot", "depth"), "after")).alias("earliest"),
        )
        pending = merged.select(*static_columns, "needs", "earliest.*")


def _build_tool_messages(
    turns: DataFrame, tools: Mapping[str, Mapping], turns_per_part: int
) -> DataFrame:
    event_schema = arrow_schema(_EVENT_SCHEMA)

    def parse_batch(batch: pa.RecordBatch) -> list:
        events = [
            event for turn in batch.to_pylist() for event in _parse_events(turn, tools)
        ]
        return pa.RecordBatch.from_pylist(events, event_schema).columns

    events = stored(map_slices(turns, parse_batch, _EVENT_SCHEMA), "tool-events")
    schedule = _schedule_calls(_join_calls_to_results(events), turns_per_part)

    is_call = isnotnull("link") & ~col("is_result")
    is_result = isnotnull("link") & col("is_result")
    checks = {
        "duplicate_call": is_call & (_event_sort_key() != col("call")),
        "missing_result": is_call & isnull("result"),
        "unresolved_dependency": is_call & isnull("slot"),
        "orphan_result": is_result & isnull("call"),
        "duplicate_result": is_result & (_event_sort_key() != col("result")),
    }
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    keeps_position = coalesce(
        checks["duplicate_call"] | checks["duplicate_result"], lit(True)
    )

    def resolve_position(scheduled_column: str, fallback: Column) -> Column:
        return coalesce(when(~keeps_position, col(scheduled_column)), fallback)

    return join_parent_tables(events.drop("needs"), {"link": schedule}).select(
        "conv_id",
        resolve_position("slot", resolve_position("call.turn", col("turn"))).alias(
            "slot"
        ),
        resolve_position("depth", lit(1)).alias("depth"),
        "is_result",
        resolve_position("call.turn", col("turn")).alias("turn"),
        resolve_position("call.place", col("place")).alias("place"),
        "json",
        concat("problems", failed_checks).alias("problems"),
        is_call.alias("is_call"),
    )


def _assign_sections(messages: DataFrame, section_size: int) -> DataFrame:
    """Deduplicate and split each part into ordered sections of about ``section_size`` messages.

    Messages in the same step are independent, so their offset within it comes from a hash. Only
    the per-step counts then need an ordered running total.
    """
    sort_columns = ["slot", "depth", "is_result"]
    step_key = struct("conv_id", *sort_columns).cast("string")
    deduplicated = stored(
        messages.distinct().withColumn("step", step_key), "crowded-messages"
    )
    step_counts = deduplicated.groupBy("step", "conv_id", "part", *sort_columns).count()
    end_offset = F.sum("count").over(
        Window.partitionBy("conv_id", "part").orderBy(sort_columns)
    )
    step_offsets = stored(
        step_counts.select("step", "count", (end_offset - col("count")).alias("start")),
        "steps",
    )
    position = col("start") + pmod(xxhash64("turn", "place", "json"), "count")
    section = floor(position / section_size).alias("section")
    return join_parent_tables(deduplicated, {"step": step_offsets}).select(
        *messages.columns, section
    )


def _partition_messages(
    messages: DataFrame, slots: DataFrame, turns_per_part: int, section_size: int
) -> DataFrame:
    """Add ``part`` and ``section``. ``slots`` has only each message's ``conv_id`` and ``slot``."""
    part = floor(greatest("slot", lit(0)) / turns_per_part)
    part_key = struct("conv_id", part).cast("string").alias("owner")
    part_sizes = slots.groupBy(part_key).count()
    oversized_parts = stored(
        part_sizes.filter(col("count") > section_size), "crowded-parts"
    )
    messages = messages.withColumns({"part": part, "section": lit(0).cast("bigint")})
    if oversized_parts.isEmpty():
        return messages
    joined = join_parent_tables(
        messages.select("*", part_key), {"owner": oversized_parts}
    )
    regular_part_rows = joined.filter(isnull("count")).select(messages.columns)
    oversized_part_rows = joined.filter(isnotnull("count")).select(messages.columns)
    return regular_part_rows.unionByName(
        _assign_sections(oversized_part_rows.drop("section"), section_size)
    )


def format_conversations(
    log: DataFrame,
    tools: Mapping[str, Mapping],
    turns_per_part: int = TURNS_PER_PART,
    messages_per_section: int = MESSAGES_PER_SECTION,
) -> DataFrame:
    """Return the messages as ``json``, with ``problems``, per ``conv_id``, ``part`` and ``section``.

    Part ``n`` starts at turn ``n * turns_per_part``. It has a single section, 0, unless it exceeds
    ``messages_per_section`` messages. It is then split into consecutive sections of about that
    size, and messages that tie in the ordering are distributed among them by hash.

    ``tools`` maps each tool name to the JSON Schema of its arguments. ``n_messages`` and
    ``n_calls`` are per-row counts, and ``valid`` is true if the row has no problems. Invalid
    messages are kept and reported as:

    - ``malformed``, ``unknown_tool`` or ``invalid_arguments`` (with the path and schema keyword);
    - ``missing_result`` or ``orphan_result``, if a call has no result or a result has no call;
    - ``duplicate_call`` or ``duplicate_result``, if the message is not the first with its id;
    - ``unresolved_dependency``, if a call depends on an unavailable result, as in a cycle.

    Duplicate rows count once. Messages within a turn are sorted by their JSON, with calls after
    plain text. A null turn defaults to -1, a null role to ``unknown`` and a null text to empty.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    tools = parse_json(canonical(dict(tools)))
    for schema in tools.values():
        check_schema(schema)
    turns = log.select(
        col("conv_id").cast("bigint"),
        coalesce(col("turn").cast("bigint"), lit(-1)).alias("turn"),
        when(isnull("role"), "unknown").otherwise(sanitize_text("role")).alias("role"),
        sanitize_text().alias("text"),
    )

    def serialize_messages(texts: pa.Array, roles: pa.Array) -> list:
        pairs = zip(roles.to_pylist(), texts.to_pylist(), strict=True)
        return [[canonical({"role": role, "content": text}) for role, text in pairs]]

    is_tool_turn = col("role").isin(CALL, RESULT)
    inputs = [col("text"), col("role")]
    text_turns = turns.filter(~is_tool_turn).withColumnRenamed("turn", "slot")
    text_messages = with_computed_columns(
        text_turns, inputs, serialize_messages, "json string"
    )
    text_messages = text_messages.select(
        "conv_id", "slot", lit(0).alias("depth"), "json"
    )
    tool_messages = stored(
        _build_tool_messages(turns.filter(is_tool_turn), tools, turns_per_part),
        "tool-messages",
    )
    messages = union_all([tool_messages, text_messages])
    slots = union_all(
        df.select("conv_id", "slot") for df in (tool_messages, text_turns)
    )

    sorted_messages = sort_array(collect_set(struct(*messages.columns[1:]))).alias(
        "messages"
    )
    problems = sort_array(array_distinct(flatten(array_compact("messages.problems"))))
    messages_json = concat(
        lit('{"messages":['), array_join("messages.json", ","), lit("]}")
    )
    return (
        _partition_messages(messages, slots, turns_per_part, messages_per_section)
        .groupBy("conv_id", "part", "section")
        .agg(sorted_messages)
        .select(
            "conv_id",
            "part",
            "section",
            size("messages").alias("n_messages"),
            size(F.filter("messages", lambda message: message["is_call"])).alias(
                "n_calls"
            ),
            (size(problems) == 0).alias("valid"),
            problems.alias("problems"),
            messages_json.alias("json"),
        )
    )
