"""Convert chat logs with tool calls into ordered, validated and canonical training records.

A conversation within the size limit is shuffled once and linked in a single task. Larger ones are
never collected into one task: Python processes one message or event at a time, and linking and
numbering use joins and running counts over blocks of turns. Both paths produce the same rows.
"""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_insert,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    stack,
    struct,
    to_json,
    transform,
    udf,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdpulse.llm.json_values import canonical, check_schema, parse, iter_violations
from crowdpulse.primitives.joins import lookup_join, estimate_row_bytes
from crowdpulse.primitives.running import RunningAggregate, with_running_aggregates
from crowdpulse.session import materialize

# An argument {"$result": "<call id>"} references the result of another call.
RESULT_REFERENCE = "$result"

_MESSAGE_FIELDS = ("role", "text", "tool_calls", "tool_call_id")
_OUTPUT_FIELDS = ("kind", "role", "content", "call_id", "tool", "arguments")
_CHARACTERS_PER_BATCH = 2**21
_TURNS_PER_BLOCK = 256
_END_TURN_SENTINEL = 2**62
# Sort key for events in a conversation: the turn, the message within that turn, and the step
# within that message.
_ORDER_COLUMNS = ["at", "message", "step"]
_PLANNED_CALLS_TYPE = """array<struct<
    call_id: string, tool: string, arguments: string, needs: array<string>, problems: array<string>
>>"""


def _is_reference(value: object) -> bool:
    is_single_key = isinstance(value, dict) and len(value) == 1
    return is_single_key and isinstance(value.get(RESULT_REFERENCE), str)


def _iter_references(value: object) -> Iterator[str]:
    if _is_reference(value):
        yield value[RESULT_REFERENCE].encode(errors="replace").decode()
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_references(child)


def _validate_call(call: Mapping, schemas: Mapping[str, Mapping]) -> dict:
    """Return the call with its canonical arguments, dependencies and validation errors."""
    errors = [] if call["name"] in schemas else ["unknown tool"]
    try:
        value = parse(call["arguments"] or "{}")
        arguments, dependencies = canonical(value), sorted(set(_iter_references(value)))
        errors += iter_violations(value, schemas.get(call["name"], True), _is_reference)
    except (ValueError, RecursionError):
        arguments, dependencies = canonical(call["arguments"]), []
        errors.append("malformed arguments")
    return dict(
        call_id=call["id"],
        tool=call["name"],
        arguments=arguments,
        needs=dependencies,
        problems=errors,
    )


def _sort_topologically(calls: Sequence[dict]) -> list[dict]:
    """Topologically sort one message's calls with Kahn's algorithm, breaking ties by input order.

    Afterwards, `needs` contains only dependencies on calls outside this message.
    """
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degrees, dependents = [], defaultdict(list)
    for index, call in enumerate(calls):
        local_deps = [
            index_by_id[dep_id] for dep_id in call["needs"] if dep_id in index_by_id
        ]
        call["needs"] = [
            dep_id for dep_id in call["needs"] if dep_id not in index_by_id
        ]
        in_degrees.append(len(local_deps))
        for dep_index in local_deps:
            dependents[dep_index].append(index)

    ready = [index for index, degree in enumerate(in_degrees) if not degree]
    ordered = []
    while ready:
        ordered.append(calls[current := heapq.heappop(ready)])
        for index in dependents[current]:
            in_degrees[index] -= 1
            if not in_degrees[index]:
                heapq.heappush(ready, index)
    unresolved = [
        call for call, degree in zip(calls, in_degrees, strict=True) if degree
    ]
    return ordered + [
        {**c, "problems": [*c["problems"], "circular dependency"]} for c in unresolved
    ]


def _plan_calls(
    calls: Sequence[Mapping] | None, schemas: Mapping[str, Mapping]
) -> list[dict]:
    return (
        _sort_topologically([_validate_call(call, schemas) for call in calls])
        if calls
        else []
    )


def _record(
    kind: str, role: str, content: str, call_id: str, tool: str, arguments: str
) -> str:
    """Serialize an event as canonical JSON."""
    record = {"type": kind, "role": role}
    if kind != "message":
        record |= {"id": call_id, "name": tool}
    if kind != "call":
        return canonical(record | {"content": content})
    # The arguments are already canonical and their key sorts first, so they can be prepended.
    return f'{{"arguments":{arguments},{canonical(record)[1:]}'


def _with_order_keys(messages: DataFrame) -> DataFrame:
    """Add the `at` and `message` sort keys, and replace invalid UTF-8 with U+FFFD."""

    def sanitize_call(call: Column) -> Column:
        return struct(
            *(make_valid_utf8(call[n]).alias(n) for n in ("id", "name", "arguments"))
        )

    return messages.withColumns(
        {
            "at": coalesce(col("turn").cast("long"), lit(_END_TURN_SENTINEL)),
            "message": xxhash64(to_json(struct(*_MESSAGE_FIELDS))),
            "tool_calls": transform(array_compact("tool_calls"), sanitize_call),
            **{
                name: make_valid_utf8(name) for name in ("role", "text", "tool_call_id")
            },
        }
    )


def _iter_events(message: dict, schemas: Mapping[str, Mapping]) -> Iterator[dict]:
    """Yield a message's text or result event, followed by its call events."""
    calls = _plan_calls(message["tool_calls"], schemas)
    event = dict.fromkeys(_OUTPUT_FIELDS) | {
        name: message[name] for name in ("conv_id", "turn", "role")
    }
    content_event = dict(event, content=message["text"], problems=[])
    if message["role"] == "tool":
        yield dict(content_event, kind="result", call_id=message["tool_call_id"])
    elif message["text"] or not calls:
        yield dict(content_event, kind="message")
    yield from (dict(event, kind="call", **call) for call in calls)


def _build_transcript(events: Sequence[dict]) -> Iterator[dict]:
    """Hash-join one conversation's calls to its results, and place each result after its call."""
    results_by_id = defaultdict(deque)
    call_to_result = {}
    seen_call_ids = set()
    for index, event in enumerate(events):
        if event["kind"] == "result" and event["call_id"] is not None:
            results_by_id[event["call_id"]].append(index)
    for index, event in enumerate(events):
        if event["kind"] == "call" and results_by_id.get(event["call_id"]):
            call_to_result[index] = results_by_id[event["call_id"]].popleft()

    matched_results = set(call_to_result.values())
    for index, event in enumerate(events):
        if event["kind"] == "call":
            if not seen_call_ids.issuperset(event["needs"]):
                event["problems"].append("unmet dependency")
            seen_call_ids.add(event["call_id"])
        if index in call_to_result:
            yield from (event, dict(events[call_to_result[index]], tool=event["tool"]))
        elif index not in matched_results:
            if event["kind"] != "message":
                event["problems"].append(
                    "no result" if event["kind"] == "call" else "no call"
                )
            yield event


def _link_in_tasks(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Link conversations within the size limit, holding one at a time in each task's memory."""
    leading_fields = (
        StructType()
        .add("conv_id", messages.schema["conv_id"].dataType)
        .add("position", "long")
        .add("turn", messages.schema["turn"].dataType)
    ).fields
    event_ddl = (
        "kind string, call_id string, tool string, problems array<string>, json string"
    )
    output_schema = StructType(leading_fields + StructType.fromDDL(event_ddl).fields)
    arrow_schema = to_arrow_schema(output_schema)
    get_output_fields = itemgetter(*_OUTPUT_FIELDS)

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer = []
        buffered_chars = 0
        for _, conversation in groupby(rows, itemgetter("conv_id")):
            deduplicated = (
                next(group)
                for _, group in groupby(conversation, itemgetter("at", "message"))
            )
            events = [
                event
                for message in deduplicated
                for event in _iter_events(message, schemas)
            ]
            for position, event in enumerate(_build_transcript(events)):
                event.update(position=position, json=_record(*get_output_fields(event)))
                buffer.append(event)
                buffered_chars += len(event["json"])
            if buffered_chars >= _CHARACTERS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    partitioned_df = _with_order_keys(messages.repartition("conv_id"))
    return partitioned_df.sortWithinPartitions("conv_id", "at", "message").mapInArrow(
        link_partition, output_schema
    )


def _events(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per text, call and result. Calls use odd steps to leave slots for results."""
    plan_calls_udf = udf(
        lambda calls: _plan_calls(calls, schemas), _PLANNED_CALLS_TYPE, useArrow=True
    )
    calls = col("calls")
    is_result = col("role").eqNullSafe("tool")
    exploded_df = messages.withColumn("calls", plan_calls_udf("tool_calls")).select(
        "*", posexplode(array_insert(calls, 1, lit(None))).alias("number", "call")
    )
    is_call = col("number") > 0
    has_only_calls = (size(calls) > 0) & (coalesce("text", lit("")) == "") & ~is_result
    call_id = when(is_call, col("call.call_id")).when(is_result, col("tool_call_id"))
    return exploded_df.where(is_call | ~has_only_calls).select(
        "conv_id",
        "turn",
        "at",
        "message",
        greatest(2 * col("number") - 1, lit(0)).alias("step"),
        when(is_call, "call")
        .when(is_result, "result")
        .otherwise("message")
        .alias("kind"),
        "role",
        when(~is_call, col("text")).alias("content"),
        call_id.alias("call_id"),
        *(f"call.{field}" for field in ("tool", "arguments", "needs", "problems")),
    )


def _extract_id_mentions(events: DataFrame) -> DataFrame:
    """Return each call, result and dependency with its id's prior `calls` and `results` counts."""
    direct_mentions = events.select(
        "conv_id", *_ORDER_COLUMNS, "kind", "call_id", "tool"
    ).dropna(subset="call_id")
    dependencies = events.select(
        "conv_id",
        *_ORDER_COLUMNS,
        lit("need").alias("kind"),
        explode("needs").alias("call_id"),
    )
    running_counts = {
        f"{kind}s": RunningAggregate(
            F.sum, (col("kind") == kind).cast("long"), "before"
        )
        for kind in ("call", "result")
    }
    mentions = direct_mentions.unionByName(dependencies, allowMissingColumns=True)
    counts_df = with_running_aggregates(
        mentions,
        ["conv_id", "call_id"],
        _ORDER_COLUMNS,
        _TURNS_PER_BLOCK,
        **running_counts,
    )
    return counts_df.fillna(0, list(running_counts))


def _resolve_links(mentions: DataFrame) -> DataFrame:
    """Return `linked` and `unmet` (dependency) flags per `event`, and each result's `call`."""
    event_key = struct("conv_id", *_ORDER_COLUMNS)

    def build_join_side(kind: str) -> DataFrame:
        # The occurrence number keeps the join key unique on both sides, even if an id is reused.
        join_key = struct("conv_id", "call_id", col(f"{kind}s").alias("occurrence"))
        filtered_df = mentions.where(col("kind") == kind)
        return filtered_df.select(join_key.alias("key"), event_key.alias(kind), "tool")

    pairs = build_join_side("call").join(
        build_join_side("result").drop("tool").hint("shuffle_hash"), "key"
    )
    matched_call = struct("call.at", "call.message", "call.step", "tool")
    unpivot_expr = stack(lit(2), "call", lit(None), "result", matched_call).alias(
        "event", "call"
    )
    unmet_df = mentions.where("kind = 'need' AND calls = 0").select(
        event_key.alias("event")
    )
    return (
        pairs.select(unpivot_expr, lit(True).alias("linked"))
        .unionByName(unmet_df.withColumn("unmet", lit(True)), allowMissingColumns=True)
        .groupBy("event")
        .agg(*(F.max(name).alias(name) for name in ("linked", "unmet", "call")))
    )


def _assign_positions(events: DataFrame) -> DataFrame:
    """Return the `position`, resolved `tool` and `link_problems` of each distinct `event`."""
    metadata_df = materialize(
        events.select(
            "event", "conv_id", *_ORDER_COLUMNS, "kind", "call_id", "tool", "needs"
        ).distinct()
    )
    kind = col("kind")
    is_unmatched = col("linked").isNull()
    errors = array(
        when(col("unmet"), "unmet dependency"),
        when(is_unmatched & (kind == "call"), "no result").when(
            is_unmatched & (kind == "result"), "no call"
        ),
    )
    resolved_df = metadata_df.join(
        _resolve_links(materialize(_extract_id_mentions(metadata_df))), "event", "left"
    ).select(
        "event",
        "conv_id",
        coalesce("call.at", "at").alias("at"),
        coalesce("call.message", "message").alias("message"),
        coalesce(col("call.step") + 1, "step").alias("step"),
        coalesce("call.tool", "tool").alias("tool"),
        array_compact(errors).alias("link_problems"),
    )
    prior_count = RunningAggregate(F.sum, lit(1).cast("long"), "before")
    numbered_df = with_running_aggregates(
        materialize(resolved_df),
        ["conv_id"],
        _ORDER_COLUMNS,
        _TURNS_PER_BLOCK,
        n=prior_count,
    )
    return numbered_df.select(
        "event", zeroifnull("n").alias("position"), "tool", "link_problems"
    )


def _link_by_joins(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Link conversations of any size. Linking joins carry only keys, so text is shuffled once."""
    events = materialize(_events(_with_order_keys(messages), schemas))
    events = events.withColumn("event", struct("conv_id", *_ORDER_COLUMNS))
    positioned_df = (
        events.drop("tool")
        .dropDuplicates(["event"])
        .join(_assign_positions(events), "event")
    )
    errors = concat(coalesce("problems", array()), "link_problems").alias("problems")
    record = udf(_record, "string", useArrow=True)(*_OUTPUT_FIELDS).alias("json")
    return positioned_df.select(
        "conv_id", "position", "turn", "kind", "call_id", "tool", errors, record
    )


def link_tool_calls(
    messages: DataFrame, schemas: Mapping[str, Mapping], task_bytes: int = 2 * 2**20
) -> DataFrame:
    """Return one row per text, tool call and tool result, with its `position` in the conversation.

    `messages` has `conv_id`, `turn`, `role`, `text`, `tool_calls` (an array of `id`, `name` and
    JSON `arguments`) and, for the `tool` role, the `tool_call_id` it responds to. `schemas` maps
    each tool to its JSON Schema. The n-th call with an id links to the n-th result with that id.

    Positions form a topological order: turns keep their order, a call follows the calls whose
    results it references, and a result directly follows its call, wherever it was logged. Each row
    has `kind`, `call_id`, `tool`, canonical `json`, and `problems`: schema violations,
    `unknown tool`, `malformed arguments`, `circular dependency`, `unmet dependency` (a reference
    that matches no earlier call), `no result` and `no call`. Invalid events are flagged, never
    dropped.

    Rows are deduplicated. Null turns sort last, and messages in the same turn are ordered by
    content hash. Rows with a null `conv_id` form one conversation, null call ids never match, null
    or empty arguments default to `{}`, invalid UTF-8 becomes U+FFFD, and other columns are not
    read. Conversations larger than `task_bytes` are distributed across tasks, with the same result.
    """
    for schema in schemas.values():
        check_schema(schema)
    messages = messages.select("conv_id", "turn", *_MESSAGE_FIELDS)
    # Wrap the id in a struct to make the join null-safe.
    keyed_df = messages.withColumn("key", struct("conv_id"))
    conversation_sizes = keyed_df.groupBy("key").agg(
        F.sum(estimate_row_bytes(messages)).alias("bytes")
    )
    large_keys = materialize(
        conversation_sizes.where(col("bytes") > task_bytes).select("key")
    )
    if large_keys.isEmpty():
        return _link_in_tasks(messages, schemas)
    small_df, large_df = (
        lookup_join(keyed_df, large_keys, "key", how) for how in ("left_anti", "inner")
    )
    linked_df = _link_in_tasks(small_df.drop("key"), schemas)
    return linked_df.unionByName(_link_by_joins(large_df.drop("key"), schemas))
