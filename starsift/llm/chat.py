"""Chat formatting: link tool calls to results, sort them by dependency, validate them and serialize to canonical JSON.

Calls and results are hash-joined on call id, and positions come from a range-partitioned sort, so no task has to hold
a whole conversation. These steps use only keys; message text is joined back at the end. The Python UDF processes each
message independently.
"""

import heapq
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm import tool_json
from starsift.llm.plans import stored
from starsift.llm.texts import fingerprint
from starsift.plans.ranking import with_row_numbers
from starsift.plans.sizing import broadcast_if_small, join_lookup

TOOL_CALLS = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_STRING_LIST = pa.list_(pa.string())
_CALL_TYPE = pa.struct([("id", pa.string()), ("needs", _STRING_LIST)])
_VALIDATION_RESULT_TYPE = pa.struct(
    [("json", pa.string()), ("calls", pa.list_(_CALL_TYPE)), ("problems", _STRING_LIST)]
)
_MAX_TURN = (1 << 63) - 1


def topological_sort(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return a message's calls in dependency order (ties keep input order), and the calls blocked by a cycle."""
    index_by_id = {
        call["id"]: i
        for i, call in reversed(list(enumerate(calls)))
        if call["id"] is not None
    }
    pending_deps = [
        {
            index_by_id[dep_id]
            for dep_id in call["depends_on"] or ()
            if dep_id in index_by_id
        }
        for call in calls
    ]
    dependents = [[] for _ in calls]
    for i, deps in enumerate(pending_deps):
        for dep in deps:
            dependents[dep].append(i)
    ready = [i for i, deps in enumerate(pending_deps) if not deps]
    sorted_calls = []
    while ready:
        current = heapq.heappop(ready)
        sorted_calls.append(calls[current])
        for i in dependents[current]:
            pending_deps[i].remove(current)
            if not pending_deps[i]:
                heapq.heappush(ready, i)
    return sorted_calls, [call for call, deps in zip(calls, pending_deps) if deps]


def _validate_calls(
    calls: list[dict], tools: Mapping[str, Mapping]
) -> tuple[str, list[tuple], list[str]]:
    """Return a message's calls as canonical JSON, their ids with cross-message dependencies, and validation errors."""
    sorted_calls, blocked_calls = topological_sort(calls)
    errors = [f"dependency_cycle:{call['id']}" for call in blocked_calls]
    local_ids = {call["id"] for call in calls} | {None}
    payloads = []
    external_deps = []
    for call in sorted_calls + blocked_calls:
        call_id, arguments = call["id"] or "", call["arguments"]
        if call["name"] not in tools:
            errors.append(f"unknown_tool:{call_id}")
        try:
            arguments = tool_json.parse(arguments or "{}")
        except ValueError:
            errors.append(f"malformed_arguments:{call_id}")
        else:
            violations = tool_json.find_violations(
                arguments, tools.get(call["name"], True)
            )
            errors += [
                f"invalid_arguments:{call_id}:{violation}" for violation in violations
            ]
        payloads.append(
            {"id": call["id"], "name": call["name"], "arguments": arguments}
        )
        external_deps.append(
            (call["id"], sorted(set(call["depends_on"] or ()) - local_ids))
        )
    return tool_json.to_canonical_json(payloads), external_deps, errors


def _validate_calls_column(tool_calls: Column, tools: Mapping[str, Mapping]) -> Column:
    tools = tool_json.parse(tool_json.to_canonical_json(dict(tools)))
    for schema in tools.values():
        tool_json.validate_schema(schema)

    @F.arrow_udf(
        "json string, calls array<struct<id: string, needs: array<string>>>, problems array<string>"
    )
    def check_calls(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            calls_per_message = (
                [call for call in calls or () if call] for calls in batch.to_pylist()
            )
            yield pa.array(
                [
                    _validate_calls(calls, tools) if calls else (None, [], [])
                    for calls in calls_per_message
                ],
                _VALIDATION_RESULT_TYPE,
            )

    return check_calls(tool_calls)


def _to_json_string(col_name: str) -> Column:
    """Encode a string column as canonical JSON, lowercasing the hex escapes Spark emits for control characters."""
    encoded = F.btrim(F.to_json(F.array(col_name)), F.lit("[]"))
    tokens = F.regexp_extract_all(encoded, F.lit(r"\\u....|\\.|[^\\]+"), 0)
    normalized = F.transform(
        tokens,
        lambda token: F.when(token.startswith("\\u"), F.lower(token)).otherwise(token),
    )
    return F.when(encoded.contains("\\u00"), F.array_join(normalized, "")).otherwise(
        encoded
    )


def _serialize_messages(
    messages_df: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Serialize each message to JSON and run the validations that do not depend on other messages."""

    def optional_column(name: str, data_type: str) -> Column:
        return (
            (F.col(name) if name in messages_df.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
        )

    typed_df = messages_df.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        *(F.col(name).cast("string") for name in ("role", "text")),
        optional_column("tool_calls", TOOL_CALLS),
        optional_column("tool_call_id", "string"),
    )
    validated_df = typed_df.withColumn(
        "checked", _validate_calls_column(F.col("tool_calls"), tools)
    )

    def json_field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f'"{name}":'), value)

    json_fields = F.concat_ws(
        ",",
        json_field("content", _to_json_string("text")),
        json_field("role", _to_json_string("role")),
        F.when(
            F.isnotnull("tool_call_id"),
            json_field("tool_call_id", _to_json_string("tool_call_id")),
        ),
        json_field("tool_calls", F.col("checked.json")),
    )
    tiebreaker = fingerprint(F.to_json(F.struct(*typed_df.columns)))
    return validated_df.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct("conv_id").alias("chat"),
        F.struct(
            F.coalesce("turn", F.lit(_MAX_TURN)).alias("turn"), tiebreaker.alias("tie")
        ).alias("message"),
        "turn",
        "role",
        "tool_call_id",
        F.concat(F.lit("{"), json_fields, F.lit("}")).alias("json"),
        "checked.calls",
        "checked.problems",
    )


def _format_error(error_type: str, id_col: str = "id") -> Column:
    return F.concat(F.lit(f"{error_type}:"), F.coalesce(id_col, F.lit("")))


def _link_tool_results(messages_df: DataFrame) -> DataFrame:
    """Match results to calls, returning ``chat, message, call, found``, where ``found`` lists reference errors."""
    calls_df = messages_df.selectExpr(
        "chat", "message", "posexplode(calls) as (rank, made)"
    )
    is_result = "role = 'tool' or tool_call_id is not null"
    refs_df = (
        calls_df.selectExpr("chat", "made.id", "message", "rank", "'call' as use")
        .union(
            calls_df.selectExpr(
                "chat", "explode(made.needs)", "message", "rank", "'need'"
            )
        )
        .union(
            messages_df.filter(is_result).selectExpr(
                "chat", "tool_call_id", "message", "0", "'result'"
            )
        )
    )
    non_null_refs_df = refs_df.filter("id is not null")
    first_calls_df = (
        non_null_refs_df.filter("use = 'call'")
        .groupBy("chat", "id")
        .agg(F.min(F.struct("message", "rank")).alias("call"))
    )
    first_results_df = (
        non_null_refs_df.filter("use = 'result'")
        .groupBy("chat", "id")
        .agg(F.min("message").alias("result"))
    )
    links_df = stored(
        first_calls_df.join(
            first_results_df.hint("shuffle_hash"), ["chat", "id"], "left"
        ),
        "links",
    )

    ref_type = F.col("use")
    message = F.col("message")
    call = F.col("call")
    error = (
        F.when((ref_type == "call") & F.isnull("id"), _format_error("missing_call_id"))
        .when(
            (ref_type == "call") & (call != F.struct("message", "rank")),
            _format_error("duplicate_call"),
        )
        .when(
            (ref_type == "call") & F.isnull("result"), _format_error("missing_result")
        )
        .when(
            (ref_type == "need") & (F.isnull(call) | (call.message > message)),
            _format_error("unmet_dependency"),
        )
        .when((ref_type == "result") & F.isnull(call), _format_error("orphan_result"))
        .when(
            (ref_type == "result") & (F.col("result") != message),
            _format_error("duplicate_result"),
        )
    )
    return (
        join_lookup(refs_df, links_df, ["chat", "id"], ["message"])
        .groupBy("chat", "message")
        .agg(
            F.min(F.when(ref_type == "result", call)).alias("call"),
            F.collect_set(error).alias("found"),
        )
    )


def format_chats(
    messages_df: DataFrame, tools: Mapping[str, Mapping] | None = None
) -> DataFrame:
    """Order, validate and serialize messages, returning ``conv_id, position, turn, role, json, problems``.

    The input requires ``conv_id, turn, role, text``; ``tool_calls`` (``TOOL_CALLS``) and ``tool_call_id`` are optional.
    ``tools`` maps tool names to JSON Schemas. Positions are 0-based in turn order, except that a tool result follows
    the message that made the call. A message's calls, and thus their results, are sorted topologically by
    ``depends_on``. ``json`` is compact, with sorted keys and parsed arguments; malformed arguments remain a string.

    Invalid messages are kept, with each error listed in ``problems`` as ``kind:call id``: ``unknown_tool``,
    ``malformed_arguments``, ``invalid_arguments``, ``dependency_cycle``, ``unmet_dependency`` (no such earlier call),
    ``missing_call_id``, ``duplicate_call``, ``missing_result``, ``orphan_result`` and ``duplicate_result``. A
    duplicated call id resolves to its first call.

    Identical rows are deduplicated. Null conversation ids form one conversation, null turns sort last, and ties are
    broken by a content hash. A null role or text is serialized as JSON null, and null arguments as ``{}``. Text is
    never truncated, extra columns are ignored, and empty input produces an empty result.
    """
    messages_df = stored(_serialize_messages(messages_df, tools or {}), "messages")
    deduped_df = messages_df.groupBy("chat", "message").agg(F.min("row").alias("row"))
    linked_df = deduped_df.join(
        _link_tool_results(messages_df), ["chat", "message"], "left"
    )
    sort_keys = [
        "chat",
        F.coalesce("call.message", "message"),
        F.col("call.rank").asc_nulls_first(),
        "message",
    ]
    numbered_df = with_row_numbers(linked_df, sort_keys, "number")
    chat_offsets_df = stored(
        numbered_df.groupBy("chat").agg(F.min("number").alias("opening")), "openings"
    )
    positions_df = join_lookup(numbered_df, chat_offsets_df, ["chat"], ["row"])
    positions_df = stored(
        positions_df.selectExpr("row", "number - opening as position", "found"),
        "places",
    )
    errors = F.sort_array(F.array_union("problems", F.coalesce("found", F.array())))
    return messages_df.join(broadcast_if_small(positions_df), "row").select(
        "chat.conv_id", "position", "turn", "role", "json", errors.alias("problems")
    )


def transcripts(formatted_df: DataFrame, messages_per_part: int = 1000) -> DataFrame:
    """Aggregate formatted messages into ``{"messages":[...]}`` transcripts, returning ``conv_id, part, json, valid``.

    Long conversations are split into parts of at most ``messages_per_part`` messages.
    """
    part = F.expr(f"position div {int(messages_per_part)}").alias("part")
    messages_json = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "json")))["json"], ","
    )
    return formatted_df.groupBy("conv_id", part).agg(
        F.concat(F.lit('{"messages":['), messages_json, F.lit("]}")).alias("json"),
        F.every(F.size("problems") == 0).alias("valid"),
    )
