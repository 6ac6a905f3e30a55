"""Tool calls in conversations: linked to their results, ordered, validated and written as canonical JSON.

A message may hold several calls, and an argument may refer to the result of
another call as ``{"$result": "<call id>"}``, in the same message or an earlier one.
Results are messages of their own that may land anywhere later in the log.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.tables import written

#: What ``problem`` understands; the last few say nothing about a value.
KEYWORDS = {"type", "enum", "const", "anyOf", "required", "properties", "additionalProperties", "items", "minimum", "maximum",
            "minLength", "maxLength", "minItems", "maxItems", "pattern", "title", "description", "default", "examples"}
TOO_DEEP = "$: nested too deeply"
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys, no white space and plain characters: equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def references(value: object) -> set[str]:
    """Ids of the calls whose results an argument needs."""
    if isinstance(value, dict):
        own = {value["$result"]} if isinstance(value.get("$result"), str) else set()
        return own.union(*map(references, value.values()))
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def check_schema(schema: Mapping) -> None:
    """Raise an error if a schema says more than ``problem`` understands."""
    if unknown := set(schema) - KEYWORDS:
        raise ValueError(f"unsupported schema keywords: {sorted(unknown)}")
    if isinstance(schema.get("additionalProperties"), Mapping):
        raise ValueError("additionalProperties can only be true or false")
    for part in (*schema.get("properties", {}).values(), *schema.get("anyOf", ()), *([schema["items"]] if "items" in schema else [])):
        check_schema(part)


def is_type(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def out_of_bounds(value: object, schema: Mapping) -> str | None:
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return None if schema.get("minimum", value) <= value <= schema.get("maximum", value) else "out of range"
    for kind, least, most in ((str, "minLength", "maxLength"), (list, "minItems", "maxItems")):
        if isinstance(value, kind) and not schema.get(least, 0) <= len(value) <= schema.get(most, len(value)):
            return "of the wrong length"
    return "not like its pattern" if isinstance(value, str) and not re.search(schema.get("pattern", ""), value) else None


def problem(value: object, schema: Mapping, path: str = "$") -> str | None:
    """The first way in which a value breaks a JSON schema of ``KEYWORDS``, or None. A reference to a result fits any schema."""
    if isinstance(value, dict) and "$result" in value:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_type(value, kind) for kind in kinds):
        return f"{path}: not of type {' or '.join(kinds)}"
    same = lambda allowed: isinstance(value, bool) == isinstance(allowed, bool) and value == allowed
    if "enum" in schema and not any(map(same, schema["enum"])) or "const" in schema and not same(schema["const"]):
        return f"{path}: not an allowed value"
    if wrong := out_of_bounds(value, schema):
        return f"{path}: {wrong}"
    if "anyOf" in schema and all(problem(value, part, path) for part in schema["anyOf"]):
        return f"{path}: fits no alternative"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{path}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{path}.{name}: unknown"
            if found := problem(value[name], known.get(name, {}), f"{path}.{name}"):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((p for i, x in enumerate(value) if (p := problem(x, schema["items"], f"{path}[{i}]"))), None)
    return None


def parsed(text: str | None) -> tuple[object, str | None]:
    """Arguments and None, or their text and what is wrong with it."""
    def refuse(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text or "{}", parse_constant=refuse)  # NaN and Infinity are not JSON
        references(value), canonical(value).encode()  # half a surrogate pair has no UTF-8 form
        return value, None
    except RecursionError:
        return text, TOO_DEEP
    except ValueError:
        return text, "$: not JSON"


def ordered_calls(calls: list[dict]) -> list[tuple[dict, object, str | None]]:
    """The calls of one message with their parsed arguments, each after those it needs; otherwise in their own order."""
    waiting = [(call, *parsed(call["arguments"])) for call in calls]
    done = []
    while waiting:
        open_ids = {call["id"] for call, _, _ in waiting}
        at = next((i for i, (call, arguments, _) in enumerate(waiting) if not references(arguments) & open_ids), None)
        if at is None:  # they wait for each other
            return done + [(call, arguments, wrong or "$: circular reference") for call, arguments, wrong in waiting]
        done.append(waiting.pop(at))
    return done


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Conversations as ordered events with canonical JSON records.

    ``messages`` has conv_id, turn, role, text, tool_calls (array of id, name,
    arguments as JSON text; null or empty for none) and tool_call_id (set on
    results). ``schemas`` gives each tool's JSON schema. Returns conv_id, turn,
    step, kind, call_id, status and record; sorted by conv_id, turn and step, a
    call stands after the calls it refers to and directly before its result.

    kind is ``message``, ``call`` or ``result``. status of a call is ``ok``,
    ``no result`` or what is wrong with its name or arguments, such as a reference to
    a call that the conversation lacks or only makes in a later turn; of a result
    ``ok`` or ``no call``. If a call id occurs twice in a conversation, the first call
    and the first result are linked, and further ones count as unlinked. Calls
    without an id are never linked. Equal rows give equal events.
    """

    def calls_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                for place, (call, arguments, wrong) in enumerate(ordered_calls([c for c in row["tool_calls"] if c])):
                    schema = schemas.get(call["name"])
                    wrong = wrong or ("unknown tool" if schema is None else problem(arguments, schema))
                    record = canonical({"arguments": arguments, "id": call["id"], "name": call["name"]})
                    rows.append((row["conv_id"], row["turn"], 1 + 2 * place, call["id"], wrong, record, sorted(references(arguments))))
            columns = [*zip(*rows)] or [()] * 7
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["conv_id", "turn", "step", "call_id", "wrong", "record", "needs"])

    for schema in schemas.values():
        check_schema(schema)

    record = lambda **parts: F.to_json(F.struct(*[c.alias(k) for k, c in sorted(parts.items())]), {"ignoreNullFields": "false"})
    calls = written(
        messages.where(F.size("tool_calls") > 0)
        .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "tool_calls")
        .mapInArrow(calls_of, "conv_id long, turn long, step int, call_id string, wrong string, record string, needs array<string>"), "tool-calls")
    results = messages.where("tool_call_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("tool_call_id").alias("call_id"),
        record(content=F.col("text"), id=F.col("tool_call_id"), role=F.col("role")).alias("record"))
    keys = ["conv_id", "call_id"]
    first_calls = calls.where("call_id is not null").groupBy(*keys).agg(F.min(F.struct("turn", "step")).alias("asked"))
    first_results = results.groupBy(*keys).agg(F.min(F.struct("turn", "record")).alias("answered"))
    links = first_calls.join(first_results, keys)
    place = ["conv_id", "turn", "step"]
    needed = calls.select(*place, F.explode("needs").alias("call_id")).join(first_calls, keys, "left")
    late = needed.where("asked is null or asked.turn > turn").groupBy(*place).agg(F.min(F.when(
        F.col("asked").isNull(), F.concat(F.lit("$: no call "), "call_id")).otherwise(F.concat(F.lit("$: later call "), "call_id"))).alias("late"))
    calls = calls.drop("needs").join(late, place, "left").withColumn("wrong", F.coalesce("wrong", "late")).drop("late")

    linked_calls = (calls.join(links, keys, "left")
                    .withColumn("linked", F.coalesce(F.struct("turn", "step") == F.col("asked"), F.lit(False)))
                    .select("conv_id", "turn", "step", F.lit("call").alias("kind"), "call_id", F.coalesce(
                        "wrong", F.when(F.col("linked"), "ok").otherwise("no result")).alias("status"), "record"))
    linked_results = (results.join(links, keys, "left")
                      .withColumn("linked", F.coalesce(F.struct("turn", "record") == F.col("answered"), F.lit(False)))
                      .select("conv_id", F.when(F.col("linked"), F.col("asked.turn")).otherwise(F.col("turn")).alias("turn"),
                              F.when(F.col("linked"), F.col("asked.step") + 1).otherwise(0).cast("int").alias("step"),
                              F.lit("result").alias("kind"), "call_id",
                              F.when(F.col("linked"), "ok").otherwise("no call").alias("status"), "record"))
    plain = messages.where("tool_call_id is null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.lit(0).alias("step"),
        F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"), F.lit("ok").alias("status"),
        record(content=F.col("text"), role=F.col("role")).alias("record"))
    return plain.unionByName(linked_calls).unionByName(linked_results)
