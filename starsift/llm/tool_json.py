"""Parsing, schema validation and canonical serialization of tool call JSON."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from itertools import chain, repeat
from operator import ge, gt, le, lt
from typing import Any
from urllib.parse import unquote

Schema = Mapping | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# JSON Schema keywords that constrain a number, or the size of a string, array or object.
_EXCLUSIVE_BOUNDS = {"exclusiveMinimum": gt, "exclusiveMaximum": lt}
_NUMBER_BOUNDS = {
    "minimum": ge,
    "maximum": le,
    **_EXCLUSIVE_BOUNDS,
    # Use exact decimal values, because 0.3 is not a multiple of 0.1 in binary floating point.
    "multipleOf": lambda number, divisor: Fraction(str(number)) % Fraction(str(divisor))
    == 0,
}
_BOUNDS = {
    int: _NUMBER_BOUNDS,
    float: _NUMBER_BOUNDS,
    str: {"minLength": ge, "maxLength": le},
    list: {"minItems": ge, "maxItems": le},
    dict: {"minProperties": ge, "maxProperties": le},
}
_SUBSCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
_SUBSCHEMA_LIST_KEYWORDS = ("allOf", "anyOf", "oneOf", "prefixItems")
_VALIDATION_KEYWORDS = {
    "$ref",
    "type",
    "enum",
    "const",
    "pattern",
    "uniqueItems",
    "properties",
    "required",
}
_ANNOTATIONS = set(
    "$schema $comment $defs definitions title description default examples format deprecated discriminator".split()
)
_KEYWORDS = _VALIDATION_KEYWORDS.union(
    _SUBSCHEMA_KEYWORDS, _SUBSCHEMA_LIST_KEYWORDS, _ANNOTATIONS, *_BOUNDS.values()
)

to_canonical_json = json.JSONEncoder(
    ensure_ascii=False, allow_nan=False, sort_keys=True, separators=(",", ":")
).encode


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is no finite number")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def _parse_object(pairs: list[tuple[str, Any]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a key occurs twice")
    return members


def parse(text: str) -> Any:
    """Parse strict JSON or raise ValueError. Normalize ``2.0`` to ``2`` so that equal values serialize identically."""
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_parse_object,
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def _resolve_ref(root: Mapping, reference: str) -> Schema:
    """Resolve a JSON pointer such as ``#/$defs/city`` within the schema. Remote references are never fetched."""
    head, *segments = unquote(reference).split("/")
    node = root if head == "#" else None
    for segment in segments:
        node = (
            node.get(segment.replace("~1", "/").replace("~0", "~"))
            if isinstance(node, Mapping)
            else None
        )
    if not isinstance(node, Schema):
        raise ValueError(f"{reference} names no part of its own schema")
    return node


def validate_schema(root: Schema) -> None:
    """Raise ValueError for a schema that :func:`find_violations` would fail on or only partially enforce."""
    pending, visited_refs = [root], set()
    while pending:
        if isinstance(schema := pending.pop(), bool):
            continue
        if not isinstance(schema, Mapping):
            raise ValueError(f"{schema!r} is no JSON Schema")
        if unsupported := (schema.keys() - _KEYWORDS) | (
            set(_allowed_types(schema)) - _TYPES.keys()
        ):
            raise ValueError(
                f"unsupported JSON Schema keywords or types: {sorted(unsupported)}"
            )
        if schema.get("multipleOf", 1) <= 0 or any(
            isinstance(schema.get(name), bool) for name in _EXCLUSIVE_BOUNDS
        ):
            raise ValueError(
                "multipleOf is a positive number, and an exclusive bound a number"
            )
        try:
            re.compile(schema.get("pattern", ""))
        except re.error as error:
            raise ValueError(f"unsupported pattern {schema['pattern']!r}") from error
        if "$ref" in schema and schema["$ref"] not in visited_refs:
            visited_refs.add(schema["$ref"])
            pending.append(_resolve_ref(root, schema["$ref"]))
        pending += [schema[name] for name in _SUBSCHEMA_KEYWORDS if name in schema]
        pending += [
            subschema
            for name in _SUBSCHEMA_LIST_KEYWORDS
            for subschema in schema.get(name, ())
        ]
        pending += schema.get("properties", {}).values()


def _allowed_types(schema: Mapping) -> Iterable[str]:
    type_names = schema.get("type", _TYPES)
    return [type_names] if isinstance(type_names, str) else type_names


def _violated_keywords(value: Any, schema: Mapping) -> Iterator[str]:
    """Yield the keywords that the value violates, without descending into subschemas."""
    if not any(
        type(value) in _TYPES[type_name] for type_name in _allowed_types(schema)
    ):
        yield "type"
    if "enum" in schema and to_canonical_json(value) not in map(
        to_canonical_json, schema["enum"]
    ):
        yield "enum"
    if "const" in schema and to_canonical_json(value) != to_canonical_json(
        schema["const"]
    ):
        yield "const"
    actual = len(value) if isinstance(value, str | list | dict) else value
    bounds = _BOUNDS.get(type(value), {})
    yield from (
        name
        for name, predicate in bounds.items()
        if name in schema and not predicate(actual, schema[name])
    )
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield "pattern"
    if (
        isinstance(value, list)
        and schema.get("uniqueItems")
        and len(set(map(to_canonical_json, value))) < len(value)
    ):
        yield "uniqueItems"


def find_violations(value: Any, root: Schema) -> list[str]:
    """Validate a value against a JSON Schema and return ``path:keyword`` for each violation.

    Both arguments must come from :func:`parse`. If a recursive schema exceeds the recursion limit, the whole value is
    rejected with ``$:depth``.
    """

    def count_matches(value: Any, subschemas: list[Schema]) -> int:
        return sum(not any(validate(value, subschema, "$")) for subschema in subschemas)

    def validate(value: Any, schema: Schema, path: str) -> Iterator[str]:
        if isinstance(schema, bool):
            if not schema:
                yield f"{path}:unexpected"
            return
        yield from (
            f"{path}:{keyword}" for keyword in _violated_keywords(value, schema)
        )
        if "$ref" in schema:
            yield from validate(value, _resolve_ref(root, schema["$ref"]), path)
        for subschema in schema.get("allOf", ()):
            yield from validate(value, subschema, path)
        if "anyOf" in schema and not count_matches(value, schema["anyOf"]):
            yield f"{path}:anyOf"
        if "oneOf" in schema and count_matches(value, schema["oneOf"]) != 1:
            yield f"{path}:oneOf"
        if "not" in schema and count_matches(value, [schema["not"]]):
            yield f"{path}:not"
        if isinstance(value, list):
            item_schemas = chain(
                schema.get("prefixItems", ()), repeat(schema.get("items", True))
            )
            for index, (item, subschema) in enumerate(zip(value, item_schemas)):
                yield from validate(item, subschema, f"{path}[{index}]")
        if isinstance(value, dict):
            yield from (
                f"{path}.{name}:required"
                for name in schema.get("required", ())
                if name not in value
            )
            for name, member in value.items():
                subschema = schema.get("properties", {}).get(
                    name, schema.get("additionalProperties", True)
                )
                yield from validate(member, subschema, f"{path}.{name}")

    try:
        return list(validate(value, root, "$"))
    except RecursionError:
        return ["$:depth"]
