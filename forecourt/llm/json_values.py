"""Strict JSON parsing, canonical serialization and JSON Schema validation."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

MAX_DEPTH = 100

_JSON_ENCODER = json.JSONEncoder(
    ensure_ascii=False, sort_keys=True, separators=(",", ":")
)

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each validation keyword to the JSON type it applies to (None for all) and its validator.
_KEYWORD_VALIDATORS = {
    "type": (
        None,
        lambda value, types: any(
            _is_json_type(value, json_type) for json_type in _as_list(types)
        ),
    ),
    "enum": (None, lambda value, options: canonical(value) in map(canonical, options)),
    "const": (None, lambda value, expected: canonical(value) == canonical(expected)),
    "anyOf": (
        None,
        lambda value, schemas: any(not any(iter_violations(value, s)) for s in schemas),
    ),
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_SUBSCHEMA_KEYWORDS = {"properties", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}


def _is_json_type(value: Any, json_type: str) -> bool:
    return type(value) in _TYPES[json_type]


def _as_list(value: Any) -> list:
    return value if isinstance(value, list) else [value]


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"not a JSON number: {text}")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def parse_json(text: str) -> Any:
    """Parse JSON, normalizing ``1.0`` to ``1``. Raises ValueError if it cannot be reserialized."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    level = [value]
    for _ in range(MAX_DEPTH):
        if not (level := [child for parent in level for _, child in members(parent)]):
            # JSON escapes can produce lone surrogates; encoding to UTF-8 rejects them.
            canonical(value).encode()
            return value
    raise ValueError("nested too deeply")


def canonical(value: Any) -> str:
    """Serialize to canonical JSON with sorted keys, no whitespace and minimal escaping."""
    return _JSON_ENCODER.encode(value)


def members(value: Any) -> Iterable[tuple[str | int, Any]]:
    """Return the (key or index, value) pairs of an object or array; empty for scalars."""
    if isinstance(value, dict):
        return value.items()
    return enumerate(value) if isinstance(value, list) else ()


def get_reference_id(value: Any) -> str | None:
    """Return the id from a ``{"$result": id}`` placeholder for an unresolved value, or None."""
    reference_id = (
        value.get("$result") if isinstance(value, dict) and len(value) == 1 else None
    )
    return reference_id if isinstance(reference_id, str) else None


def check_schema(schema: Mapping | bool) -> None:
    """Raise ValueError if the schema uses a keyword or type unsupported by ``iter_violations``."""
    if isinstance(schema, bool):
        return
    unsupported = (
        schema.keys()
        - _KEYWORD_VALIDATORS.keys()
        - _SUBSCHEMA_KEYWORDS
        - _ANNOTATION_KEYWORDS
    )
    if unsupported := unsupported | (
        set(_as_list(schema.get("type", []))) - _TYPES.keys()
    ):
        raise ValueError(f"not supported in a schema: {sorted(unsupported)}")
    default_schemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ]
    for subschema in [
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
        *default_schemas,
    ]:
        check_schema(subschema)


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each schema violation. References match any type."""
    if schema is False:
        yield f"{path} is not allowed"
    if isinstance(schema, bool) or get_reference_id(value) is not None:
        return
    for keyword in sorted(schema.keys() & _KEYWORD_VALIDATORS.keys()):
        json_type, validator = _KEYWORD_VALIDATORS[keyword]
        if (json_type is None or _is_json_type(value, json_type)) and not validator(
            value, schema[keyword]
        ):
            yield f"{path} breaks {keyword}"
    default_schema = schema.get(
        "items" if isinstance(value, list) else "additionalProperties", True
    )
    for key, child in members(value):
        subschema = schema.get("properties", {}).get(key, default_schema)
        yield from iter_violations(child, subschema, f"{path}.{key}")
