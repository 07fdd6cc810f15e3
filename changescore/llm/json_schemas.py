"""Validate JSON values against a JSON Schema using only Spark SQL."""

import json
from collections.abc import Iterator, Mapping

from changescore.functions.rows import text_sql
from changescore.llm.sql_text import let_sql

# JSON Schema type -> regex matching the corresponding Spark variant type names.
_VARIANT_TYPES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "null": "VOID",
}
# Limit keyword -> (applicable type, SQL template to compare, operator that signals a violation).
_LIMITS = {
    "minimum": ("number", "double({})", "<"),
    "maximum": ("number", "double({})", ">"),
    "exclusiveMinimum": ("number", "double({})", "<="),
    "exclusiveMaximum": ("number", "double({})", ">="),
    "minLength": ("string", "length(string({}))", "<"),
    "maxLength": ("string", "length(string({}))", ">"),
    "minItems": ("array", "size({}::array<variant>)", "<"),
    "maxItems": ("array", "size({}::array<variant>)", ">"),
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    *_LIMITS,
    *_OBJECT_KEYWORDS,
    *_ANNOTATIONS,
}


def violations_sql(value: str, schema: Mapping | bool, path: str = "$") -> str:
    """Build SQL for an array of a variant's schema violations, such as `$.days: maximum`.

    The array is empty if the value is valid. Schemas may nest to any depth. A keyword outside
    `KEYWORDS` raises ValueError, since ignoring it would let invalid values pass.
    """
    if isinstance(schema, bool):
        return _violation_if_sql(f"NOT {schema}", path, "not allowed")
    if unsupported := schema.keys() - KEYWORDS:
        raise ValueError(
            f"the schema at {path} uses unsupported keywords: {sorted(unsupported)}"
        )
    value_var = f"value_{len(path)}"
    checks = [
        *_value_checks(value_var, schema, path),
        *_nested_checks(value_var, schema, path),
    ]
    return let_sql(
        value_var, value, f"concat({', '.join(['array()::array<string>', *checks])})"
    )


def _value_checks(value: str, schema: Mapping, path: str) -> Iterator[str]:
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield _violation_if_sql(
            f"NOT ({' OR '.join(_is_type_sql(value, t) for t in json_types)})",
            path,
            "type",
        )
    if "enum" in schema:
        choices = (
            f"to_json(parse_json({text_sql(json.dumps(choice))}))"
            for choice in schema["enum"]
        )
        not_in_enum = (
            f"coalesce(to_json({value}), 'null') NOT IN ({', '.join(choices)})"
        )
        yield _violation_if_sql(not_in_enum, path, "enum")
    if "pattern" in schema:
        mismatch = f"string({value}) NOT RLIKE {text_sql(schema['pattern'])}"
        yield _type_guard_sql(
            value, "string", _violation_if_sql(mismatch, path, "pattern")
        )
    for keyword, (json_type, template, operator) in _LIMITS.items():
        if keyword in schema:
            out_of_range = (
                f"{template.format(value)} {operator} {float(schema[keyword])!r}D"
            )
            yield _type_guard_sql(
                value, json_type, _violation_if_sql(out_of_range, path, keyword)
            )


def _nested_checks(value: str, schema: Mapping, path: str) -> Iterator[str]:
    item_var = f"item_{len(path)}"
    map_var = f"members_{len(path)}"
    if "items" in schema:
        item_check = violations_sql(item_var, schema["items"], f"{path}[]")
        violations = f"array_distinct(flatten(transform({value}::array<variant>, {item_var} -> {item_check})))"
        yield _type_guard_sql(value, "array", violations)
    if not schema.keys() & _OBJECT_KEYWORDS:
        return
    properties = schema.get("properties", {})
    checks = [
        _violation_if_sql(
            f"NOT map_contains_key({map_var}, {text_sql(key)})",
            f"{path}.{key}",
            "required",
        )
        for key in schema.get("required", [])
    ]
    for key, subschema in properties.items():
        violations = violations_sql(
            f"{map_var}[{text_sql(key)}]", subschema, f"{path}.{key}"
        )
        checks.append(
            f"if(map_contains_key({map_var}, {text_sql(key)}), {violations}, array())"
        )
    declared_keys = f"array({', '.join(map(text_sql, properties))})::array<string>"
    extra_values = f"map_values(map_filter({map_var}, (key, _) -> NOT array_contains({declared_keys}, key)))"
    item_check = violations_sql(
        item_var, schema.get("additionalProperties", True), f"{path}.*"
    )
    checks.append(
        f"array_distinct(flatten(transform({extra_values}, {item_var} -> {item_check})))"
    )
    violations = let_sql(
        map_var, f"{value}::map<string, variant>", f"concat({', '.join(checks)})"
    )
    yield _type_guard_sql(value, "object", violations)


def _is_type_sql(value: str, json_type: str) -> str:
    if json_type == "integer":
        return f"if({_is_type_sql(value, 'number')}, double({value}) % 1 = 0, false)"
    return f"coalesce(schema_of_variant({value}), 'VOID') RLIKE '^({_VARIANT_TYPES[json_type]})'"


def _type_guard_sql(value: str, json_type: str, violations: str) -> str:
    return f"if({_is_type_sql(value, json_type)}, {violations}, array())"


def _violation_if_sql(condition: str, path: str, reason: str) -> str:
    return f"if({condition}, array({text_sql(f'{path}: {reason}')}), array())"
