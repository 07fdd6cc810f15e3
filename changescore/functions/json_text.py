"""Strict JSON parsing, and field extraction that preserves the source representation.

Compact JSON has no whitespace between tokens, preserves field order and number formatting, and
escapes only quotes, backslashes and control characters.

Functions whose names end in `_sql` take and return SQL expressions.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, to_json

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"

# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
_NUMBER_MARK = r"\\u0000#"


def to_compact_json(value: object) -> str:
    """Serialize a Python value as compact JSON."""
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def nested_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to an expression that Catalyst folds into a literal."""
    return from_json(lit(to_compact_json(value)), data_type)


def row_json(row: Column | str) -> Column:
    """Serialize a struct as compact JSON, including null fields."""
    return to_json(row, {"ignoreNullFields": "false"})


def parse_sql(document: str, schema: str) -> str:
    """Build a strict `from_json` expression that rejects single quotes and NaN.

    A string field named `_damaged` serves as the corrupt record column: it receives the raw
    document if any part of it fails to parse.
    """
    options = f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', '_damaged')"
    return f"from_json({document}, '{schema}', {options})"


def member_sql(document: str, path: str) -> str:
    """Extract the value at `path` (e.g. `'.payload.after'`, or `''` for the root) as compact JSON.

    Spark's JSON writer converts numbers to doubles, so they are temporarily wrapped in tagged
    strings to preserve their precision and formatting.
    """
    tagged = (
        f"""regexp_replace({document}, r'{_NEXT_NUMBER}', r'$1"{_NUMBER_MARK}$2"')"""
    )
    # A wildcard path keeps strings quoted, so they cannot be mistaken for objects.
    member = f"get_json_object('[' || {tagged} || ']', '$[*]' || {path})"
    return _unescape_surrogates(
        f"""regexp_replace({member}, r'"{_NUMBER_MARK}([^"]*)"', '$1')"""
    )


def object_sql(document: str, path: str, parsed: str, search_fragment: str) -> str:
    """Extract a value like `member_sql`, but return null unless it is a JSON object.

    `parsed` is the text that `from_json` returned for the field. Usually `search_fragment`, the
    part of the document expected to hold the field, contains that exact text as a value. In that
    case the source was already compact, and a fast path skips the extraction.
    """
    return rf"""
        CASE WHEN startswith({parsed}, '{{') THEN
            CASE WHEN contains({search_fragment}, ':' || {parsed}) THEN {parsed}
            ELSE regexp_substr({member_sql(document, path)}, r'(?s)\A\{{.*') END
        END
    """


def leading_member_sql(compact_object: str, name: str) -> str:
    """Extract a field as text, without parsing the rest if it comes first (as a row's key does)."""
    first_member = f"substring_index({compact_object}, ',', 1) || '}}'"
    path = f"\"$['{name}']\""
    lookups = (
        f"get_json_object({text}, {path})" for text in (first_member, compact_object)
    )
    return f"coalesce({', '.join(lookups)})"


def _unescape_surrogates(text: str) -> str:
    """Decode escaped surrogate pairs, leaving all other escape sequences unchanged.

    Everything that must be preserved is escaped again, then the text is decoded as one JSON string.
    """
    text = rf"replace({text}, r'\\', r'\u005C\u005C')"
    text = rf"regexp_replace({text}, r'\\(?!u005C|uD[89A-F])', r'\\u005C')"
    text = rf"""replace({text}, '"', r'\u0022')"""
    return f"""get_json_object('["' || {text} || '"]', '$[0]')"""
