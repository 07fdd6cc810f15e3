"""Helpers for label sets. Order is ignored, and null or empty values count as missing labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json

from changescore.functions.json_text import to_compact_json
from changescore.functions.rows import text_sql


def label(name: str, labels: str = "label_map") -> Column:
    """Return a label's value, or an empty string if it is missing."""
    return expr(label_sql(name, labels))


def label_sql(name: str, labels: str = "label_map") -> str:
    """Return the SQL expression for `label`."""
    return f"coalesce({labels}[{text_sql(name)}], '')"


def drop_empty_labels(labels: str = "label_map") -> Column:
    """Drop labels with null or empty values. A null map becomes an empty map."""
    return expr(f"map_from_entries({_non_empty_entries_sql(labels)})")


def label_pairs(labels: str = "label_map") -> Column:
    """Return the labels as an array of (key, value) structs, sorted by name."""
    return expr(_sorted_entries_sql(labels))


def label_text(labels: str = "label_map") -> Column:
    """Format the labels as comma-separated name=value pairs, sorted by name."""
    pairs = f"transform({_sorted_entries_sql(labels)}, pair -> concat(pair.key, '=', pair.value))"
    return expr(f"concat_ws(',', {pairs})")


def escaped_label_text(labels: str = "label_map") -> Column:
    """Like `label_text`, but escape backslashes, commas and equals signs to prevent collisions."""
    name, value = (
        rf"regexp_replace(pair.{field}, r'[\\,=]', r'\\$0')"
        for field in ("key", "value")
    )
    pairs = f"transform({_sorted_entries_sql(labels)}, pair -> concat({name}, '=', {value}))"
    return expr(f"concat_ws(',', {pairs})")


def label_key(labels: str = "label_map") -> Column:
    """Serialize the labels as sorted JSON which, unlike a map, can be a grouping or join key."""
    return expr(f"to_json(map_from_entries({_sorted_entries_sql(labels)}))")


def constant_label_key(labels: Mapping[str, str]) -> str:
    """Compute the `label_key` of a Python mapping."""
    return to_compact_json(
        {name: labels[name] for name in sorted(labels) if labels[name]}
    )


def parse_label_key(key: Column | str) -> Column:
    """Parse a `label_key` back into a map."""
    return from_json(key, "map<string,string>")


def _non_empty_entries_sql(labels: str) -> str:
    # This runs for every sample. A SQL lambda would disable codegen for the whole projection.
    def entries_with_value_sql(value: str) -> str:
        values = f"array_repeat(string({value}), size({labels}))"
        return f"map_entries(map_from_arrays(map_keys({labels}), {values}))"

    empty_entries = f"concat({entries_with_value_sql('NULL')}, {entries_with_value_sql(text_sql(''))})"
    return f"""
        CASE WHEN NOT array_contains(map_values({labels}), '') THEN map_entries({labels})
        ELSE coalesce(array_except(map_entries({labels}), {empty_entries}), array()) END
    """


def _sorted_entries_sql(labels: str) -> str:
    return f"sort_array({_non_empty_entries_sql(labels)})"
