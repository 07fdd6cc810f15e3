"""Spark SQL fragments shared by the native operators."""

WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let expression that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
