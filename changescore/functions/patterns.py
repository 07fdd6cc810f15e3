"""Regular expressions and templates as monitoring rules write them."""

import re


def full_match_pattern(pattern: str) -> str:
    """A pattern that must match all of the text; only a line feed counts as a line break."""
    return rf"(?d)\A(?:{pattern})\z"


def escape_replacement(template: str) -> str:
    """A template in which only $1 to $9 are special, as a replacement for `regexp_replace`."""
    return re.sub(
        r"(\$[1-9])|([\\$0-9])", lambda found: found[1] or f"\\{found[2]}", template
    )
