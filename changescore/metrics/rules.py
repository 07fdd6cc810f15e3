"""Alert rule definitions: series selectors, trigger conditions and message templates."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from changescore.functions.json_text import nested_literal
from changescore.functions.labels import constant_label_key
from changescore.functions.patterns import full_match_pattern
from changescore.operators.bounded import collect_settings, create_settings_table
from changescore.operators.projection import with_pushdown_barrier

SHAPES = ("threshold", "ratio", "sum", "changes", "absent", "turnover")
COMPARISONS = (">", "<", ">=", "<=", "==", "!=")

_PLACEHOLDER = re.compile(r"\{\{ \$(?:labels\.(\w+)|(value)) \}\}")
_TEMPLATE_TYPE = "array<struct<text string, label string, is_value boolean>>"
_MATCHERS_TYPE = "array<struct<label string, operand string, is_pattern boolean, is_negated boolean>>"
_SETTINGS_SCHEMA = (
    "alert string, shape string, by_label string, fixed_labels string, window_s int, "
    "comparison string, threshold double, for_s int, severity string, "
    f"summary {_TEMPLATE_TYPE}, description {_TEMPLATE_TYPE}, "
    f"selections array<struct<is_own boolean, metric string, tests {_MATCHERS_TYPE}>>"
)
_MATCHES_ALL_SQL = """
    forall(tests, test -> test.is_negated != if(
        test.is_pattern,
        coalesce(label_map[test.label], '') RLIKE test.operand,
        coalesce(label_map[test.label], '') = test.operand))
"""


@dataclass(frozen=True)
class Matcher:
    """A label predicate: `=` and `!=` test equality; `=~` and `!~` test a full regex match.

    A missing label is treated as an empty string.
    """

    label_name: str
    op: str
    operand: str

    def __post_init__(self) -> None:
        if self.op not in ("=", "!=", "=~", "!~"):
            raise ValueError(f"unknown matcher {self.op!r}")

    @property
    def is_pattern(self) -> bool:
        return self.op in ("=~", "!~")


@dataclass(frozen=True)
class Selector:
    """Selects the series of one metric that satisfy all label matchers."""

    metric: str
    matchers: tuple[Matcher, ...] = ()


@dataclass(frozen=True)
class AlertRule:
    """An alert's condition, how long it must hold before firing, and its message templates.

    A hit is a tick at which the condition holds. The condition depends on `shape`:

    - threshold: the value of a selected series satisfies the comparison;
    - ratio: that value, as a percentage of the `other` series with the same labels, satisfies
      the comparison;
    - sum: the sum of the values, grouped by `by_label`, satisfies the comparison;
    - changes: the number of times a series changed within `window_s` satisfies the comparison;
    - absent: no selected series has a value;
    - turnover: the number of series seen within `window_s` exceeds `threshold` times the number
      of `other` series with a value, and at least one `other` series has a value.
    """

    alert: str
    shape: str
    selector: Selector
    other: Selector | None = None
    by_label: str = ""
    window_s: int = 0
    comparison: str = ">"
    threshold: float = 0.0
    for_s: int = 0
    severity: str = "warning"
    summary: str = ""
    description: str = ""

    def __post_init__(self) -> None:
        if self.shape not in SHAPES:
            raise ValueError(f"{self.alert}: unknown shape {self.shape!r}")
        if (
            self.shape not in ("absent", "turnover")
            and self.comparison not in COMPARISONS
        ):
            raise ValueError(f"{self.alert}: unknown comparison {self.comparison!r}")
        if self.shape in ("ratio", "turnover") and self.other is None:
            raise ValueError(
                f"{self.alert}: a {self.shape} rule needs a second selection"
            )

    @classmethod
    def from_row(cls, row: Row) -> "AlertRule":
        """Create a rule from a row of the alert_rules table."""
        fields = row.asDict()
        primary, other = (
            Selector(
                fields.pop(f"{prefix}metric"),
                tuple(Matcher(*matcher) for matcher in fields.pop(f"{prefix}matchers")),
            )
            for prefix in ("", "other_")
        )
        return cls(selector=primary, other=other if other.metric else None, **fields)


class RuleSet:
    """Rules evaluated together in one query plan whose size is independent of the rule count."""

    def __init__(self, rules: Iterable[AlertRule]) -> None:
        self.rules = sorted(rules, key=lambda rule: rule.alert)

    @classmethod
    def from_table(cls, table: DataFrame) -> "RuleSet":
        """Load rules from an alert_rules table."""
        return cls(map(AlertRule.from_row, collect_settings(table, "alert rules")))

    def of_shape(self, *shapes: str) -> "RuleSet":
        """Return the rules whose `shape` is in `shapes`."""
        return RuleSet(rule for rule in self.rules if rule.shape in shapes)

    @property
    def longest_window_s(self) -> int:
        return max((rule.window_s for rule in self.rules), default=0)

    def reads_metric(self) -> Column:
        """Return a filter for the metrics these rules read, simple enough for predicate pushdown."""
        metrics = {
            selector["metric"]
            for rule in self.rules
            for selector in _serialize_selectors(rule)
        }
        return col("metric").isin(sorted(metrics))

    def settings(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table of rule settings with one row per `alert`."""
        return create_settings_table(
            spark, [_serialize_settings(rule) for rule in self.rules], _SETTINGS_SCHEMA
        )

    def selected(self, series_metadata: DataFrame) -> DataFrame:
        """Join each series to the settings of every rule whose primary or `other` selector matches."""
        selectors = self.settings(series_metadata.sparkSession).selectExpr(
            "*", "inline(selections)"
        )
        return series_metadata.join(selectors, "metric").where(_MATCHES_ALL_SQL)


def filter_by_matchers(
    series_metadata: DataFrame, matchers: Iterable[Matcher]
) -> DataFrame:
    """Keep series whose `label_map` satisfies all matchers, evaluated per series, not per sample."""
    with_matchers = series_metadata.withColumn(
        "tests", nested_literal(_serialize_matchers(matchers), _MATCHERS_TYPE)
    )
    return (
        with_pushdown_barrier(with_matchers, passes=_MATCHES_ALL_SQL)
        .where("passes")
        .select(series_metadata.columns)
    )


def render_template(
    template_col: str, labels_col: str = "label_map", value_col: str = "value"
) -> Column:
    """Render a template column from `RuleSet.settings`.

    Templates are parsed in advance, so placeholders inside label values are not expanded.
    """
    # Adding zero normalizes -0.0 to 0.0.
    value_sql = f"format_string('%.2f', round({value_col}, 2) + 0D)"
    part_sql = f"concat(part.text, if(part.is_value, {value_sql}, coalesce({labels_col}[part.label], '')))"
    return expr(f"concat_ws('', transform({template_col}, part -> {part_sql}))")


def _serialize_settings(rule: AlertRule) -> dict:
    equality_labels = {
        matcher.label_name: matcher.operand
        for matcher in rule.selector.matchers
        if matcher.op == "="
    }
    return {
        "alert": rule.alert,
        "shape": rule.shape,
        "by_label": rule.by_label,
        "fixed_labels": constant_label_key(
            equality_labels if rule.shape == "absent" else {}
        ),
        "window_s": rule.window_s,
        "comparison": rule.comparison,
        "threshold": rule.threshold,
        "for_s": rule.for_s,
        "severity": rule.severity,
        "summary": _parse_template(rule.summary),
        "description": _parse_template(rule.description),
        "selections": _serialize_selectors(rule),
    }


def _serialize_selectors(rule: AlertRule) -> list[dict]:
    selectors = {True: rule.selector}
    if rule.shape in ("ratio", "turnover"):
        selectors[False] = rule.other
    return [
        {
            "is_own": is_primary,
            "metric": selector.metric,
            "tests": _serialize_matchers(selector.matchers),
        }
        for is_primary, selector in selectors.items()
    ]


def _serialize_matchers(matchers: Iterable[Matcher]) -> list[dict]:
    """Serialize matchers, with equality checks ordered before regexes.

    Regexes are recompiled for each series, so the cheaper checks run first to short-circuit them.
    """
    return [
        {
            "label": matcher.label_name,
            "operand": (
                full_match_pattern(matcher.operand)
                if matcher.is_pattern
                else matcher.operand
            ),
            "is_pattern": matcher.is_pattern,
            "is_negated": matcher.op.startswith("!"),
        }
        for matcher in sorted(matchers, key=lambda matcher: matcher.is_pattern)
    ]


def _parse_template(template: str) -> list[dict]:
    tokens = [*_PLACEHOLDER.split(template), None, None]
    return [
        {"text": text, "label": label_name, "is_value": bool(value)}
        for text, label_name, value in zip(
            tokens[::3], tokens[1::3], tokens[2::3], strict=True
        )
    ]
