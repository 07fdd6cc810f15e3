"""Document quality rules, applied as a cascade that short-circuits on the first rejection.

Rule order affects cost but never which documents pass. The order is planned from a sample: the
rule with the most rejections per unit of time runs first. All rules are evaluated in Spark SQL.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import Template

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, struct

from changescore.functions.rows import text_sql
from changescore.llm.corpus import hash_sample
from changescore.llm.sql_text import WORD_PATTERN, let_sql
from changescore.operators.projection import with_pushdown_barrier

REPEAT_WINDOW = 5
_NANO_TIME_SQL = "bigint(java_method('java.lang.System', 'nanoTime'))"


def _window_hashes_sql(length: int) -> str:
    """Build SQL for a 64-bit hash of each word n-gram by combining two half-length n-grams."""
    if length == 1:
        return "words"
    step = length // 2
    halves = (
        f"slice(halves, {start}, size(halves) - {step})" for start in (1, 1 + step)
    )
    combined_hashes = (
        f"zip_with({', '.join(halves)}, (one, other) -> xxhash64(one, other))"
    )
    return let_sql("halves", _window_hashes_sql(length - step), combined_hashes)


def _repeated_words_sql() -> str:
    """Build SQL that counts words in repeated n-grams by sorting and comparing adjacent hashes."""
    ngrams = _window_hashes_sql(REPEAT_WINDOW)
    sorted_ngrams = "sort_array(transform(grams, (gram, i) -> named_struct('gram', gram, 'start', i)))"
    repeat_starts = """sort_array(filter(
        ranked, (own, i) -> own.gram = get(ranked, i - 1).gram OR own.gram = get(ranked, i + 1).gram
    ).start)"""
    covered_words = f"""aggregate(
        transform(starts, (start, i) -> least({REPEAT_WINDOW}, get(starts, i + 1) - start)),
        0, (total, more) -> total + more
    )"""
    repeat_count = let_sql(
        "ranked", sorted_ngrams, let_sql("starts", repeat_starts, covered_words)
    )
    count_or_zero = f"if(size(array_distinct(grams)) = size(grams), 0, {repeat_count})"
    return f"if(size(words) <= {REPEAT_WINDOW}, 0, {let_sql('grams', ngrams, count_or_zero)})"


# Document metrics available to rules, as SQL expressions over `text` and `words`.
METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_lines": f"size(filter(split(text, '\\n'), line -> line RLIKE {WORD_PATTERN}))",
    "n_dup_lines": let_sql(
        "filled",
        f"filter(split(text, '\\n'), line -> line RLIKE {WORD_PATTERN})",
        "size(filled) - size(array_distinct(filled))",
    ),
    "n_repeat_words": _repeated_words_sql(),
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_non_letters": r"regexp_count(text, r'[^\p{L}\p{M}\x20\x09-\x0D]')",
}


@dataclass(frozen=True)
class Rule:
    """A quality rule that rejects documents matching a SQL condition.

    The condition may reference `text`, `words`, and any metric in `METRICS` as `$name`.
    """

    name: str
    condition: str

    def sql(self, precomputed: Sequence[str] = ()) -> str:
        """Render the condition as SQL, reading the metrics in `precomputed` from columns."""
        metric_exprs = {name: f"bigint({sql})" for name, sql in METRICS.items()}
        rendered = Template(self.condition).safe_substitute(
            metric_exprs | {m: m for m in precomputed}
        )
        return f"coalesce({rendered}, false)"


BASE_RULES = (
    Rule("too_short", "$n_words < 10"),
    Rule("repeated_phrases", "100 * $n_repeat_words > 20 * $n_words"),
)
RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "$word_chars NOT BETWEEN 2 * $n_words AND 20 * $n_words"),
    Rule("many_symbols", "100 * $n_symbols > 25 * $n_words"),
    Rule("repeated_lines", "100 * $n_dup_lines > 50 * $n_lines"),
    Rule("mostly_capitals", "100 * $n_capitals > 50 * $word_chars"),
    Rule("few_letters", "100 * $n_non_letters > 60 * $word_chars"),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean runtime per document and its rejection rate, measured on a sample."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


def plan_cascade(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> list[RuleEstimate]:
    """Profile the rules on about `sample_size` documents and return estimates in planned order.

    Timestamps are taken between rules within each row, so one small job profiles them all.
    Empty input preserves the original rule order.
    """
    texts = documents.select("doc_id", "text")
    sample_df = _with_words(hash_sample(texts, "doc_id", sample_size, texts.count()))
    timed_exprs = [
        _NANO_TIME_SQL,
        *(f"bigint({rule.sql()}), {_NANO_TIME_SQL}" for rule in rules),
    ]
    trials = with_pushdown_barrier(sample_df, trial=f"array({', '.join(timed_exprs)})")
    trial = col("trial")
    reject_flags = F.filter(trial, lambda _, i: i % 2 == 1).alias("verdicts")
    durations = [F.sum(trial[2 * i + 2] - trial[2 * i]) for i in range(len(rules))]
    aggregations = (F.count("*").alias("documents"), array(*durations).alias("times"))
    outcomes = trials.groupBy(reject_flags).agg(*aggregations).collect()

    counts = {tuple(row.verdicts): row.documents for row in outcomes}
    n_sampled = max(1, sum(counts.values()))
    costs = [
        sum(row.times[i] for row in outcomes) / n_sampled for i in range(len(rules))
    ]
    return [
        RuleEstimate(rules[i], costs[i], _count_rejected(counts, i) / n_sampled)
        for i in order_by_rejection_per_cost(costs, counts)
    ]


def order_by_rejection_per_cost(
    costs: Sequence[float], counts: Mapping[tuple[int, ...], int]
) -> list[int]:
    """Return rule indices, greedily ordered by rejections per unit of cost.

    `counts` maps each tuple of per-rule rejection flags to its document count. Since rules overlap,
    each is scored only on documents that pass the earlier rules. Ties are broken by lower cost,
    then by original order.
    """
    order = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)
    while remaining:
        gains = [_count_rejected(counts, i) / max(costs[i], 1) for i in remaining]
        order.append(remaining.pop(gains.index(max(gains))))
        counts = {
            flags: count for flags, count in counts.items() if not flags[order[-1]]
        }
    return order


def evaluate_documents(
    documents: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the quality rules and return doc_id, the requested metrics and rejected_by per row.

    Metrics in `measures` are computed for every row; others only when a row reaches a rule that
    needs them. rejected_by names the first failing rule in planned order, or is null if all pass.

    Words are delimited by ASCII whitespace, and a null text has none. Texts are never truncated.
    Rows are evaluated independently, so null or duplicate doc_ids are preserved. Other columns are
    ignored, and empty input returns no rows.
    """
    cascade = _cascade_sql(documents, rules, measures)
    df = _with_words(documents.select("doc_id", "text"))
    if measures:
        df = with_pushdown_barrier(
            df, **{name: f"bigint({METRICS[name]})" for name in measures}
        )
    return df.selectExpr("doc_id", *measures, f"{cascade} AS rejected_by")


def filter_by_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, preserving all columns regardless of name."""
    cascade = _cascade_sql(documents, rules)
    df = _with_words(documents.select(struct("*").alias("document"), "text"))
    return df.where(f"{cascade} IS NULL").select("document.*")


def _cascade_sql(
    documents: DataFrame, rules: Sequence[Rule], precomputed: Sequence[str] = ()
) -> str:
    if not rules:
        return "string(NULL)"
    ordered_rules = (estimate.rule for estimate in plan_cascade(documents, rules))
    branches = (
        f"WHEN {rule.sql(precomputed)} THEN {text_sql(rule.name)}"
        for rule in ordered_rules
    )
    return f"CASE {' '.join(branches)} END"


def _with_words(df: DataFrame) -> DataFrame:
    df = df.withColumn("text", expr("coalesce(string(text), '')"))
    return with_pushdown_barrier(
        df, words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)"
    )


def _count_rejected(counts: Mapping[tuple[int, ...], int], rule_index: int) -> int:
    return sum(count for flags, count in counts.items() if flags[rule_index])
