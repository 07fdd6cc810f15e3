"""Tests for quality metrics, rule thresholds and filter cascade ordering."""

from collections import Counter
from random import Random

from changescore.llm.quality import (
    RULES,
    Rule,
    evaluate_documents,
    filter_by_quality,
    order_by_rejection_per_cost,
    plan_cascade,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, split_words

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORDS = generate_words(Random(0), 60)
CLEAN_TEXTS = [" ".join(WORDS), " ".join(WORDS[:10]), " ".join(WORDS[:45] + WORDS[:5])]
# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:9]),
    "repeated_phrases": " ".join(WORDS[:44] + WORDS[:5]),
    "odd_word_length": " ".join("abcdefghijkl"),
    "many_symbols": "# ".join(WORDS),
    "repeated_lines": "\nmenu\nmenu\n".join(WORDS),
    "mostly_capitals": " ".join(WORDS).upper(),
    "few_letters": " ".join(map(str, range(1000, 1060))),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "a\n", "<b>\r\n", "\n", "🙂\v"]
    random_texts = ["".join(rng.choices(fragments, k=size)) for size in range(80)]
    long_text = " ".join(generate_words(rng, 10_000) * 2)
    texts = [*EDGE_CASE_TEXTS, *random_texts, "a " * 5, "a " * 6, long_text]
    evaluated = evaluate_documents(
        documents(spark, enumerate(texts)), rules=[], measures=METRIC_COLUMNS
    )
    expected = [
        (doc_id, *reference_metrics(text), None) for doc_id, text in enumerate(texts)
    ]
    assert sorted(evaluated.collect()) == expected


def test_each_rule_rejects_violating_text_without_python_udfs(spark):
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    evaluated = evaluate_documents(
        documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS]))
    )
    assert sorted(evaluated.collect()) == list(
        enumerate([*LOW_QUALITY_TEXTS, None, None, None])
    )
    assert not any(
        keyword in get_physical_plan(evaluated)
        for keyword in ("Python", "Pandas", "InArrow")
    )


def test_filter_preserves_columns_and_allows_null_or_duplicate_ids(spark):
    valid_rows = [(None, CLEAN_TEXTS[0]), (1, CLEAN_TEXTS[1]), (1, CLEAN_TEXTS[1])]
    filtered = filter_by_quality(
        documents(
            spark,
            [*valid_rows, (2, None), (3, ""), *enumerate(LOW_QUALITY_TEXTS.values())],
        )
    )
    assert sorted(filtered.collect(), key=repr) == sorted(
        documents(spark, valid_rows).collect(), key=repr
    )
    assert filtered.columns == documents(spark, valid_rows).columns


def test_orders_rules_by_marginal_rejections_per_cost():
    counts = {(1, 1, 0, 0): 40, (0, 1, 0, 0): 5, (0, 0, 1, 0): 20, (0, 0, 0, 0): 35}
    assert order_by_rejection_per_cost([10, 20, 20, 1], counts) == [0, 2, 1, 3]


def test_plan_cascade_measures_cost_and_selectivity(spark):
    rng = Random(0)
    corpus = documents(
        spark, [(i, " ".join(generate_words(rng, 1000 + i % 2))) for i in range(40)]
    )
    expensive_rule = Rule("dear", "$n_repeat_words >= 0 AND $n_words = 1000")
    noop_rule = Rule("idle", "$n_words < 0")
    cheap_rule = Rule("cheap", "$n_words = 1001")
    plan = plan_cascade(corpus, [noop_rule, expensive_rule, cheap_rule])
    assert [(step.rule, step.rejected_share) for step in plan] == [
        (cheap_rule, 0.5),
        (expensive_rule, 0.5),
        (noop_rule, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_documents(documents(spark, []), measures=METRIC_COLUMNS).collect()
        == []
    )
