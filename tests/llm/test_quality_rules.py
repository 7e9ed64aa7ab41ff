"""Tests for quality metrics, rule results and rule ordering in the filter cascade."""

import random
from collections import Counter

from pyspark.sql import functions as F

from postpulse.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    apply_rules,
    keep_good,
    order_rules,
    plan_cascade,
)
from tests.llm.support import documents, generate_words, split, generate_text
from tests.support import collect_sorted_rows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n\t": (0, 0, 0, 0, 0),
        "é😀 <b>\x0bx\u00a0y": (3, 8, 2, 0, 0),
        "a\n\na\n\na \nA\na": (5, 5, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e x a b c d e y": (12, 12, 0, 0, 10),
    }
    result_df = apply_rules(documents(spark, enumerate(expected)), report=MEASURES)
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(result_df, "text", *MEASURES)
    } == expected


def test_repeated_word_count_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=length)) for length in range(60)]
    for row in apply_rules(documents(spark, enumerate(texts)), (), MEASURES).collect():
        words = split(row.text)
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
        assert row.n_repeat_words == len(repeated_positions)


def test_each_rule_rejects_its_violation_and_accepts_clean_text(spark):
    # One synthetic low-quality text per rule.
    invalid_texts = {
        "few_words": generate_text(1, 9),
        "repeated_words": f"{generate_text(2, 20)} {generate_text(2, 20)}",
        "symbols": " ".join(f"{word}#" for word in generate_words(3, 20)),
        "word_length": " ".join(3 * word for word in generate_words(4, 20)),
        "repeated_lines": "more\n" * 4 + generate_text(5, 60) + "\nmore" * 4,
        "few_letters": " ".join(map(str, range(1000, 1020))),
        "capitals": generate_text(6, 20).upper(),
    }
    docs_df = documents(
        spark, enumerate([*invalid_texts.values(), generate_text(7, 10)])
    )
    expected = [
        (doc_id, rule_name, rule_name is None)
        for doc_id, rule_name in enumerate([*invalid_texts, None])
    ]
    assert (
        collect_sorted_rows(apply_rules(docs_df), "doc_id", "rejected_by", "kept")
        == expected
    )
    assert collect_sorted_rows(keep_good(docs_df, DEFAULT_RULES[::-1]), "doc_id") == [
        (7,)
    ]


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("slow", "quick", "its_twin", "rare")]
    rejection_patterns = [
        ((1, 1, 1, 0), 30),
        ((1, 0, 0, 0), 40),
        ((0, 0, 0, 1), 10),
        ((0, 0, 0, 0), 20),
    ]
    steps = order_rules(rules, [10, 1, 1.1, 1], rejection_patterns)
    assert [step.rule.name for step in steps] == ["quick", "rare", "slow", "its_twin"]
    assert [step.rejection_rate for step in steps] == [30 / 100, 10 / 70, 40 / 60, 0]


def test_orders_equivalent_rules_by_measured_cost(spark):
    costly_rule = Rule(
        "costly", lambda m: F.length(F.sha2(F.repeat(m["text"], 20_000), 512)) > 0
    )
    cheap_rule = Rule("cheap", lambda m: m["n_words"] > 0)
    docs_df = documents(spark, ((n, generate_text(n, 10)) for n in range(100)))
    assert [
        step.rule.name for step in plan_cascade(docs_df, [costly_rule, cheap_rule])
    ] == ["cheap", "costly"]


def test_cascade_short_circuits_on_first_rejection(spark, monkeypatch):
    def fail_if_evaluated(metrics):
        return F.raise_error(metrics["text"]).isNull()

    rules = [
        Rule("all", lambda m: m["n_words"] >= 0),
        Rule("unreached", fail_if_evaluated),
    ]
    steps = order_rules(rules, [1, 2], [])
    monkeypatch.setattr("postpulse.llm.quality_rules.plan_cascade", lambda *_: steps)
    assert collect_sorted_rows(
        apply_rules(documents(spark, [(1, "x")]), rules), "rejected_by"
    ) == [("all",)]
