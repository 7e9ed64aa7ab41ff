"""Heuristic quality rules, run as a short-circuit cascade ordered to minimize evaluation cost.

All rules are row-level Spark SQL expressions, so they need no shuffle or Python UDF.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.corpus import (
    WORD_PATTERN,
    let,
    unique_column_name,
    text_or_empty,
    split_words,
)
from postpulse.storage.workspace import cached

SAMPLE_ROWS = 1000
REPEAT_WINDOW = 5

# Timing differences between Spark jobs below this threshold are noise.
_MIN_SECONDS = 0.005

Metrics = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named rejection condition on a document's `text`, `words` and other text metrics."""

    name: str
    rejects: Callable[[Metrics], Column]


@dataclass(frozen=True)
class ProfiledRule:
    """A rule, its runtime on the sample, and its rejection rate among the rows that reach it."""

    rule: Rule
    seconds: float
    rejection_rate: float


BASE_RULES = (
    Rule("few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_words", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 20 * m["n_words"]),
    Rule(
        "word_length",
        lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(2, 15),
    ),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 60 * m["n_lines"]),
    Rule("few_letters", lambda m: 100 * m["n_non_letters"] > 60 * m["word_chars"]),
    Rule("capitals", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]),
)


def build_text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Build the metric expressions available to rules. Each is evaluated only when needed.

    Words are delimited by ASCII whitespace, and lines without words are ignored. `n_dup_lines`
    counts duplicates of an earlier line. `n_repeat_words` counts words covered by a 5-gram that
    occurs more than once. `word_chars` and the other character counts are in code points.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {
        "text": text,
        "words": words,
        **{name: n.cast("long") for name, n in counts.items()},
    }


def keep_good(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return the documents that pass all rules, unchanged."""
    return docs.filter(
        _evaluate_rules(plan_cascade(docs, rules), ()).rejected_by.isNull()
    )


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Add the metrics named in `report`, plus `rejected_by` and `kept` columns.

    `rejected_by` is the first rule in the cascade that rejects the row. Rule order is based on
    timings and may vary between runs; `kept` is deterministic. A null condition counts as a pass.
    All metrics are 0 for null or empty text. Duplicate rows get the same result.
    """
    result_col = unique_column_name(docs, "verdict")
    evaluated = docs.withColumn(
        result_col, _evaluate_rules(plan_cascade(docs, rules, report), report)
    )
    columns = {field: F.col(result_col)[field] for field in (*report, "rejected_by")}
    return evaluated.withColumns(
        {**columns, "kept": columns["rejected_by"].isNull()}
    ).drop(result_col)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[ProfiledRule]:
    """Profile the rules on a random sample of about `sample_rows` documents and order them.

    The words and the metrics in `report` are always computed, so rule costs exclude them.
    """
    if not rules:
        return []
    sampled_texts = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    prepared = sampled_texts.limit(2 * sample_rows).withColumn("known", _known(report))
    metrics = _resolve_metrics(F.col("known"), report)
    conditions = [F.coalesce(rule.rejects(metrics), F.lit(False)) for rule in rules]
    with cached(prepared) as sample:
        patterns = (
            sample.groupBy(F.array(*conditions).alias("objections")).count().collect()
        )
        overhead = _time_condition(
            sample, F.size(metrics["words"]) > F.octet_length("text")
        )
        costs = [
            max(_time_condition(sample, cond) - overhead, _MIN_SECONDS)
            for cond in conditions
        ]
    return order_rules(rules, costs, patterns)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    patterns: Sequence[tuple[Sequence[bool], int]],
) -> list[ProfiledRule]:
    """Greedily order rules by remaining rows rejected per unit cost, cheapest first on ties.

    `patterns` pairs each combination of per-rule rejection flags with its row count.
    """
    pending, steps = list(range(len(rules))), []
    while pending:
        rejected = {
            i: sum(count for flags, count in patterns if flags[i]) for i in pending
        }
        best = max(pending, key=lambda i: (rejected[i] / costs[i], -costs[i]))
        n_remaining = sum(count for _, count in patterns)
        steps.append(
            ProfiledRule(rules[best], costs[best], rejected[best] / max(n_remaining, 1))
        )
        patterns = [(flags, count) for flags, count in patterns if not flags[best]]
        pending.remove(best)
    return steps


def _time_condition(sample: DataFrame, condition: Column) -> float:
    filtered = sample.filter(condition)
    start_time = time.perf_counter()
    filtered.count()
    return time.perf_counter() - start_time


def _known(report: Sequence[str]) -> Column:
    """Build the struct precomputed for every document: its words and the reported metrics."""

    def build_struct(words: Column) -> Column:
        metrics = build_text_metrics(text_or_empty(), words)
        return F.struct(*(metrics[name].alias(name) for name in ("words", *report)))

    return let(split_words(text_or_empty()), build_struct)


def _resolve_metrics(precomputed: Column, report: Sequence[str]) -> Metrics:
    return build_text_metrics(text_or_empty(), precomputed["words"]) | {
        name: precomputed[name] for name in report
    }


def _evaluate_rules(steps: Sequence[ProfiledRule], report: Sequence[str]) -> Column:
    def evaluate(precomputed: Column) -> Column:
        metrics = _resolve_metrics(precomputed, report)
        rejections = (
            F.when(step.rule.rejects(metrics), step.rule.name) for step in steps
        )
        rejected_by = F.coalesce(*rejections, F.lit(None).cast("string")).alias(
            "rejected_by"
        )
        return F.struct(
            *(precomputed[name].alias(name) for name in report), rejected_by
        )

    # Inside a lambda, Spark does not evaluate common subexpressions until a branch needs them.
    return let(_known(report), evaluate)


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_covered(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("run"), i.alias("at"))
        )
        n_covered = let(
            let(F.sort_array(indexed), _find_repeated_window_starts),
            _count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_ngram
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(ngrams, count_covered)).otherwise(
        0
    )


def _find_repeated_window_starts(ordered: Column) -> Column:
    def matches_adjacent(current: Column, index: Column) -> Column:
        previous = F.get(ordered, index - 1)
        following = F.get(ordered, index + 1)
        return (current.run == previous.run) | (current.run == following.run)

    return F.sort_array(F.filter(ordered, matches_adjacent).at)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )
