"""Tests for sentiment scorers, derived scores and matching against large term lists."""

import random

import pytest

from postpulse.analytics import tone
from postpulse.operators.matching import match_terms
from postpulse.operators.scoring import FunctionScorer, Lexicon, ModifiedLexicon
from postpulse.schemas import TABLE_SCHEMAS
from postpulse.storage.scored import ScoredTable
from postpulse.streaming import mentions, scoring, totals
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries
from tests.support import (
    assert_same_rows,
    make_dataframe,
    message,
    collect_sorted_rows,
    compute_expected_sentiment,
)

TEXTS = [
    None,
    "",
    " \n",
    "unknown",
    "GOOD good bad",
    "good plain",
    "Schön2awful",
    "goodness",
]
TEXTS += ["good plain", "filler " * 20_000 + "great"]


def posts(spark, *titles):
    return make_dataframe(
        spark, [(title, title) for title in titles], "id string, title string"
    )


@pytest.mark.parametrize("inline_limit", [100, 2], ids=["inline", "joined"])
def test_sentiment_is_mean_polarity_of_full_text(spark, lexicon_entries, inline_limit):
    texts_df = make_dataframe(spark, [(text,) for text in TEXTS], "text string")
    scored_df = Lexicon(lexicon_entries, inline_limit).score(texts_df, "text")
    assert_same_rows(
        scored_df.collect(),
        [(text, compute_expected_sentiment(text)) for text in TEXTS],
    )


@pytest.mark.parametrize(
    ("start", "new_table"),
    [
        (scoring.start_scoring, ScoredTable),
        (totals.start_monthly_totals, totals.monthly_table),
        (mentions.start_first_mentions, mentions.first_mention_table),
    ],
    ids=["append", "monthly", "dedup"],
)
def test_streaming_results_match_for_inline_and_joined_lexicons(
    spark, log, lexicon_entries, out, start, new_table
):
    tables = {
        inline_limit: new_table(spark, f"{out}/{inline_limit}")
        for inline_limit in (100, 2)
    }
    common_fields = {"timestamp": "2024-11-05 10:00:00", "month_key": "2024-11"}
    for indices in range(6), range(4, len(TEXTS)):
        batch = [
            message({"id": str(n), "title": TEXTS[n], **common_fields}) for n in indices
        ]
        log.add(*batch, batch[-2], message(None))
        for inline_limit, table in tables.items():
            await_queries(
                start(log, Lexicon(lexicon_entries, inline_limit), table, AVAILABLE_NOW)
            )
    assert not tables[2].read().isEmpty()
    assert_same_rows(tables[2].read().collect(), tables[100].read().collect())


@pytest.mark.parametrize("inline_limit", [100, 2], ids=["inline", "joined"])
def test_streaming_scoring_handles_negation(
    spark, log, lexicon_entries, out, inline_limit
):
    modifiers_df = make_dataframe(
        spark, [("not", -50)], TABLE_SCHEMAS["word_modifiers"]
    )
    scorer = ModifiedLexicon(Lexicon(lexicon_entries, inline_limit), modifiers_df)
    expected = [("good", 0.5), ("not good", -0.25), ("not so good", 0.5)]
    log.add(*(message({"title": title}) for title, _ in expected))
    table = ScoredTable(spark, out)
    await_queries(scoring.start_scoring(log, scorer, table, AVAILABLE_NOW))
    assert collect_sorted_rows(table.read(), "title", "sentiment") == expected


def test_function_scorer_supports_arbitrary_text_columns(spark):
    texts_df = make_dataframe(
        spark, [("ab", "c"), (None, " ")], "head string, rest string"
    )
    scored_df = tone.title_and_body(
        texts_df, FunctionScorer(lambda text: 1 / len(text)), "head", "rest"
    )
    assert collect_sorted_rows(scored_df) == [
        (None, " ", 0.0, 0.0, 0.0, None),
        ("ab", "c", 0.5, 1.0, 0.25, None),
    ]


def test_consecutive_modifiers_scale_next_word(spark, lexicon):
    modifiers_df = make_dataframe(
        spark, [("not", -50), ("very", 130)], TABLE_SCHEMAS["word_modifiers"]
    )
    expected = [
        ("not, very good", -0.325, 0.5, 1),
        ("not so good", 0.5, 0.5, 0),
        ("very great bad", 0.25, 0.25, 1),
        ("good not", 0.5, 0.5, 0),
        ("very " * 5000 + "plain", 0.0, 0.0, 1),
    ]
    posts_df = posts(spark, *(row[0] for row in expected))
    scored_df = tone.with_modifiers(posts_df, ModifiedLexicon(lexicon, modifiers_df))
    assert_same_rows(scored_df.collect(), expected)


def test_targeted_sentiment_assigns_words_to_nearest_candidate_or_both_on_tie(
    spark, lexicon
):
    title = "great Velmorton good Drask is awful"
    assert_same_rows(
        tone.compute_targeted_sentiment(
            posts(spark, title, "good Velmor"), lexicon
        ).collect(),
        [(title, "velmor", 2, 0.75, 1 / 6), (title, "drask", 2, -0.25, 1 / 6)],
    )


@pytest.mark.parametrize("automaton_limit", [100, 2], ids=["automaton", "joined"])
def test_term_matching_equals_naive_substring_search(spark, automaton_limit):
    rng = random.Random(1)
    terms = ["a", "ab", "abab", "ababa", "b a", "(", "😀a", "a\nb", "é.", "absent"]
    titles = {
        "".join(rng.choices("aAbb (😀É.\n", k=rng.randrange(30))) for _ in range(200)
    }
    terms_df = make_dataframe(spark, [(term,) for term in terms], "term string")
    matched_df = match_terms(
        posts(spark, None, "xABABAx", *titles), terms_df, automaton_limit
    )
    expected = [
        (t, term) for t in ["xABABAx", *titles] for term in terms if term in t.lower()
    ]
    assert collect_sorted_rows(matched_df, "title", "term") == sorted(expected)
