"""Tests for sentence-span deduplication, including comparison with a brute-force reference."""

import random

from postpulse.llm.span_dedup import SpanConfig, remove_repeated_spans
from tests.llm.support import documents, generate_sentences


def get_deduplicated_texts(spark, texts, config=SpanConfig()):
    rows = remove_repeated_spans(documents(spark, enumerate(texts)), config).orderBy(
        "doc_id"
    )
    rows = rows.collect()
    for original, row in zip(texts, rows, strict=True):
        removed_offsets = {i for span in row.removed_spans for i in range(*span)}
        assert (row.text or "") == "".join(
            c for i, c in enumerate(original or "") if i not in removed_offsets
        )
    return [row.text for row in rows]


def test_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    sentence_pool = [generate_sentences(seed, 1 + seed) for seed in range(9)]
    corpus = [rng.choices(sentence_pool, k=rng.randrange(14)) for _ in range(80)]
    seen, expected = set(), []
    for sentences in corpus:
        removed_indices = set()
        for i, window in enumerate(zip(sentences, sentences[1:], sentences[2:])):
            removed_indices.update(range(i, i + 3) if window in seen else ())
            seen.add(window)
        expected.append(
            " ".join(s for i, s in enumerate(sentences) if i not in removed_indices)
        )
    actual = get_deduplicated_texts(
        spark, list(map(" ".join, corpus)), SpanConfig(3, 1, 1000)
    )
    assert [text.strip() for text in actual] == expected


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_sentences(1, 2, 1, 3, 20, 15, 12, 1, 2)
    a, b, c, d, e = (generate_sentences(seed, 8, 9) for seed in range(2, 7))
    texts = [
        f"{a} {passage} {b}\n{passage}",
        f"{c}\n{passage.replace(' ', '  ')}\n{d}",
        f"{e} {passage}\n{a}",
        passage.upper(),
    ]
    expected = [f"{a} {passage} {b}\n", f"{c}\n{d}", f"{e} \n{a}", passage.upper()]
    assert get_deduplicated_texts(spark, texts) == expected


def test_removes_only_complete_sentences_from_mid_sentence_quote(spark):
    first_sentence = generate_sentences(1, 25)
    rest = generate_sentences(2, 14, 12)
    texts = [
        f"{first_sentence} {rest}",
        f"as they say {first_sentence} {rest} and so on",
    ]
    assert get_deduplicated_texts(spark, texts) == [
        texts[0],
        f"as they say {first_sentence} and so on",
    ]


def test_removes_long_duplicate_sentences_but_keeps_short_phrases(spark):
    long_sentence = generate_sentences(1, 51)
    short_phrases = "Yes. No. Thank you."
    unique_sentence = generate_sentences(2, 30)
    texts = [
        f"{long_sentence}\n{short_phrases}",
        f"{short_phrases} {unique_sentence} {long_sentence}",
        None,
        "",
    ]
    assert get_deduplicated_texts(spark, texts) == [
        texts[0],
        f"{short_phrases} {unique_sentence} ",
        None,
        "",
    ]


def test_splits_sentences_at_cjk_punctuation_and_closing_quotes_but_not_decimals(spark):
    texts = [
        '一。二！三？四。 "A 3.5 b." C? D!',
        '零。一。二！三？五。 X. "A 3.5 b." C? D! 5 b.',
    ]
    assert get_deduplicated_texts(spark, texts, SpanConfig(3, 1, 99)) == [
        texts[0],
        "零。五。 X. 5 b.",
    ]
