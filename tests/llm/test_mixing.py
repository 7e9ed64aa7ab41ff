"""Tests for source mixing targets and the totals and probabilities dependent rounding preserves."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.llm.mixing import (
    MixConfig,
    sample_copy_counts,
    mix_sources,
    named_weights,
    round_robin_weights,
)
from tests.support import make_dataframe, collect_sorted_rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 10, "a": 500, "b": 190, "é": 0, None: 300}
    rows = [(n, source, "w " * size) for n, (source, size) in enumerate(sizes.items())]
    sampled_df = sample_copy_counts(
        make_dataframe(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        MixConfig(round_robin_weights([3, 1, 2]), 1.5),
    )
    # With a 1,500-word budget, Z and é hit their caps in the first pass and b in the second.
    # The other two sources split the remainder equally.
    expected = {"Z": 20, "a": 550, "b": 380, "é": 0, None: 550}
    assert dict(collect_sorted_rows(sampled_df, "source", "target")) == pytest.approx(
        expected
    )


@pytest.fixture(scope="module")
def corpus(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, "cold")
    text = F.repeat(F.lit("w "), F.lit([1, 7, 40, 0, 12])[F.col("id") % 5])
    return (
        spark.range(9000)
        .select(F.col("id"), source, text)
        .toDF("doc_id", "source", "text")
    )


def test_deep_tree_sampling_is_deterministic_and_preserves_totals_and_probabilities(
    corpus,
):
    config = MixConfig(named_weights({"hot": 17, None: 3}, others=10), fan_in=8)
    sampled_df = sample_copy_counts(corpus, config)
    assert collect_sorted_rows(sampled_df) == collect_sorted_rows(
        sample_copy_counts(corpus.repartition(5), config)
    )
    sampled_pdf = sampled_df.fillna("none").toArrow().to_pandas()
    assert not sampled_pdf[sampled_pdf["size"] == 0].copies.any()
    for source, group in sampled_pdf[sampled_pdf["size"] > 0].groupby("source"):
        rate = {"hot": 1.7, "cold": 1.0, "none": 0.3}[source]
        assert (
            abs((group.copies * group["size"]).sum() - rate * group["size"].sum())
            <= 40 / 2
        )
        assert (group.copies - rate).abs().max() < 1
        assert group.groupby("size").copies.mean().tolist() == pytest.approx(
            [rate] * 4, abs=0.07
        )


def test_mix_matches_sampled_copy_counts_and_seed_changes_sample(corpus):
    config = MixConfig(named_weights({"hot": 3}, others=1))
    copy_counts = Counter(
        dict(
            collect_sorted_rows(sample_copy_counts(corpus, config), "doc_id", "copies")
        )
    )
    assert (
        Counter(row.doc_id for row in mix_sources(corpus, config).collect())
        == copy_counts
    )
    reseeded_df = sample_copy_counts(corpus, MixConfig(config.weights, seed=1))
    assert (
        Counter(dict(collect_sorted_rows(reseeded_df, "doc_id", "copies")))
        != copy_counts
    )


def test_samples_duplicate_rows_individually_and_enforces_max_repeats(spark):
    docs_df = make_dataframe(spark, [(None, "a", "w")] * 10, SOURCE_DOCUMENT_SCHEMA)
    uniform_weights = named_weights({}, others=1)
    assert mix_sources(docs_df, MixConfig(uniform_weights, scale=0.3)).count() == 3
    assert (
        mix_sources(docs_df, MixConfig(uniform_weights, scale=9, max_repeats=3)).count()
        == 30
    )
