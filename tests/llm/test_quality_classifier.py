"""Tests for the byte network's numerical correctness, training and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postpulse.llm import queries
from postpulse.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    train,
)
from postpulse.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.support import documents, generate_text
from tests.support import make_dataframe, collect_sorted_rows, get_sample_data_dir

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("length", [0, 5, CHUNK_BYTES, CHUNK_BYTES + 1, 5000])
def test_every_byte_window_is_contained_in_a_chunk(length):
    text = "".join(map(str, range(1000, 3000)))[:length]
    chunks, bounds = split_into_chunks(pa.array(["before", text, "after"]))
    joined_chunks = b"|".join(
        chunk.tobytes() for chunk in chunks[bounds[1] : bounds[2]]
    )
    assert all(
        text[offset : offset + 16].encode() in joined_chunks for offset in range(length)
    )
    assert b"after" not in joined_chunks


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0, 0.5])
    network = ByteNetwork(
        *(rng.normal(0, 0.3, param.shape) for param in ByteNetwork.untrained(4))
    )
    texts = pa.array([generate_text(1, 90), "short", None])

    def compute_loss(model):
        predicted = model.probabilities(texts)
        return -np.mean(
            labels * np.log(predicted) + (1 - labels) * np.log(1 - predicted)
        )

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_detects_spam_at_end_of_long_text(spark):
    # Synthetic spam marker.
    spam = " $$$ WIN $$$"
    rows = [(n, generate_text(n, 20 + 10 * n) + spam * (n % 2)) for n in range(80)]
    labels = [
        *((n, 1 - n % 2) for n in range(80)),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, rows), make_dataframe(spark, labels, LABEL_SCHEMA), steps=150
    )
    long_text = generate_text(500, 30_000)
    scored_df = score_quality(
        documents(spark, enumerate([long_text, long_text + spam, None, ""])), model
    )
    clean_score, spam_score, null_score, empty_score = (
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    )
    assert spam_score < 0.3 < clean_score and null_score == empty_score


@pytest.mark.parametrize("bound", [{"max_rows": 5}, {"max_bytes": 55}])
def test_training_respects_row_and_byte_limits(spark, monkeypatch, bound):
    monkeypatch.setattr(
        "postpulse.llm.quality_classifier.train",
        lambda _, texts, *args, **kwargs: texts,
    )
    docs_df = documents(spark, ((n % 20, "ten bytes!") for n in range(100)))
    labels_df = make_dataframe(spark, ((n, 1) for n in range(50)), LABEL_SCHEMA)
    assert (
        fit_quality_model(docs_df, labels_df, **bound).to_pylist() == ["ten bytes!"] * 5
    )


def test_training_downsamples_long_texts_without_truncating(monkeypatch):
    sampled_lengths = []
    original_gradient = ByteNetwork.gradient

    def record_text_lengths(network, texts, labels):
        sampled_lengths.extend(map(len, texts.to_pylist()))
        return original_gradient(network, texts, labels)

    monkeypatch.setattr(ByteNetwork, "gradient", record_text_lengths)
    texts = pa.array(["short", "x" * 50_000])
    labels = np.array([1.0, 0.0])
    train(ByteNetwork.untrained(), texts, labels, steps=50, long_bytes=1000)
    assert (
        set(sampled_lengths) == {5, 50_000}
        and sampled_lengths.count(50_000) < sampled_lengths.count(5) / 20
    )


def test_training_continues_after_empty_batch():
    texts = pa.array(["x" * 50_000])
    network = train(
        ByteNetwork.untrained(), texts, np.ones(1), steps=50, long_bytes=500
    )
    assert network.probabilities(texts)[0] > 0.5


def test_model_is_independent_of_partitioning(spark):
    docs_df = documents(spark, ((n % 30, generate_text(n, 40)) for n in range(60)))
    labels_df = make_dataframe(spark, ((n, n % 2) for n in range(30)), LABEL_SCHEMA)
    single_partition_model, multi_partition_model = (
        fit_quality_model(
            docs_df.repartition(num_partitions), labels_df, max_bytes=5000, steps=5
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_model.weights.any() and all(
        map(np.array_equal, single_partition_model, multi_partition_model)
    )


def test_score_is_one_half_without_labels(spark):
    docs_df = documents(spark, [(1, "text")])
    model = fit_quality_model(docs_df, make_dataframe(spark, [], LABEL_SCHEMA))
    assert score_quality(docs_df, model).first().score == 0.5


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0)
    labels[~is_held_out].to_parquet(tmp_path / "labels.parquet", index=False)
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores_df = queries.quality_scores(spark, data_dir)
    assert collect_sorted_rows(scores_df) == collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    )

    test_set = scores_df.where("held_out").toArrow().to_pandas().merge(labels)
    assert set(test_set.doc_id) == set(labels.doc_id[is_held_out])
    assert (
        (test_set.predicted == test_set.quality).groupby(test_set.quality).mean() >= 0.9
    ).all()
