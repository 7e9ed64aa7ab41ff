"""End-to-end tests for the corpus pipeline, from raw documents to shards."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA
from tests.support import make_arrow_table, collect_sorted_rows


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    def make_text(prefix):
        return " ".join(f"{prefix}{a}{b}" for a in "abcdefgh" for b in "klmnopqr")

    # Synthetic low-quality texts, duplicates and a benchmark leak.
    texts = [
        None,
        "",
        "spam " * 50,
        make_text("ka"),
        make_text("ka"),
        make_text("ka") + " more",
        make_text("lo"),
    ]
    rows = [(n, text, "en", "a", None) for n, text in enumerate(texts)]
    rows += [(None, make_text("mi"), None, None, None), rows[3]]
    pq.write_table(
        make_arrow_table(rows, DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    benchmark = make_arrow_table(
        [(1, make_text("lo")[:80])], "item_id long, text string"
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    docs_df, id_counts_by_stage = (
        spark.read.parquet(str(tmp_path / "documents.parquet")),
        [],
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    expected = [
        [3, 3, 4, 5, 6, None],
        [3, 6, None],
        [3, None],
        [3, 3, None],
        [3, 3, None],
    ]
    assert id_counts_by_stage == list(map(Counter, expected))
    assert len(set(collect_sorted_rows(docs_df, "shard", "slot"))) == 3


def test_pipeline_handles_empty_tables(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table([], "item_id long, text string"),
        tmp_path / "benchmark.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
