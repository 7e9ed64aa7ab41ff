"""Tests for the built-in corpus queries and the CLI."""

import pyarrow.parquet as pq
import pytest

from postpulse.llm import queries
from postpulse.llm.__main__ import main
from postpulse.llm.token_files import read_token_files
from postpulse.plans.expected import get_sql_path
from tests.llm.support import DOCUMENT_SCHEMA, get_tokenizer_path
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    get_physical_plan,
    get_sample_data_dir,
)

QUERIES_WITH_SQL = [
    queries.benchmark_leaks,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
]
JVM_ONLY_QUERIES = [queries.quality_verdicts, queries.shard_slots, queries.source_mix]
OTHER_QUERIES = [
    queries.token_files,
    queries.line_deduplicated,
    queries.span_deduplicated,
    queries.quality_scores,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_sql(
        query(spark, data_dir), get_sql_path(query).read_text("utf-8"), data_dir
    )


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_query_is_jvm_only_and_preserves_row_count(spark, query):
    data_dir = get_sample_data_dir("sf0.001")
    result_df = query(spark, data_dir)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "ExistingRDD")
    )
    assert (
        result_df.count() == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    )


@pytest.mark.parametrize(
    "query", list(dict.fromkeys(QUERIES_WITH_SQL + JVM_ONLY_QUERIES + OTHER_QUERIES))
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "benchmark": "item_id long, text string",
        "labels": "doc_id long, quality int",
    }
    for name, schema in schemas.items():
        pq.write_table(make_arrow_table([], schema), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_cli_commands_chain_from_documents_to_token_files(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    commands = [
        ["filter"],
        ["dedup-spans"],
        ["decontaminate", "--benchmark", f"{data_dir}/benchmark.parquet"],
        ["mix", "--weights", "src0=0", "--scale", "0.5"],
        ["shard", "--shards", "3"],
    ]
    input_path = f"{data_dir}/documents.parquet"
    for command in commands:
        main(
            [*command, "--input", input_path, "--out", str(tmp_path / command[0])],
            spark,
        )
        input_path = str(tmp_path / command[0])
    tokens_path = str(tmp_path / "tokens")
    tokenizer_args = ["--tokenizer", get_tokenizer_path(), "--end-id", "2"]
    main(
        ["tokenize", "--input", input_path, "--out", tokens_path, *tokenizer_args],
        spark,
    )
    sharded_df = spark.read.parquet(input_path)
    assert sharded_df.filter("source = 'src0'").isEmpty()
    assert 0 < sharded_df.count() == read_token_files(spark, tokens_path).count()
