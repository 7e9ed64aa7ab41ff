"""Operator edge cases: nulls, duplicates, very long text, column name conflicts and empty input."""

import pytest
from pyspark.sql import functions as F

from postpulse.llm import queries
from postpulse.llm.byte_network import ByteNetwork
from postpulse.llm.corpus import with_row_key
from postpulse.llm.decontamination import decontaminate, find_leaks
from postpulse.llm.line_dedup import remove_similar_lines
from postpulse.llm.mixing import MixConfig, mix_sources, named_weights
from postpulse.llm.near_duplicates import drop_near_duplicates
from postpulse.llm.quality_classifier import score_quality
from postpulse.llm.quality_rules import apply_rules, keep_good
from postpulse.llm.sharding import assign_shards
from postpulse.llm.span_dedup import remove_repeated_spans
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import make_dataframe, collect_sorted_rows

LEAKED_TEXT = generate_text(1, 50)
ROWS = [
    (1, LEAKED_TEXT, "en", "a", 5),
    (1, LEAKED_TEXT, "en", "a", 5),
    (1, generate_text(2, 50), None, "b", None),
    (None, generate_text(3, 50), "en", None, 1),
    (None, None, None, None, None),
    (2**63 - 1, "", "en", "", 0),
    (-(2**63), generate_text(4, 60_000), "en", "a", 0),
]
# The operators' internal and output column names, plus names that need quoting.
CONFLICTING_COLUMNS = """place _place _PLACE_ _found _spot _group _verdict _findings _digest id row count size
    node key hash first known kept score slot n_words removed_spans a.b""".split()


def benchmark(docs_df):
    return make_dataframe(
        docs_df.sparkSession,
        [(None, LEAKED_TEXT), (1, None)],
        "item_id long, text string",
    )


# Maps each name to (operator, added columns, expected output row count for `ROWS`).
OPERATORS = {
    "apply_rules": (apply_rules, {"rejected_by", "kept"}, 7),
    "keep_good": (keep_good, set(), 5),
    "find_leaks": (
        lambda docs_df: find_leaks(docs_df, benchmark(docs_df)),
        {"n_words", "hit_words", "item_ids", "longest_match"},
        7,
    ),
    "decontaminate": (
        lambda docs_df: decontaminate(docs_df, benchmark(docs_df)),
        set(),
        5,
    ),
    "drop_near_duplicates": (drop_near_duplicates, set(), 6),
    "remove_similar_lines": (remove_similar_lines, {"n_lines", "removed_lines"}, 7),
    "remove_repeated_spans": (remove_repeated_spans, {"removed_spans"}, 7),
    "score_quality": (
        lambda docs_df: score_quality(docs_df, ByteNetwork.untrained()),
        {"score"},
        7,
    ),
    "mix_sources": (
        lambda docs_df: mix_sources(docs_df, MixConfig(named_weights({}, 1), 2)),
        set(),
        10,
    ),
    "assign_shards": (
        lambda docs_df: assign_shards(docs_df, queries.NUM_SHARDS),
        {"shard", "slot"},
        7,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_preserves_extra_columns_on_edge_case_and_empty_input(spark, name, rows):
    operator, added_columns, expected_count = OPERATORS[name]
    docs_df = make_dataframe(spark, rows, DOCUMENT_SCHEMA)
    docs_df = docs_df.withColumns(
        {
            column: F.create_map(F.lit(column), F.lit(1))
            for column in CONFLICTING_COLUMNS
        }
    )
    result_df = operator(docs_df)
    assert sorted(result_df.columns) == sorted({*docs_df.columns, *added_columns})
    actual = result_df.collect()
    assert len(actual) == (expected_count if rows else 0)
    assert all(
        row[column] == {column: 1}
        for row in actual
        for column in set(CONFLICTING_COLUMNS) - added_columns
    )


def test_row_keys_are_unique_and_independent_of_partitioning(spark):
    docs_df = make_dataframe(spark, ROWS[:-1] * 3, DOCUMENT_SCHEMA)
    keyed_rows = collect_sorted_rows(with_row_key(docs_df, "place"))
    assert len({row[-1] for row in keyed_rows}) == len(keyed_rows) == 18
    assert keyed_rows == collect_sorted_rows(
        with_row_key(docs_df.repartition(5), "place")
    )
