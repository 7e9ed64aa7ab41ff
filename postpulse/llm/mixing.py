"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives each of its documents an expected copy count, such as 1.3. Rounding each
count independently would miss the target by a random amount. Instead, fractional parts are paired
and mass, measured in words, is transferred between them until one is 0 or 1. This preserves both
the total and each document's inclusion probability. Unresolved fractions move up a reduction
tree, so even the largest source is processed in small groups. Implemented entirely in Spark SQL.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.corpus import (
    join_results,
    unique_column_name,
    store,
    text_or_empty,
    with_row_key,
    split_words,
)
from postpulse.operators.joins import broadcast_if_small
from postpulse.operators.ordered import with_running_sum

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightsFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `scale` times the corpus word count, allocated to sources by weight.

    Each source is capped at `max_repeats` times its word count, and the excess is redistributed
    to the others. `fan_in` is the approximate number of fractions per reduction tree node.
    """

    weights: WeightsFn
    scale: float = 1.0
    max_repeats: int = 2
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self):
        if self.scale < 0 or self.max_repeats < 1 or self.fan_in < 2:
            raise ValueError("scale must be at least 0, max_repeats 1 and fan_in 2")


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightsFn:
    """Assign weights by source name, defaulting to `others`. `None` matches the null source."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(others))))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightsFn:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns({"corpus": F.lit(0), "unnamed": F.isnull("source")})
        ranked = with_running_sum(keyed, ["corpus"], ["unnamed", "source"], F.lit(1))
        weight = F.lit(list(map(float, weights)))[(F.col("so_far") - 1) % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def sample_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, `target` and `copies`.

    Each source's sampled word count is within half a document of its target, and results are
    deterministic regardless of partitioning. Null is treated as its own source, duplicate rows
    are sampled individually, and texts that are null or have no words get zero copies.
    """
    keyed_docs = with_row_key(docs.select("doc_id", "source", "text"), "place")
    return _sample_copy_counts(keyed_docs, config).drop("place")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row unchanged, once per copy assigned to it by `sample_copy_counts`."""
    key_col = unique_column_name(docs, "place")
    keyed_docs = with_row_key(docs, key_col)
    copy_counts = _sample_copy_counts(
        keyed_docs.select("doc_id", "source", "text", F.col(key_col).alias("place")),
        config,
    )
    docs_with_counts = join_results(
        keyed_docs, key_col, store(copy_counts.select("place", "copies"), "copies")
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col(key_col).copies))
    return docs_with_counts.withColumn(key_col, exploded_copies).drop(key_col)


def _sample_copy_counts(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.size(split_words(text_or_empty())).cast("long").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = store(
        keyed_docs.select(
            "doc_id", "place", F.struct("source").alias("key"), word_count
        ),
        "sizes",
    )
    source_totals = doc_sizes.groupBy("key.source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / config.fan_in).alias("leaves"),
    )
    sources = _with_targets(
        store(config.weights(store(source_totals, "sources")), "weights"), config
    )
    docs_with_targets = doc_sizes.join(
        broadcast_if_small(sources.withColumn("key", F.struct("source"))), "key"
    )

    sampling_rate = F.when(
        F.col("size") > 0, F.try_divide("target", "source_size")
    ).otherwise(0.0)
    fractions = docs_with_targets.filter(sampling_rate > F.floor(sampling_rate)).select(
        "key",
        F.pmod(F.xxhash64("place", F.lit(config.seed)), F.col("leaves")).alias("node"),
        "place",
        "size",
        ((sampling_rate - F.floor(sampling_rate)) * F.col("size")).alias("mass"),
    )
    max_leaves = sources.select(F.max("leaves")).first()[0] or 1
    rounded_up = _select_rounded_up(fractions, max_leaves, config).withColumn(
        "extra", F.lit(1)
    )
    copies = (
        (F.floor(sampling_rate) + F.zeroifnull("extra")).cast("int").alias("copies")
    )
    return docs_with_targets.join(rounded_up, "place", "left").select(
        "doc_id", "place", "source", "size", "source_size", "target", copies
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate `target` word counts by weight, redistributing as sources reach their caps."""
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.col("source_size") * float(config.max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words = config.scale * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        next_words_per_weight = sources.select(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _select_rounded_up(
    fractions: DataFrame, num_nodes: int, config: MixConfig
) -> DataFrame:
    """Return the row key (`place`) of each document whose fraction, `mass` / `size`, rounds up."""
    rounded_up = []
    for level in count():
        random_bits = F.shiftrightunsigned(
            F.xxhash64("place", F.lit(config.seed), F.lit(level)), 11
        )
        candidate = F.struct(
            "place", "size", "mass", (random_bits / 2.0**53).alias("luck")
        )
        grouped = fractions.groupBy("key", "node").agg(
            F.collect_list(candidate).alias("entrants")
        )
        sample = _pivotal_sample(F.sort_array("entrants")).alias("settled")
        level_results = store(grouped.select("key", "node", sample), "duels")
        rounded_up.append(
            level_results.select(F.explode("settled.raised").alias("place"))
        )
        parent = F.floor(F.col("node") / config.fan_in).alias("node")
        fractions = level_results.select("key", parent, "settled.open.*")
        if num_nodes == 1:
            break
        num_nodes = -(-num_nodes // config.fan_in)
    # Round the one remaining fraction at each root to the nearest integer.
    return reduce(
        DataFrame.union,
        rounded_up,
        fractions.filter("2 * mass >= size").select("place"),
    )


def _pivotal_sample(candidates: Column) -> Column:
    """Run sequential pivotal sampling. Return rounded-up keys (`raised`) and a residual (`open`)."""

    def pivot_step(acc: Column, candidate: Column) -> Column:
        pivot = acc.open
        total_mass = pivot.mass + candidate.mass

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            rounds_up = total_mass >= recipient.size
            rounded_up = F.when(rounds_up, F.array_append(acc.raised, recipient.place))
            residual = F.when(
                rounds_up, donor.withField("mass", total_mass - recipient.size)
            )
            return F.struct(
                rounded_up.otherwise(acc.raised).alias("raised"),
                residual.otherwise(recipient.withField("mass", total_mass)).alias(
                    "open"
                ),
            )

        # Move the pivot to its maximum or minimum feasible mass, preserving its expected mass.
        max_mass = F.least(total_mass, pivot.size)
        min_mass = F.greatest(total_mass - candidate.size, F.lit(0.0))
        pivot_gains_mass = (
            candidate.luck * (max_mass - min_mass) < pivot.mass - min_mass
        )
        return F.when(pivot_gains_mass, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    empty_keys = F.slice(candidates.place, 1, 0)
    initial_state = F.struct(empty_keys.alias("raised"), candidates[0].alias("open"))
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivot_step
    )
