"""Map each word of a text column to its value in a lookup table."""

import json
import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from postpulse.functions import ColumnOrName
from postpulse.functions.text import or_empty, words
from postpulse.storage.workspace import checkpoint

INLINE_LIMIT = 200_000

# Stateful streams have no adaptive query execution, so salt the join key to handle word skew.
_NUM_SALT_BUCKETS = 8
_GROUPS_PER_TASK = 64


class WordLookup:
    """Lookup table that maps unique words to integers.

    A table of at most `inline_limit` words is inlined in the query plan, avoiding shuffles and
    Python UDFs. Larger tables use a join, with the same result in batch and streaming queries.
    """

    def __init__(
        self, table: DataFrame, value_col: str, inline_limit: int = INLINE_LIMIT
    ):
        self._table = table.select("word", F.col(value_col).alias("value"))
        entries = self._table.limit(inline_limit + 1).collect()
        self._buckets = (
            _build_hash_buckets(dict(entries)) if len(entries) <= inline_limit else None
        )

    def with_values(
        self, df: DataFrame, text: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add an array with the value of each word in `text`, using null for unmatched words."""
        if self._buckets is not None:
            return df.withColumn(output_col, self._inline_values(text))
        if df.isStreaming:
            return self._streamed_values(df, text, output_col)
        return self._joined_values(df, text, output_col)

    def with_hits(
        self, df: DataFrame, text: ColumnOrName, output_col: str = "hits"
    ) -> DataFrame:
        """Add an array with the value of each word in `text`, omitting unmatched words."""
        return self.with_values(df, text, output_col).withColumn(
            output_col, F.array_compact(output_col)
        )

    def _inline_values(self, text: ColumnOrName) -> Column:
        buckets = F.from_json(
            F.lit(json.dumps(self._buckets)), "array<map<string, int>>"
        )
        num_buckets = len(self._buckets)
        return F.transform(
            words(text), lambda word: buckets[F.crc32(word) % num_buckets][word]
        )

    def _joined_values(
        self, df: DataFrame, text: ColumnOrName, output_col: str
    ) -> DataFrame:
        digest = F.sha2(or_empty(text), 256)
        values = (
            df.select(digest.alias("_digest"), or_empty(text).alias("text"))
            .distinct()
            .select("_digest", F.posexplode(words("text")).alias("position", "word"))
            .join(self._table, "word", "left")
            .groupBy("_digest")
            .agg(
                F.sort_array(F.collect_list(F.struct("position", "value")))[
                    "value"
                ].alias(output_col)
            )
        )
        return (
            df.withColumn("_digest", digest)
            .join(checkpoint(values), "_digest", "left")
            .withColumn(output_col, F.coalesce(output_col, F.array()))
            .drop("_digest")
        )

    def _streamed_values(
        self, df: DataFrame, text: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Explode the text into words, join the lookup table and reassemble the original rows.

        Only the first word of each text carries the source row. An aggregation would make the
        stream stateful and rule out downstream aggregations. `applyInArrow` is stateless and
        processes one bounded group of one micro-batch at a time.
        """

        def reassemble_rows(tokens: pa.Table) -> pa.Table:
            distinct = tokens.group_by(["digest", "position", "value"]).aggregate([])
            by_text = distinct.sort_by("position").group_by("digest", use_threads=False)
            texts = by_text.aggregate([("value", "list")])
            source_rows = tokens.filter(tokens["row"].is_valid())
            values = texts["value_list"].take(
                pc.index_in(source_rows["digest"], texts["digest"])
            )
            return source_rows.select(["row", "position"]).append_column(
                "values", values
            )

        num_groups = _GROUPS_PER_TASK * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        exploded = df.select(
            F.struct("*").alias("row"),
            F.pmod(F.xxhash64(F.struct("*").cast("string")), F.lit(num_groups)).alias(
                "share"
            ),
            F.sha2(or_empty(text), 256).alias("digest"),
            F.posexplode_outer(words(text)).alias("position", "word"),
        ).withColumns(
            {
                "row": F.when(F.zeroifnull("position") == 0, F.col("row")),
                "salt": F.col("share") % _NUM_SALT_BUCKETS,
            }
        )
        salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1))).alias(
            "salt"
        )
        salted_lookup = self._table.select("word", F.col("value").cast("int"), salts)
        schema = exploded.select("row", "position").schema.add(
            "values", ArrayType(IntegerType())
        )
        grouped = exploded.join(salted_lookup, ["word", "salt"], "left").groupBy(
            "share"
        )
        values = F.when(F.isnull("position"), F.array()).otherwise(F.col("values"))
        reassembled = grouped.applyInArrow(reassemble_rows, schema)
        return reassembled.select(
            F.col("row").withField(output_col, values).alias("row")
        ).select("row.*")


def _build_hash_buckets(entries: dict[str, int]) -> list[dict[str, int]]:
    """Bucket entries into small maps by CRC-32, because Spark map lookups are linear scans."""
    buckets: list[dict[str, int]] = [{} for _ in range(len(entries) + 1)]
    for word, value in entries.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
    return buckets
