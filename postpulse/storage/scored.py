"""The scored table: one row per post message, with its sentiment."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.topics import as_topic_keyword
from postpulse.schemas import POSITION_SCHEMA, TYPED_POST_SCHEMA
from postpulse.storage import files
from postpulse.storage.tables import AppendTable

SCORED_SCHEMA = (
    f"message_id bigint, {TYPED_POST_SCHEMA}, combined_text string, sentiment double"
)
PARTITION_COLUMNS = ("community", "keyword")


class ScoredTable:
    """Scored messages stored in `<root>/generation=<n>/community=<name>/keyword=<word>`.

    Spark's file sink is permanently tied to one checkpoint. If that checkpoint is lost, writes
    continue in a new generation with its own checkpoint, and existing rows are left in place.
    If `positions` is true, each row also stores its log position, which is required for recovery.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        positions: bool = True,
        layout: Sequence[str] = PARTITION_COLUMNS,
    ):
        self.spark = spark
        self.root = root
        self.positions = positions
        self.layout = list(layout)
        self.schema = (
            f"{SCORED_SCHEMA}, {POSITION_SCHEMA}" if positions else SCORED_SCHEMA
        )

    @classmethod
    def of_topic(
        cls, spark: SparkSession, root: str, keyword: str, community: str
    ) -> "ScoredTable":
        """Return the dedicated table for one keyword and community under `root`."""
        return cls(spark, f"{root}/{community}/{as_topic_keyword(keyword)}", layout=())

    def generation(self, generation_id: int) -> AppendTable:
        """Return the underlying table for the given generation."""
        return AppendTable(
            self.spark,
            f"{self.root}/generation={generation_id}",
            self.schema,
            self.layout,
        )

    def last_generation(self) -> int:
        """Return the ID of the latest generation, which receives new rows."""
        folders = files.glob(self.spark, f"{self.root}/generation=*")
        return max((int(folder.rpartition("=")[2]) for folder in folders), default=0)

    def create(self, scored_df: DataFrame) -> None:
        """Create the table from a batch of scored messages. Fails if it already exists."""
        self.create_as_partitioned(scored_df.hint("rebalance", *self.layout))

    def create_as_partitioned(self, scored_df: DataFrame) -> None:
        """Create the table like `create`, but preserve the DataFrame's existing partitioning."""
        first_generation = self.generation(0)
        scored_df.select(first_generation.columns).write.partitionBy(
            self.layout
        ).parquet(first_generation.folder)

    def read(self, *extra_columns: Column, before: int | None = None) -> DataFrame:
        """Read committed rows with their `generation`, limited to those below `before` if given.

        `extra_columns` may reference Spark's file `_metadata` column.
        """
        generation_dfs = (
            self.generation(generation_id)
            .read()
            .select("*", F.lit(generation_id).alias("generation"), *extra_columns)
            for generation_id in range(
                self.last_generation() + 1 if before is None else before
            )
        )
        return reduce(DataFrame.unionByName, generation_dfs)
