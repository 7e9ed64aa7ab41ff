"""A table that stores accepted rows alongside the messages that failed validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.schemas import MESSAGE_SCHEMA
from postpulse.storage.tables import AppendTable


class ValidatedTable(AppendTable):
    """Stores typed rows in `outcome=accepted`, and raw bytes with a `reason` in `outcome=rejected`.

    Both partitions are written in one pass and committed atomically, so every message is in
    exactly one of them regardless of when the job stops.
    """

    def __init__(self, spark: SparkSession, folder: str, accepted_schema: str):
        schema = f"{MESSAGE_SCHEMA}, reason string, {accepted_schema}, outcome string"
        super().__init__(spark, folder, schema, partition_by=["outcome"])
        self.accepted_columns = StructType.fromDDL(accepted_schema).names

    def arrange(self, messages: DataFrame) -> DataFrame:
        """Convert messages with the accepted columns and a nullable `reason` to the table schema."""
        is_rejected = F.isnotnull("reason")
        return messages.withColumns(
            {
                "outcome": F.when(is_rejected, "rejected").otherwise("accepted"),
                **{
                    name: F.when(is_rejected, F.col(name))
                    for name in ("msg_key", "msg_value")
                },
                **{
                    name: F.when(~is_rejected, F.col(name))
                    for name in self.accepted_columns
                },
            }
        ).select(self.columns)

    def accepted(self) -> DataFrame:
        """Return the `message_id` and typed columns of each valid message."""
        accepted_df = self.read().filter("outcome = 'accepted'")
        return accepted_df.select("message_id", *self.accepted_columns)

    def rejected(self) -> DataFrame:
        """Return the raw rejected messages with their log position and rejection `reason`."""
        return (
            self.read()
            .filter("outcome = 'rejected'")
            .drop("outcome", *self.accepted_columns)
        )
