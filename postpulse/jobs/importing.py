"""Import scored posts that another job wrote to one directory per community and keyword."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.files import read_files
from postpulse.storage.scored import SCORED_SCHEMA, ScoredTable


def read_topic_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read scored rows from all Parquet files in `<root>/<community>/<keyword>/<any name>`.

    The keyword is lowercased and missing columns are null. The streaming sink's metadata log is
    ignored because its absolute paths break when a directory is moved, so stop the writer first.
    """
    reversed_path_parts = F.reverse(F.split("_metadata.file_path", "/"))
    return read_files(spark, f"{root}/*/*/*/*.parquet", SCORED_SCHEMA).withColumns(
        {
            "community": reversed_path_parts[3],
            "keyword": F.lower(reversed_path_parts[2]),
        }
    )


def import_topic_folders(
    spark: SparkSession, source_root: str, target_root: str
) -> ScoredTable:
    """Copy the rows under `source_root` into a new table for reporting, without rescoring them."""
    table = ScoredTable(spark, target_root, positions=False)
    table.create(read_topic_folders(spark, source_root))
    return table
