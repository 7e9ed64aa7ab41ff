"""Column expressions. All use built-in Spark functions and support streaming DataFrames."""

from pyspark.sql import Column

ColumnOrName = Column | str
