"""A data source with the Kafka connector's options and columns, made up for the tests.

It keeps records as JSON lines in the folder that is given as the broker's address.
"""

import json
import re
import time
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


class FakeKafka(DataSource):
    def schema(self):
        return KAFKA_RECORD_SCHEMA

    def reader(self, schema):
        return BatchReader(self.options)

    def simpleStreamReader(self, schema):
        return StreamReader(self.options)

    def writer(self, schema, overwrite):
        return BatchWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return StreamWriter(self.options)


class Client:
    def __init__(self, options):
        self.folder = Path(options["kafka.bootstrap.servers"])
        topics = options.get("subscribe", "").split(",")
        self.pattern = options.get("subscribePattern", "|".join(map(re.escape, topics)))

    def records(self):
        lines = (line for path in sorted(self.folder.iterdir()) for line in path.open())
        return [
            (key.encode(), value.encode(), topic, 0, offset, None)
            for offset, (key, value, topic) in enumerate(map(json.loads, lines))
            if re.fullmatch(self.pattern, topic)
        ]

    def write(self, rows):
        lines = (
            json.dumps([row.key.decode(), row.value.decode(), row.topic])
            for row in rows
        )
        (self.folder / str(time.time_ns())).write_text("\n".join(lines))
        return WriterCommitMessage()


class BatchReader(Client, DataSourceReader):
    def read(self, partition):
        return iter(self.records())


class StreamReader(Client, SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"read": 0}

    def read(self, start):
        records = self.records()
        return iter(records[start["read"] :]), {"read": len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(self.records()[start["read"] : end["read"]])


class BatchWriter(Client, DataSourceWriter):
    pass


class StreamWriter(Client, DataSourceStreamWriter):
    pass
