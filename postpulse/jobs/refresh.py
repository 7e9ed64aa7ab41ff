"""Incrementally refresh a stored daily report by recomputing only the affected days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.analytics.daily import filter_after_start
from postpulse.campaign import REPORT_START
from postpulse.functions.times import TimestampLike, month_key
from postpulse.operators.joins import broadcast_if_small
from postpulse.operators.quantiles import compute_box_plot_stats
from postpulse.operators.scoring import Scorer, score_titles
from postpulse.schemas import MESSAGE_KEY, POSITION_SCHEMA
from postpulse.storage.tables import BatchTable, KeyedTable
from postpulse.storage.workspace import checkpoint

_DAILY_KEY = ["keyword", "date"]
_SCORED_SCHEMA = (
    f"message_id bigint, {POSITION_SCHEMA}, keyword string, timestamp timestamp, "
    "num_comments int, sentiment double, event_month string"
)
_REPORT_SCHEMA = (
    "keyword string, date date, status string, number_of_posts bigint, total_comments bigint, "
    "median_sentiment double, version int"
)


class IncrementalReport:
    """Post counts, comment totals and median sentiment per keyword and day, backed by scored rows.

    A median cannot be updated from running totals, so the scored rows are stored, partitioned by
    month. A day that receives new messages is recomputed from its month partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scorer: Scorer,
        start: TimestampLike = REPORT_START,
    ):
        self.scored = BatchTable(
            spark, f"{root}/scored", _SCORED_SCHEMA, ["event_month"]
        )
        self.report = KeyedTable(
            spark, f"{root}/report", _REPORT_SCHEMA, keys=_DAILY_KEY
        )
        self._scorer = scorer
        self._start = start

    def refresh(self, messages: DataFrame) -> None:
        """Append new messages and upsert the report rows for the affected days.

        The refresh is idempotent, and rerunning an interrupted refresh completes it.
        """
        scored = score_titles(messages, self._scorer, "timestamp", "num_comments")
        new_rows = scored.withColumn("event_month", month_key("timestamp")).select(
            self.scored.columns
        )
        is_initial_load = self.scored.last_version() < 0
        if not is_initial_load:
            new_rows = checkpoint(new_rows)
            new_rows = checkpoint(
                new_rows.join(
                    self._stored_months_of(new_rows), list(MESSAGE_KEY), "left_anti"
                )
            )
        if is_initial_load or not new_rows.isEmpty():
            self.scored.write(new_rows)
        if self.report.last_version() < self.scored.last_version():
            self._update_report()

    def read(self) -> DataFrame:
        """Read the report. `status` shows if the last update `added`, `recomputed` or `kept` a row.

        The initial load does not count as an update, so all its rows are marked `kept`.
        """
        in_latest_update = F.col("version") == max(self.report.last_version(), 1)
        status = F.when(in_latest_update, F.col("status")).otherwise("kept")
        return self.report.read().withColumn("status", status).drop("version")

    def _stored_months_of(self, df: DataFrame) -> DataFrame:
        """Read the scored table, pruned to the month partitions present in `df`."""
        months = [
            row.event_month or ""
            for row in df.select("event_month").distinct().collect()
        ]
        return self.scored.read().filter(
            F.coalesce("event_month", F.lit("")).isin(months)
        )

    def _update_report(self) -> None:
        version = self.scored.last_version()
        new_rows = filter_after_start(
            self.scored.written(since=self.report.last_version() + 1), self._start
        )
        counts = new_rows.groupBy(*_DAILY_KEY, "event_month").agg(
            F.count("*").alias("new_messages")
        )
        affected_days = broadcast_if_small(checkpoint(counts))
        scored = filter_after_start(self._stored_months_of(affected_days), self._start)
        daily_stats = compute_box_plot_stats(
            scored.join(affected_days, _DAILY_KEY, "left_semi"),
            _DAILY_KEY,
            "sentiment",
            {"comments": "num_comments"},
        )
        changes = daily_stats.join(affected_days, _DAILY_KEY).selectExpr(
            *_DAILY_KEY,
            "IF(n = new_messages, 'added', 'recomputed') AS status",
            "n AS number_of_posts",
            "comments AS total_comments",
            "median AS median_sentiment",
            f"{version} AS version",
        )
        self.report.write(changes, version)
