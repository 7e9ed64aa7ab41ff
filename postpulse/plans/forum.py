"""Access to the forum tables in a data directory and the base views shared by most queries."""

import posixpath
from collections.abc import Iterator, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.times import TimestampLike
from postpulse.operators.latest import (
    get_latest_comments,
    latest_mentions,
    get_latest_posts,
)
from postpulse.operators.payloads import decode, decode_posts
from postpulse.operators.scoring import Lexicon, ModifiedLexicon, score_titles
from postpulse.schemas import ARRIVAL_ORDER, LISTING_SCHEMA, TABLE_SCHEMAS
from postpulse.sources.files import names_up_to, read_files, stream_files
from postpulse.sources.logs import ALL_TOPICS, ArchiveLog, Subscription
from postpulse.sources.replay import (
    find_period_end_files,
    compute_period_boundaries,
    replay,
)
from postpulse.storage.workspace import scratch_folder


class Forum:
    """Reads tables from `<data_dir>/<table>.parquet`. Views decode only the requested columns."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from `TABLE_SCHEMAS`."""
        return read_files(self.spark, self._path(name), TABLE_SCHEMAS[name])

    @cached_property
    def lexicon(self) -> Lexicon:
        """The scorer built from the `lexicon` table."""
        return Lexicon(self.table("lexicon"))

    @cached_property
    def modified_lexicon(self) -> ModifiedLexicon:
        """The lexicon scorer that also applies the `word_modifiers` table."""
        return ModifiedLexicon(self.lexicon, self.table("word_modifiers"))

    def communities(self, *groups: str) -> list[str]:
        """Return the names of tracked communities, optionally filtered by group."""
        tracked = self.table("communities")
        filtered = tracked.filter(tracked.grp.isin(*groups)) if groups else tracked
        return [row.community for row in filtered.collect()]

    def posts(self, *columns: str) -> DataFrame:
        """Return the latest listing for each post."""
        return get_latest_posts(self.table("post_listings"), *columns)

    def messages(self, *fields: str) -> DataFrame:
        """Return all post messages with `fields` decoded."""
        return decode_posts(self.table("post_messages"), *fields)

    def scored_messages(self, *fields: str) -> DataFrame:
        """Return all decoded post messages with the title's `sentiment`."""
        return score_titles(self.table("post_messages"), self.lexicon, *fields)

    def mentions(self, *fields: str) -> DataFrame:
        """Return the latest message for each keyword and post, with its `community`."""
        return latest_mentions(self.messages("id", *fields), "community", *fields)

    def scored_mentions(self, *fields: str) -> DataFrame:
        """Return mentions with the title's `sentiment`."""
        return self.lexicon.score(self.mentions("title", *fields), "title")

    def comments(self, *fields: str) -> DataFrame:
        """Return the latest message for each comment."""
        return get_latest_comments(
            decode(self.table("comment_messages"), "id", *fields), *fields
        )

    def scored_comments(self, *fields: str) -> DataFrame:
        """Return comments with `sentiment`, scored before deduplication to avoid shuffling text."""
        messages = decode(self.table("comment_messages"), "id", "text", *fields)
        return get_latest_comments(
            self.lexicon.score(messages, "text"), "sentiment", *fields
        )

    def log(self, name: str) -> ArchiveLog:
        """Return a message table as a log, read in place. Intended for order-independent jobs."""
        return ArchiveLog(self.spark, self._path(name))

    def in_steps(
        self, name: str, subscription: Subscription = ALL_TOPICS, periods: int = 2
    ) -> Iterator[ArchiveLog]:
        """Yield a message table as an incrementally growing log, so a job can stop and resume.

        Message order is not guaranteed. A multi-file table is read in place, with its files split
        evenly across periods. A single file is copied because a stream cannot split it.
        """
        if globs := self._file_steps(name, periods):
            return (
                ArchiveLog(self.spark, self._path(name), file_names=glob)
                for glob in globs
            )
        return self._copied(name, subscription, periods)

    def landing_listings(self) -> Iterator[DataFrame]:
        """Yield `post_listings` as a stream that arrives in two increments, like `in_steps`."""
        path = self._path("post_listings")
        listings = self.table("post_listings")
        if globs := self._file_steps("post_listings", 2):
            for glob in globs:
                yield stream_files(self.spark, path, LISTING_SCHEMA, file_names=glob)
            return
        boundaries = compute_period_boundaries(listings, "fetched_at", 2)
        with scratch_folder(self.spark, "listings") as folder:
            for landing_path in replay(listings, "fetched_at", boundaries, folder):
                yield stream_files(self.spark, landing_path, LISTING_SCHEMA)

    def replay(
        self, name: str, periods: int | Sequence[TimestampLike] = 2
    ) -> Iterator[ArchiveLog]:
        """Replay a message table in arrival order, yielding the log after each period.

        `periods` is a period count or a sequence of boundary timestamps. Given a count, a
        multi-file table whose files are in arrival order is read in place. Otherwise a temporary
        copy is made and deleted when iteration ends.
        """
        messages = self.table(name)
        if isinstance(periods, int) and len(messages.inputFiles()) > 1:
            if end_files := find_period_end_files(messages, ARRIVAL_ORDER, periods):
                globs = [*map(names_up_to, end_files), "*"]
                return (
                    ArchiveLog(self.spark, self._path(name), file_names=glob)
                    for glob in globs
                )
        return self._copied(name, ALL_TOPICS, periods)

    def _copied(
        self,
        name: str,
        subscription: Subscription,
        periods: int | Sequence[TimestampLike],
    ) -> Iterator[ArchiveLog]:
        messages = self.log(name).read(subscription)
        boundaries = (
            compute_period_boundaries(messages, "appended_at", periods)
            if isinstance(periods, int)
            else periods
        )
        with scratch_folder(self.spark, name) as folder:
            for path in replay(messages, "appended_at", boundaries, folder):
                yield ArchiveLog(self.spark, path)

    def _file_steps(self, name: str, periods: int) -> list[str]:
        """Return one cumulative file glob per period, or an empty list for fewer than two files."""
        files = sorted(
            unquote(posixpath.basename(path)) for path in self.table(name).inputFiles()
        )
        if len(files) < 2:
            return []
        end_files = (
            files[(len(files) - 1) * period // periods] for period in range(1, periods)
        )
        return [*map(names_up_to, end_files), "*"]

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
