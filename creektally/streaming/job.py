"""Shared infrastructure for streaming jobs: inboxes, checkpointing and replay of stored feeds."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creektally import schemas
from creektally.operators.joins import union_by_name
from creektally.sources import folders
from creektally.sources.datasets import write_bundle
from creektally.sources.deliveries import DEFAULT_DELIVERIES, with_delivery


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, batch_bytes: int = 2**38
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox``, using the table's declared schema.

    A backlog is processed in micro-batches of about ``batch_bytes``.
    """
    reader = spark.readStream.schema(schemas.TABLES[table])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(inbox)


class StreamJob(ABC):
    """Base class for jobs that commit micro-batch n as version n + 1 of the tables in their folder.

    Each batch reads the previous version of those tables, and a committed version is never
    rewritten. A batch that Spark retries after a failure therefore takes effect exactly once.
    """

    # Maps each streaming source table to the columns the job needs from it.
    feeds: Mapping[str, Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``process``."""
        return union_by_name(streams)

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Process one micro-batch and commit its changes."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its stored tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query, given one stream per feed.

        The query stops after processing all available data, unless ``every`` sets a trigger
        interval such as ``5 minutes``.
        """
        sources = zip(streams, self.feeds.values(), strict=True)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*(stream.select(*columns) for stream, columns in sources))
            .writeStream.foreachBatch(
                lambda batch, batch_id: self.process(batch, batch_id + 1)
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def inbox(self, feed: str) -> str:
        """Return the input folder that ``catch_up`` reads for a feed."""
        return f"{self.folder}/inbox/{feed}"

    def catch_up(self, every: str | None = None) -> None:
        """Process new files in the job's inboxes. If ``every`` is set, keep polling them."""
        for feed in self.feeds:
            folders.make_dirs(self.spark, self.inbox(feed))
        streams = [
            read_inbox_stream(self.spark, self.inbox(feed), feed) for feed in self.feeds
        ]
        self.start(*streams, every=every).awaitTermination()

    def replay(
        self, source: str, num_deliveries: int = DEFAULT_DELIVERIES
    ) -> DataFrame:
        """Replay the stored feeds in full, stopping and resuming the job between deliveries."""
        staging_path = f"{self.folder}/pending"
        feed_dfs = {
            feed: with_delivery(self.spark, source, feed, num_deliveries).select(
                *columns, "delivery"
            )
            for feed, columns in self.feeds.items()
        }
        write_bundle(feed_dfs, staging_path, partition_by=["delivery"])
        for delivery_id in range(num_deliveries):
            for feed in self.feeds:
                partition_path = f"{staging_path}/{feed}/delivery={delivery_id}"
                if folders.exists(self.spark, partition_path):
                    folders.move(
                        self.spark,
                        partition_path,
                        f"{self.inbox(feed)}/delivery-{delivery_id}",
                    )
            self.catch_up()
        return self.result()
