"""Streaming ingestion of dump lines into typed tables, with a quarantine for invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coinshoal.sources.inbox import Inbox
from coinshoal.streaming.feeds import start


def ingest_dumps(
    dump_lines: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Write each incoming line to the ``Inbox`` at ``target`` exactly once."""
    inbox = Inbox(dump_lines.sparkSession, target)
    inbox.create()
    return start(dump_lines.writeStream.foreachBatch(inbox.receive), target, interval)
