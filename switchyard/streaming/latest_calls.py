"""Keep the clean fact current from the four feeds read as streams.

Each feed is a folder (or file pattern) of Parquet exports read with
Structured Streaming. Every micro-batch is parsed and merged into a
:class:`~switchyard.plans.incremental.FactStore` with the same upsert the
nightly merge uses, so a late version or a correction arriving days later
still replaces the stored row and an older version arriving after a newer
one changes nothing; there is no watermark and no lateness bound.

Progress lives in the query's checkpoint folder. After a stop, a restart
resumes from the last committed micro-batch; a micro-batch that was running
when the stop happened is replayed with the same id and the same lines, and
replaying a merge is a no-op, so no line is lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from switchyard.plans.incremental import FactStore
from switchyard.plans.staging import parse_lines
from switchyard.sources.feeds import FEED_TEXT_COLUMNS, FEEDS

FEED_STREAM_SCHEMA = StructType(
    [*[StructField(c, StringType()) for c in FEED_TEXT_COLUMNS], StructField("ExportRow", LongType())]
)

# New files of a feed that one micro-batch takes, in bytes. Each merge looks at
# the stored fact, so many small files are merged together.
BATCH_BYTES = 1 << 30


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as is, and a single
    ``.parquet`` file as a pattern matching just that file."""
    trimmed = path.rstrip("/")
    if trimmed.endswith(".parquet"):
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return trimmed


def feed_streams(spark: SparkSession, feed_paths: Mapping[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The union of the feed streams, tagged with feed name and position."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    order = {name: position for name, _, position in FEEDS}
    streams = [
        spark.readStream.schema(FEED_STREAM_SCHEMA)
        .option(*limit)
        .parquet(stream_path(path))
        .withColumn("source_system", F.lit(name))
        .withColumn("source_order", F.lit(order[name]))
        for name, path in feed_paths.items()
    ]
    return reduce(DataFrame.unionByName, streams)


def start_latest_calls(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    state_dir: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    run_ts: datetime | None = None,
) -> StreamingQuery:
    """Start the stream; returns the running query.

    ``feed_paths`` maps feed names (``north_east``, ``west_south``,
    ``enterprise``, ``qa_corrections``) to their export folders. With
    ``available_now`` the query processes what has arrived and stops;
    otherwise it polls every ``processing_time``. A micro-batch takes up to
    ``BATCH_BYTES`` of new files from each feed, or ``max_files_per_trigger``
    files if given. The fact is readable at any time with ``FactStore(spark, state_dir).fact()``.
    """
    store = FactStore(spark, state_dir)

    def merge_micro_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch is bounded; it is parsed once and kept on disk for the
        # staging, quarantine and upsert writes of its merge.
        parsed = parse_lines(batch).persist(StorageLevel.DISK_ONLY)
        try:
            store.merge(parsed, f"stream-{batch_id:010d}", run_ts)
        finally:
            parsed.unpersist()

    writer = (
        feed_streams(spark, feed_paths, max_files_per_trigger)
        .writeStream.foreachBatch(merge_micro_batch)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
