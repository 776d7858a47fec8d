"""Read a stream source and pass its micro-batches to a handler that writes to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from everthen.definitions import StreamSource
from everthen.functions.times import MICROSECOND
from everthen.sources.files import Folder
from everthen.sources.table import HighWaterMarks


def read_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    reader = spark.readStream.schema(source.schema)
    if source.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_batch)
    folder = Folder(spark, source.path)
    # Spark can stream directories and globs but not a single file, so convert a file path to a glob that matches it.
    return reader.parquet(
        f"{folder.path[:-1]}[{folder.path[-1]}]" if folder.is_file() else folder.path
    )


def for_each_batch(
    stream_df: DataFrame,
    source: StreamSource,
    checkpoint: str,
    handler: Callable[[DataFrame, HighWaterMarks], None],
) -> StreamingQuery:
    """Start a streaming query that calls `handler` with each micro-batch and the high-water marks for its commits.

    After a failure, Spark replays the last batch with the same rows and marks, and tables that already
    committed it skip it. The marks include the query ID stored in the checkpoint, because batch IDs restart
    from zero with a new checkpoint and those batches must not be mistaken for duplicates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, {f"stream {query_id or checkpoint}": batch_id})

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", str(checkpoint))
    if source.interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{source.interval // MICROSECOND} microseconds"
    ).start()
