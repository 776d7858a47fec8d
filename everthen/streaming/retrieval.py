"""Build training data continuously from a stream of entity rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from everthen.definitions import EVENT_TIME, Definition, FeatureView, StreamSource
from everthen.functions.columns import is_in
from everthen.operators.buckets import BUCKET, NUM_BUCKETS, collect_buckets, key_bucket
from everthen.plans.references import resolve_references
from everthen.plans.retrieval import TimestampedEntities
from everthen.session import write_and_read
from everthen.sources.entities import resolve_event_time_column
from everthen.sources.files import Folder
from everthen.sources.offline import read_view, usable
from everthen.sources.table import HighWaterMarks, ParquetTable
from everthen.streaming.batches import for_each_batch, read_stream


def start_streaming_retrieval(
    source: StreamSource,
    definitions: Iterable[Definition],
    references: Sequence[str],
    output: ParquetTable,
    checkpoint: str,
) -> StreamingQuery:
    """Append each entity row to `output` exactly once, with its point-in-time features.

    Features reflect the source data available when the row arrives. A source that is unchanged between batches is
    cached once under the checkpoint, clustered by key. Later batches read only the buckets containing their keys.
    """
    entities = read_stream(output.spark, source)
    selection = resolve_references(definitions, references, full_feature_names=True)
    event_time = resolve_event_time_column(entities)
    selection.check(entities)
    caches = [
        (_SourceCache(view, Folder(output.spark, checkpoint)), features)
        for view, features in selection.stored
    ]

    def process_batch(batch: DataFrame, marks: HighWaterMarks) -> None:
        timestamped = TimestampedEntities(batch, event_time)
        matches = timestamped.matches(
            [
                (cache.view, features, cache.rows_for(timestamped))
                for cache, features in caches
            ]
        )
        output.append(
            selection.project(
                matches, list(dict.fromkeys([event_time, *batch.columns]))
            ),
            marks,
        )

    return for_each_batch(entities, source, checkpoint, process_batch)


class _SourceCache:
    """Caches a copy of a view's source clustered by key, and invalidates it when the source's files change."""

    def __init__(self, view: FeatureView, folder: Folder) -> None:
        self.view, self._folder = view, folder
        self._files: set[str] | None = None
        self._copy: DataFrame | None = None
        self._name = ""

    def rows_for(self, entities: TimestampedEntities) -> DataFrame:
        view, keys = self.view, self.view.join_keys
        source_df = usable(read_view(entities.rows.sparkSession, view), view)
        if (files := set(source_df.inputFiles())) != self._files:
            self._folder.remove_if_own(self._name)
            self._files, self._copy = files, None
            return entities.needed_rows(view, view.ttl)

        keys_df = entities.rows.select(
            *(
                col(key).try_cast(source_df.schema[key].dataType).alias(key)
                for key in keys
            )
        )
        buckets = collect_buckets(keys_df, keys)
        if len(buckets) > NUM_BUCKETS / 2:
            return entities.needed_rows(view, view.ttl)
        if self._copy is None:
            self._name = self._folder.new_name(f"clustered/{view.name}")
            clustered = source_df.withColumn(BUCKET, key_bucket(keys)).orderBy(
                BUCKET, EVENT_TIME
            )
            self._copy = write_and_read(clustered, self._folder.path_of(self._name))
        in_lookback_window = entities.span.reaching_back(view.ttl).contains(
            col(EVENT_TIME)
        )
        return self._copy.filter(is_in(BUCKET, buckets) & in_lookback_window).drop(
            BUCKET
        )
