"""Point-in-time (as-of) join: match each probe row to the latest version of its key visible at its timestamp.

A range join would pair every probe with every older version, which is quadratic per key. Instead, probes
and versions are unioned, shuffled once by key and swept in time order with a running maximum, so the
cost is that of a sort. Timelines with the same join keys share the shuffle and the sort.

Large inputs get two additional optimizations:

- Versions that precede the first probe are pre-aggregated map-side to one per key, unless a short
  maximum age leaves too few of them for this to pay off.
- Hot keys, which would otherwise each land in a single task, are split into time slices that are
  processed independently. Each slice is seeded with the latest version from the preceding slices.

A single aggregation over one scan finds the latest versions for both optimizations.

Each additional set of join keys shuffles the probes again. To avoid this for wide probes, only their distinct
keys and timestamps go through the sweeps, and the result is joined back to the probes once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from everthen.definitions import EVENT_TIME, check_unique_columns
from everthen.functions.columns import (
    alias_columns,
    all_not_null,
    quoted,
    record,
    union_by_name,
)
from everthen.functions.times import (
    ALL_TIME,
    MICROSECOND,
    TimeRange,
    datetime_to_micros,
    to_micros,
    time_literal,
)
from everthen.functions.versions import is_expired, latest_version
from everthen.operators.lookup import coerce_join_keys, lookup, prune_to_keys
from everthen.operators.skew import SLICE, Slices, even_slices, is_small, plan_slices
from everthen.session import run_in_parallel
from everthen.sources.entities import records_to_df

NO_LAG = timedelta(0)

_AT = "_asof_at"
_PROBE = "_asof_probe"
_VERSION = "_asof_version"
_LAG = "_asof_lag"
_UNTIL = "_asof_until"
_QUESTION = "_asof_question"
_BEFORE_ALL_SLICES = -1


@dataclass(frozen=True, eq=False)
class Timeline:
    """A history of versioned values per key, where each version is visible from a given timestamp onward.

    Attributes:
        keys: join key columns, present in both `rows` and the probes.
        visible_from: a UTC timestamp expression over `rows`. Null means the row is always visible.
        version: a struct expression over `rows`. The greatest visible version is selected.
        outputs: output column -> lag subtracted from the probe timestamp to get the as-of time.
        max_age: the selected version is discarded if its event time precedes the as-of time by more than this.
        kept: version fields to return, all by default. Other fields are not carried through later joins.
        hot_keys: keys to split into slices, if known. Otherwise they are detected by sampling.
    """

    rows: DataFrame
    keys: Sequence[str]
    visible_from: Column
    version: Column
    outputs: Mapping[str, timedelta]
    max_age: timedelta | None = None
    kept: Sequence[str] | None = None
    hot_keys: Sequence[Mapping[str, object]] | None = None

    @property
    def lags(self) -> list[timedelta]:
        return sorted(set(self.outputs.values()))


def asof_join(
    probe_df: DataFrame,
    probe_time: Column,
    timelines: Sequence[Timeline],
    probe_range: TimeRange = ALL_TIME,
    wide: bool = False,
) -> DataFrame:
    """Return every probe row exactly once, with one column added per timeline output.

    Each column holds the greatest version that matches the probe's keys and is visible at the probe timestamp
    minus the output's lag. It is null if there is no match, or if the probe has a null key or timestamp.

    Args:
        probe_time: the probe timestamp, in UTC.
        probe_range: a range covering all probe timestamps. A narrower range shuffles less data.
        wide: whether the probes' non-key columns are much larger than their keys. Affects the plan, not the result.
    """
    output_cols = [name for timeline in timelines for name in timeline.outputs]
    check_unique_columns([*probe_df.columns, *output_cols], "the point-in-time join")
    timelines_by_keys = defaultdict(list)
    for timeline in timelines:
        timelines_by_keys[frozenset(timeline.keys)].append(timeline)

    # Estimate sizes and hot keys from the original probes, so that no join has to run to plan the next.
    sweeps = run_in_parallel(
        probe_df.sparkSession,
        lambda group: _plan_sweep(probe_df, probe_time, group, probe_range),
        timelines_by_keys.values(),
    )
    if wide and len(sweeps) > 1:
        return _sweep_keys_and_join_back(probe_df, probe_time, sweeps, output_cols)
    for sweep in sweeps:
        probe_df = _run_sweep(probe_df, probe_time, sweep)
    return probe_df


class _Sweep(NamedTuple):
    """Plan for one sweep: timelines sharing join keys, their hot-key slices and each timeline's sliced versions."""

    timelines: Sequence[Timeline]
    keys: Mapping[str, Column]
    slices: Slices | None
    versions: Sequence[DataFrame]


def _plan_sweep(
    probe_df: DataFrame,
    probe_time: Column,
    timelines: Sequence[Timeline],
    probe_range: TimeRange,
) -> _Sweep:
    keys = coerce_join_keys(
        [probe_df, *(timeline.rows for timeline in timelines)], timelines[0].keys
    )
    probe_keys_df = probe_df.select(*alias_columns({**keys, _AT: probe_time}))
    history_dfs = [
        timeline.rows.filter(all_not_null(timeline.keys)).select(
            *alias_columns(
                {**keys, _AT: timeline.visible_from, _VERSION: timeline.version}
            )
        )
        for timeline in timelines
    ]
    if is_small(probe_keys_df, *history_dfs):
        return _Sweep(
            timelines, keys, None, [df.withColumn(SLICE, lit(0)) for df in history_dfs]
        )

    key_names = list(keys)
    history_dfs = [prune_to_keys(df, probe_keys_df, key_names) for df in history_dfs]
    preaggregate_filters = [
        _is_visible_to_all_probes(timeline, probe_range) for timeline in timelines
    ]
    if (
        probe_range.start
        and probe_range.end
        and all(timeline.hot_keys is not None for timeline in timelines)
    ):
        slices = _declared_slices(probe_keys_df.drop(_AT), timelines, probe_range)
    else:
        slices = plan_slices(
            [
                probe_keys_df,
                *(
                    df.filter(~condition)
                    for df, condition in zip(history_dfs, preaggregate_filters)
                ),
            ],
            key_names,
            to_micros(_AT),
        )
    sliced_dfs = [
        _assign_version_slices(*args, key_names, slices)
        for args in zip(history_dfs, preaggregate_filters, timelines)
    ]
    return _Sweep(timelines, keys, slices, sliced_dfs)


def _declared_slices(
    keys_df: DataFrame, timelines: Sequence[Timeline], probe_range: TimeRange
) -> Slices | None:
    """Build slices for the timelines' declared hot keys, renamed and cast to match the schema of `keys_df`."""
    hot_keys = [key for timeline in timelines for key in timeline.hot_keys]
    if not hot_keys:
        return None
    hot_keys_df = records_to_df(keys_df.sparkSession, hot_keys)
    coerced_keys = (
        col(name).cast(field.dataType).alias(field.name)
        for name, field in zip(timelines[0].keys, keys_df.schema)
    )
    return even_slices(
        hot_keys_df.select(*coerced_keys),
        datetime_to_micros(probe_range.start),
        datetime_to_micros(probe_range.end),
    )


def _is_visible_to_all_probes(timeline: Timeline, probe_range: TimeRange) -> Column:
    """Return a predicate for versions visible to every probe. Always false if pre-aggregation would not pay off."""
    asof_range = probe_range.reaching_back(max(timeline.lags))
    start, end = asof_range.start, asof_range.end
    if not (start and end) or (timeline.max_age and timeline.max_age <= end - start):
        return lit(False)
    return isnull(_AT) | (col(_AT) <= time_literal(start))


def _latest_version_agg(versions_df: DataFrame, version_col: str = _VERSION) -> Column:
    return latest_version(col(version_col), versions_df.schema[_VERSION].dataType)


def _assign_version_slices(
    history_df: DataFrame,
    is_visible_to_all: Column,
    timeline: Timeline,
    keys: Sequence[str],
    slices: Slices | None,
) -> DataFrame:
    """Assign recent versions to the slice where they become visible; seed each slice with the latest prior version."""
    latest_aggs = F.max(_AT).alias(_AT), _latest_version_agg(history_df).alias(_VERSION)
    if not slices:
        latest_df = (
            history_df.filter(is_visible_to_all).groupBy(*keys).agg(*latest_aggs)
        )
        return union_by_name(
            [history_df.filter(~is_visible_to_all), latest_df]
        ).withColumn(SLICE, lit(0))

    is_hot = slices.hot.include_row()
    visible_at = to_micros(_AT) + col(_LAG)
    lags = timeline.lags
    # A hot key's version can become visible in a different slice for each lag. Other keys have only one slice.
    lag_micros = when(is_hot, lit([lag // MICROSECOND for lag in lags])).otherwise(
        lit([0])
    )

    def assign_slices(versions_df: DataFrame) -> DataFrame:
        return slices.assign(
            versions_df.withColumn(_LAG, explode(lag_micros) if any(lags) else lit(0)),
            visible_at,
        )

    # Aggregate first, so that a hot key's window partition holds only one row per slice.
    slice_id = (
        when(is_visible_to_all, _BEFORE_ALL_SLICES).otherwise(col(SLICE)).alias(SLICE)
    )
    slice_latest_df = (
        assign_slices(history_df.filter(is_visible_to_all | is_hot))
        .groupBy(slice_id, _LAG, *keys)
        .agg(*latest_aggs)
    )
    slice_window = Window.partitionBy(*keys, _LAG).orderBy(SLICE)
    last_slice = when(is_hot, slices.count - 1).otherwise(0)
    window_exprs = {
        _VERSION: _latest_version_agg(history_df).over(slice_window),
        _UNTIL: coalesce(lead(SLICE).over(slice_window), last_slice),
    }
    seeds_df = (
        slice_latest_df.withColumns(window_exprs)
        .filter(col(SLICE) < col(_UNTIL))
        .withColumn(SLICE, explode(sequence(col(SLICE) + 1, _UNTIL)))
    )
    # Probes at a hot timestamp are moved to later slices, so they see only that timestamp's latest version.
    recent_df = assign_slices(history_df.filter(~is_visible_to_all)).filter(
        ~slices.is_crowded(visible_at)
    )
    return union_by_name([recent_df, seeds_df]).select(*history_df.columns, SLICE)


def _assign_probe_slices(
    probe_df: DataFrame, join_exprs: Mapping[str, Column], slices: Slices | None
) -> DataFrame:
    """Assign each probe a slice. Probe columns are renamed by position but stay top-level so Spark can prune them."""
    passthrough_cols = {
        f"{_PROBE}_{index}": col(quoted(name))
        for index, name in enumerate(probe_df.columns)
    }
    tagged_df = probe_df.select(
        *alias_columns({**join_exprs, **passthrough_cols, _PROBE: lit(True)})
    )
    slice_id = lit(0)
    if slices:
        tagged_df = slices.assign(tagged_df, to_micros(_AT))
        slice_id = slices.past_the_crowd(to_micros(_AT))
    # Spread probes with a null key or timestamp across slices that have no versions, to avoid null-key skew.
    return tagged_df.withColumn(
        SLICE,
        when(all_not_null(join_exprs), slice_id).otherwise(-1 - spark_partition_id()),
    )


def _run_sweep(probe_df: DataFrame, probe_time: Column, sweep: _Sweep) -> DataFrame:
    # A range frame that ends before the current row requires a numeric sort key.
    sort_key = (
        to_micros(_AT)
        if any(any(timeline.lags) for timeline in sweep.timelines)
        else col(_AT)
    )
    time_window = Window.partitionBy(*sweep.keys, SLICE).orderBy(_AT)
    dfs = [
        _assign_probe_slices(probe_df, {**sweep.keys, _AT: probe_time}, sweep.slices)
    ]
    match_exprs, output_exprs = {}, {}
    for index, (timeline, versions_df) in enumerate(
        zip(sweep.timelines, sweep.versions)
    ):
        version_col = f"{_VERSION}_{index}"
        dfs.append(versions_df.withColumnRenamed(_VERSION, version_col))
        for name, lag in timeline.outputs.items():
            visible_window = time_window.rangeBetween(
                Window.unboundedPreceding, -(lag // MICROSECOND)
            )
            match_exprs[name] = _latest_version_agg(versions_df, version_col).over(
                visible_window
            )
            output_exprs[name] = _output_version(
                col(name), probe_time - lit(lag) if lag else probe_time, timeline
            )
    combined_df = union_by_name(dfs).withColumn(_AT, sort_key).withColumns(match_exprs)
    passthrough_cols = (
        f"{_PROBE}_{index} AS {quoted(name)}"
        for index, name in enumerate(probe_df.columns)
    )
    return (
        combined_df.filter(_PROBE)
        .selectExpr(*passthrough_cols, *map(quoted, match_exprs))
        .withColumns(output_exprs)
    )


def _sweep_keys_and_join_back(
    probe_df: DataFrame,
    probe_time: Column,
    sweeps: Sequence[_Sweep],
    output_cols: Sequence[str],
) -> DataFrame:
    """Run the sweeps on the distinct probe keys and timestamps, then join the results back to the probes.

    Joining on a single struct is null-safe, so a probe with one null key keeps its matches on the other keys.
    """
    keys = sorted({key for sweep in sweeps for key in sweep.timelines[0].keys})
    probe_df = probe_df.withColumn(_QUESTION, struct(probe_time.alias(_AT), *keys))
    matches_df = probe_df.select(f"{_QUESTION}.*").distinct()
    for sweep in sweeps:
        matches_df = _run_sweep(matches_df, col(_AT), sweep)
    return lookup(
        probe_df,
        matches_df.select(struct(_AT, *keys).alias(_QUESTION), *output_cols),
        [_QUESTION],
    ).drop(_QUESTION)


def _output_version(version: Column, asof_time: Column, timeline: Timeline) -> Column:
    is_valid = version.isNotNull() & ~is_expired(
        version[EVENT_TIME], asof_time, timeline.max_age
    )
    return when(
        is_valid,
        (
            record({name: version[name] for name in timeline.kept})
            if timeline.kept
            else version
        ),
    )
