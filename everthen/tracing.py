"""Tracing spans for feature store operations, for export to external logging and tracing systems."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from everthen.functions.times import naive_utc
from everthen.sources.entities import records_to_df
from everthen.sources.table import ParquetTable

_log = logging.getLogger(__name__)

_SPAN_SCHEMA = (
    "trace_id string, operation string, view_name string, started_at timestamp_ntz, "
    "duration_seconds double, outcome string, error string"
)


@dataclass(frozen=True)
class Span:
    """One operation on one view. `outcome` is 'ok' or 'error'."""

    trace_id: str
    operation: str
    view_name: str | None
    started_at: datetime
    duration_seconds: float
    outcome: str
    error: str | None


class Tracer:
    """Times operations and sends each finished span to the Python logger and to the receivers."""

    def __init__(
        self,
        receivers: Iterable[Callable[[Span], Any]] = (),
        trace_id: str | None = None,
    ) -> None:
        self.trace_id = trace_id or uuid.uuid4().hex
        self._receivers = list(receivers)

    @contextmanager
    def span(
        self, operation: str, *view_names: str, failures_only: bool = False
    ) -> Iterator[None]:
        """Trace a block, emitting one span per view. Exceptions are recorded and re-raised."""
        started_at = naive_utc(datetime.now(timezone.utc))
        timer_start = time.monotonic()
        error = None
        try:
            yield
        except BaseException as exc:
            error = f"{type(exc).__name__}: {exc}"
            raise
        finally:
            if error or not failures_only:
                duration = time.monotonic() - timer_start
                outcome = "error" if error else "ok"
                for name in view_names or [None]:
                    self._send(
                        Span(
                            self.trace_id,
                            operation,
                            name,
                            started_at,
                            duration,
                            outcome,
                            error,
                        )
                    )

    def _send(self, span: Span) -> None:
        _log.log(logging.ERROR if span.error else logging.INFO, "%s", span)
        for receiver in self._receivers:
            try:
                receiver(span)
            except Exception:
                _log.exception(
                    "A span receiver failed; the traced operation is not affected."
                )


class SpanLog:
    """A span receiver that buffers spans and writes them to a table. As a context manager, it flushes on exit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = ParquetTable(spark, path)
        self._pending: list[Span] = []

    def __call__(self, span: Span) -> None:
        self._pending.append(span)

    def __enter__(self) -> SpanLog:
        return self

    def __exit__(self, *error: object) -> None:
        self.flush()

    def flush(self) -> None:
        spans = [asdict(span) for span in self._pending]
        self._table.append(
            records_to_df(self._table.spark, spans, _SPAN_SCHEMA).coalesce(1)
        )
        del self._pending[: len(spans)]

    def read(self) -> DataFrame:
        return self._table.read()
