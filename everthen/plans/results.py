"""Output formats for historical and online feature retrieval."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from everthen.sources.exports import export
from everthen.tracing import Tracer


class FeatureResult(ABC):
    """Entity rows joined with their features. The query plan is built once, on first use.

    `to_df`, `to_pandas_on_spark` and `export` keep the data distributed. The other methods collect it
    to the driver and are intended for small results.
    """

    def __init__(
        self, operation: str, view_names: Sequence[str], tracer: Tracer
    ) -> None:
        self._operation = operation
        self._view_names = view_names
        self._tracer = tracer

    @abstractmethod
    def _build(self) -> DataFrame:
        """Build the result DataFrame."""

    @cached_property
    def _frame(self) -> DataFrame:
        return self._build()

    def _span(self) -> AbstractContextManager[None]:
        return self._tracer.span(self._operation, *self._view_names)

    def to_df(self) -> DataFrame:
        """Return the lazy DataFrame. The tracing span covers planning, including jobs that compute input statistics."""
        with self._span():
            return self._frame

    def to_pandas_on_spark(self):
        return self.to_df().pandas_api()

    def export(self, path: str) -> DataFrame:
        """Write the result to a plain Parquet directory, overwriting any previous export, and return the written data."""
        with self._span():
            return export(self._frame, path)

    def to_arrow(self) -> pa.Table:
        with self._span():
            return self._frame.toArrow()

    def to_pandas(self) -> pd.DataFrame:
        """Collect to pandas. Integer columns with nulls use object dtype, since floats lose precision on 64-bit keys."""
        return self.to_arrow().to_pandas(integer_object_nulls=True)

    def to_dict(self) -> dict[str, list]:
        return self.to_arrow().to_pydict()
