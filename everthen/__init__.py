"""Point-in-time features on Spark: leakage-free training sets and consistent online tables."""

from everthen.definitions import (
    Entity,
    Feature,
    FeatureView,
    FileSource,
    OnDemandView,
    Repository,
    StreamSource,
)
from everthen.plans.retrieval import RetrievalJob, as_of_join, retrieve
from everthen.sources.table import ParquetTable
from everthen.store import FeatureStore, ViewRefused
from everthen.tracing import Span, SpanLog, Tracer

__all__ = [
    "Entity",
    "Feature",
    "FeatureStore",
    "FeatureView",
    "FileSource",
    "OnDemandView",
    "ParquetTable",
    "Repository",
    "RetrievalJob",
    "Span",
    "SpanLog",
    "StreamSource",
    "Tracer",
    "ViewRefused",
    "as_of_join",
    "retrieve",
]
