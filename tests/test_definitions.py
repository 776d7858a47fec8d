from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.types import DoubleType, LongType

from everthen import Entity, Feature, FeatureView, FileSource, Repository, StreamSource
from everthen.plans.references import resolve_references
from tests.small_view import ENTITY, make_view

VIEW = make_view("unread")
WIDE_VIEW = replace(VIEW, features=[Feature(name, DoubleType()) for name in "abc"])


def test_join_key_defaults_to_entity_name():
    assert Entity("driver_id", LongType()).join_key == "driver_id"


def test_repository_resolves_entity_names_to_join_keys():
    unresolved_view = replace(VIEW, entities=["thing"])
    assert Repository([unresolved_view, ENTITY]).view("stats").join_keys == ["k"]
    with pytest.raises(ValueError, match="unknown entity 'thing'"):
        Repository([unresolved_view])


def test_zero_ttl_is_unlimited():
    assert replace(VIEW, ttl=timedelta(0)).ttl is None


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"ttl": timedelta(hours=-1)}, "negative maximum age"),
        ({"name": "../other"}, "must start with a letter"),
        ({"features": []}, "at least one entity and one feature"),
        ({"features": [Feature("K", DoubleType())]}, "two columns named 'K'"),
        (
            {"online": False, "stream_source": StreamSource("inbox", "k bigint")},
            "no online table",
        ),
    ],
)
def test_rejects_invalid_views(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(VIEW, **change)


def test_field_mapping_rejects_duplicate_target_columns():
    with pytest.raises(ValueError, match="same name"):
        FileSource("unread", field_mapping={"a": "x", "b": "x"})


def test_rejects_conflicting_definitions_with_same_name():
    assert list(Repository([VIEW, VIEW]).views) == ["stats"]
    with pytest.raises(ValueError, match="defined twice"):
        Repository([VIEW, replace(VIEW, online=False)])


def test_version_columns_include_only_requested_and_tiebreaker_features():
    assert WIDE_VIEW.version_columns(["b"]) == ["event_timestamp", "created", "a", "b"]
    copies_view = FeatureView(
        "copies",
        [ENTITY],
        WIDE_VIEW.features,
        FileSource("unread", ties_are_copies=True),
    )
    assert copies_view.version_columns(["b"]) == ["event_timestamp", "created", "b"]


def test_references_are_grouped_by_view_and_deduplicated():
    selection = resolve_references(
        [WIDE_VIEW, make_view("unread", "other")],
        ["stats:c", "other:v", "stats:a", "stats:c"],
        True,
    )
    assert list(selection.columns) == ["stats__c", "stats__a", "other__v"]


@pytest.mark.parametrize(
    ("references", "complaint"),
    [
        (["v"], "malformed"),
        (["stats:v:v"], "malformed"),
        ([None], "malformed"),
        (["Stats:v"], "unknown view"),
        (["stats:w"], "unknown feature"),
        ("stats:v", "single string"),
    ],
)
def test_rejects_invalid_references(references, complaint):
    with pytest.raises(ValueError, match=complaint):
        resolve_references([VIEW], references, full_feature_names=True)


def test_rejects_colliding_unqualified_feature_names():
    views = [VIEW, make_view("unread", "other")]
    references = ["stats:v", "other:v"]
    assert list(
        resolve_references(views, references, full_feature_names=True).columns
    ) == ["stats__v", "other__v"]
    with pytest.raises(ValueError, match="two columns named 'v'"):
        resolve_references(views, references, full_feature_names=False)
