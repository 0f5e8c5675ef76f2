from __future__ import annotations

from dataclasses import replace

import pytest

from pricestrata import DATASETS, DatasetSpec, Registry, UnknownDataset
from pricestrata.ingest.feeds import FEEDS, LEGACY_FEEDS
from pricestrata.store.lake import read_registry
from tests.support import make_dataframe


def test_every_dataset_has_rules_matching_its_schema(spark):
    for spec in DATASETS:
        rule_columns = {
            *spec.natural_key,
            *spec.required,
            *spec.critical,
            *(bounds.column for bounds in spec.ranges),
        }
        assert spec.has_rules
        assert rule_columns | {spec.date_col} <= {
            *make_dataframe(spark, spec.schema, []).columns,
            None,
        }, spec.name


def test_every_dataset_with_a_source_has_exactly_one_feed():
    feed_datasets = [name for feed in FEEDS for name in feed.datasets]
    assert sorted(feed_datasets) == sorted(
        spec.name for spec in DATASETS if spec.source
    )
    assert len({feed.name for feed in FEEDS + LEGACY_FEEDS}) == len(
        FEEDS + LEGACY_FEEDS
    )


def test_registry_table_matches_builtin_except_for_one_invalid_key(spark, data_dir):
    invalid_spec = replace(
        DATASETS["regional_retail"], natural_key=("item", "city", "date")
    )
    assert set(read_registry(spark, data_dir)) ^ set(DATASETS) == {
        invalid_spec,
        DATASETS["regional_retail"],
    }


@pytest.mark.parametrize("names", [["a", "A"], ["a/b"], ["../a"], [""]])
def test_dataset_names_must_be_unique_valid_directory_names(names):
    with pytest.raises(ValueError, match="folder of their own"):
        Registry(map(DatasetSpec, names))


def test_unknown_dataset_error_lists_registered_names():
    with pytest.raises(UnknownDataset, match="'nosuch'.*labor_cpi"):
        DATASETS.pick(["nosuch"])


def test_sources_are_selected_by_stage_and_name(caplog):
    selected = DATASETS.select_sources(
        stage=1, only=["farm", "produce", "grocery", "typo"], skip=["produce"]
    )
    assert [spec.name for spec in selected] == ["farm_received", "farm_paid"]
    assert caplog.messages == ["Unknown sources: typo"]
