"""Jobs over the whole log read and shuffle it once, not once per step."""

from __future__ import annotations

import os
import shutil

import pytest

from appgrove.config import RecommenderConfig
from appgrove.operators import engagement as E
from appgrove.plans import recommend
from appgrove.plans import training as T
from appgrove.sources.tables import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_rows_are_built_from_one_stored_segment(spark, data_root):
    rows = T.dedup_feature_rows(spark, os.path.join(data_root, "sf0.001"))
    assert "SOURCE_FILE" in _plan(rows) and "FileScan" not in _plan(rows)


@pytest.mark.parametrize("loaded_before", [None, "2022-10-15 00:00:00+00:00"])
def test_the_log_is_shuffled_once_for_the_feature_table(spark, data_root, monkeypatch, loaded_before):
    frame, plans = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def seen(self, *args, **options):
        plans.append(_plan(self))
        return checkpoint(self, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", seen)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
        T.FeaturePipeline(raw, RecommenderConfig(loaded_before=loaded_before)).build()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    shuffles = [line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line and "SOURCE_FILE" in line]
    assert "SOURCE_FILE" in plans[0] and not shuffles  # a shuffle by whole rows would name the column


def test_models_of_two_snapshots_share_one_pass_over_the_log(spark, data_root, tmp_path, monkeypatch):
    for name in ("interactions", "users", "apps"):  # in a folder of their own, for which no model is stored
        shutil.copyfile(os.path.join(data_root, "sf0.01", f"{name}.parquet"), tmp_path / f"{name}.parquet")
    frame, plans = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def seen(self, *args, **options):
        plans.append(_plan(self))
        return checkpoint(self, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", seen)
    drift = recommend.model_drift(spark, str(tmp_path)).agg({"share_before": "sum", "share_after": "sum"}).first()
    assert list(drift) == pytest.approx([1, 1])
    assert sum("SOURCE_FILE" in plan for plan in plans) == 1


def test_full_lists_count_the_log_per_user_once(spark, data_root, monkeypatch):
    counted, usage = [], E.usage_per_user
    monkeypatch.setattr(E, "usage_per_user", lambda clean: counted.append(1) or usage(clean))
    lists = recommend.full_recommendation_lists(spark, os.path.join(data_root, "sf0.001"))
    assert counted == [1]
    assert "FileScan" in _plan(lists) and "INGESTED_AT" not in _plan(lists)
    assert lists.groupBy("USER_ID", "ITEM_ID").count().where("count > 1").isEmpty()
