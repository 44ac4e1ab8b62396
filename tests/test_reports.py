"""Jobs whose output is not fixed row for row: sketch quantiles and the seeded shuffle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from appgrove.plans import exploration as X
from appgrove.plans import training as T

DATASETS = ["sf0.001", "odd"]


def _tables(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _within_rank_error(values, v, q, eps):
    n = len(values)
    below = sum(x < v for x in values) / n
    at_most = sum(x <= v for x in values) / n
    return v in values and below <= q + eps and at_most >= q - eps


@pytest.mark.parametrize("dataset", DATASETS)
def test_sketch_quantiles_of_breadth_are_within_one_percent(spark, data_root, dataset):
    tables = _tables(data_root, dataset)
    values = [r.count_per_user_app for r in X.breadth_with_signup(spark, tables).collect()]
    got = {r.quantile: r.value for r in X.approx_breadth_quantiles(spark, tables).collect()}
    assert set(got) == {0.5, 0.7, 0.95}
    for q, v in got.items():
        assert _within_rank_error(values, v, q, 0.01), (q, v)


@pytest.mark.parametrize("dataset", DATASETS)
def test_sketch_median_usage_per_app_is_within_one_percent(spark, data_root, dataset):
    tables = _tables(data_root, dataset)
    per_app = {}
    for r in X.user_item_counts(spark, tables).collect():
        per_app.setdefault(r.ITEM_ID, []).append(r.count_per_guest)
    got = {r.ITEM_ID: r.approx_median_usage for r in X.approx_item_median_usage(spark, tables).collect()}
    assert set(got) == set(per_app)
    for item, v in got.items():
        assert _within_rank_error(per_app[item], v, 0.5, 0.01), (item, v)


def test_seeded_shuffle_numbers_every_tier_row_once(spark, data_root):
    tables = _tables(data_root, "sf0.001")
    shuffled = T.seeded_shuffle(spark, tables)
    features = T.prepared_features(spark, tables).where(F.col("tier").isin("first", "second", "third"))
    cols = [c for c in shuffled.columns if c != "position"]
    assert sorted(map(tuple, shuffled.select(*cols).collect()), key=repr) == sorted(
        map(tuple, features.select(*cols).collect()), key=repr
    )
    for tier, rows in shuffled.groupBy("tier").agg(F.sort_array(F.collect_list("position")).alias("p")).collect():
        assert rows == list(range(1, len(rows) + 1)), tier
    again = T.seeded_shuffle(spark, tables)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)


def test_probe_row_is_the_seventeenth_third_tier_row_with_its_recommendations(spark, data_root):
    tables = _tables(data_root, "sf0.001")
    probe = T.probe_row(spark, tables).collect()
    shuffled = T.seeded_shuffle(spark, tables).where((F.col("tier") == "third") & (F.col("position") == 17)).collect()
    assert len(probe) == len(shuffled) == 1
    row = probe[0]
    assert tuple(row[c] for c in shuffled[0].asDict()) == tuple(shuffled[0])
    model = T.TrainingJob(spark, tables).load_model()
    features = ["PRODUCT_CATEGORY_mapping", "months_apps", "months_linker"]
    query = spark.createDataFrame([tuple(row[f] for f in features)], ", ".join(f"{f} long" for f in features))
    want = [r.ITEM_ID for r in model.recommend(query, features, 6).orderBy("rank").collect()]
    assert (row.recommendations or []) == want
    assert len(want) <= 6


def test_probe_row_numbers_only_the_rows_up_to_its_position(spark, data_root, monkeypatch):
    numbered, positions = [], T.dense_positions

    def seen(rows, *args, **options):
        numbered.append(rows.count())
        return positions(rows, *args, **options)

    monkeypatch.setattr(T, "dense_positions", seen)
    assert T.probe_row(spark, _tables(data_root, "sf0.001"), position=5).first().position == 5
    assert numbered == [5]
