"""Apps used together, with users of more apps than one chunk holds."""

from collections import Counter
from itertools import combinations

from appgrove.operators.related import pair_counts, related_apps


def test_pairs_equal_counting_user_by_user(spark):
    baskets = {f"u{i}": {f"A{(i * j) % 23}" for j in range(i % 40)} for i in range(60)} | {"all": {f"A{i}" for i in range(23)}}
    used = spark.createDataFrame([(u, a) for u, apps in baskets.items() for a in apps], "USER_ID string, ITEM_ID string")
    expected = Counter(pair for apps in baskets.values() for pair in combinations(sorted(apps), 2))
    for chunk in (1, 4, 100):
        found = {(r.item_a, r.item_b): r.users_both for r in pair_counts(used, chunk).collect()}
        assert found == expected


def test_no_rows_and_nulls(spark):
    clean = spark.createDataFrame([("u", None), (None, "A"), ("u", "B")], "USER_ID string, ITEM_ID string")
    assert related_apps(clean).collect() == []
