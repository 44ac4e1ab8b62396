"""The nearest-neighbour recommender: a weighted point index, per-user seeds and the rules
that turn neighbours into a ranked list of distinct apps.

A query vector's answer is the ``k`` nearest index points (a point counts once per
repeat), ties by ITEM_ID; its distinct apps, nearest first, cut at ``n``. Users and
requests are answered per distinct vector and the answers joined back, so the search
cost grows with distinct vectors, not with users.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgrove.config import RecommenderConfig
from appgrove.operators import neighbours as NB
from appgrove.operators.features import FEATURES


@dataclass
class RecommenderModel:
    """``index``: [keys], features, ITEM_ID, weight. ``seeds``: [keys], USER_ID, features.

    ``keys`` lists columns (such as VERTICALS) that split the model into independent
    sub-models; a query is only compared with index points of its own key.
    """

    index: DataFrame
    seeds: DataFrame
    codes: DataFrame
    cfg: RecommenderConfig
    keys: tuple[str, ...] = ()

    def check(self) -> "RecommenderModel":
        """Fail when a single model's index holds fewer than k points."""
        if not self.keys:
            NB.check_index_size(self.index, self.cfg.k)
        return self

    def neighbours(self, queries: DataFrame) -> DataFrame:
        """Compact k-nearest points of the distinct complete vectors among ``queries``."""
        keys = list(self.keys)
        vectors = NB.query_vectors(queries, keys)
        return NB.knn_points(self.index, vectors, self.cfg.k, keys)

    def ranked_items(self, queries: DataFrame, n: int | None) -> DataFrame:
        """Per distinct vector: rank, ITEM_ID, first_rank of its distinct apps, nearest first."""
        return NB.top_items(self.neighbours(queries), n, list(self.keys))

    def recommend(self, queries: DataFrame, id_cols: list[str], n: int | None) -> DataFrame:
        """Rows (ids, rank, ITEM_ID, first_rank) for every query with a complete vector."""
        per_vector = self.ranked_items(queries, n)
        return NB.attach_queries(queries, per_vector, id_cols, list(self.keys)).drop(*NB.QUERY)

    def neighbour_rows(self, queries: DataFrame, id_cols: list[str]) -> DataFrame:
        """One row per query and neighbour rank 1..k: ITEM_ID and exact squared distance."""
        rows = NB.neighbour_rows(self.neighbours(queries), list(self.keys))
        return NB.attach_queries(queries, rows, id_cols, list(self.keys)).drop(*NB.QUERY)

    def recommend_users(self, user_ids: DataFrame, n: int | None = None) -> DataFrame:
        """Recommendations for the users in ``user_ids`` (exact USER_ID match with a seed).

        Users without a seed, or whose seed has a null feature, get no rows.
        """
        n = self.cfg.n if n is None else n
        wanted = self.seeds.join(user_ids.select("USER_ID").distinct(), on="USER_ID", how="left_semi")
        return self.recommend(wanted, [*self.keys, "USER_ID"], n).select(*self.keys, "USER_ID", "rank", "ITEM_ID")

    def generate_user_recs(self, user_id: str, n: int | None = None) -> list[str]:
        """One user's list, nearest first; empty for an unknown user. A thin wrapper for callers."""
        spark = self.seeds.sparkSession
        ids = spark.createDataFrame([(user_id,)], "USER_ID string")
        rows = self.recommend_users(ids, n).orderBy("rank").select("ITEM_ID").collect()
        return [r["ITEM_ID"] for r in rows]


def features_from_array(arr) -> list:
    """The three model features from an array column, in model order."""
    return [F.element_at(arr, i + 1).alias(f) for i, f in enumerate(FEATURES)]
