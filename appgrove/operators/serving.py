"""Answering recommendation requests: validation, de-duplication and vector resolution.

A request names a user (answered from that user's seed) or sends a feature vector.
Malformed requests are set aside with a reason; a retried delivery (same request_id)
is answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgrove.operators.features import FEATURES
from appgrove.operators.recommender import RecommenderModel
from appgrove.operators.skew import salted_join


def rejection_reason(features=None, top_n=None):
    """Why a request cannot be answered, or null when it is well formed."""
    features = F.col("features") if features is None else features
    top_n = F.col("top_n") if top_n is None else top_n
    bad_vector = features.isNotNull() & (
        (F.size(features) != F.lit(len(FEATURES))) | F.exists(features, lambda x: x.isNull())
    )
    return F.when(top_n < 0, F.lit("negative top_n")).when(bad_vector, F.lit("feature vector must have 3 non-null values"))


def first_delivery(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest received delivery (ties by the whole row)."""
    cols = [c for c in requests.columns if c not in ("request_id", "received_at")]
    best = F.min(F.struct("received_at", *cols)).alias("_first")
    return requests.groupBy("request_id").agg(best).select(
        "request_id", *[F.col(f"_first.{c}").alias(c) for c in cols], F.col("_first.received_at").alias("received_at")
    )


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed requests, quarantined requests with their ``reason``)."""
    marked = requests.withColumn("reason", rejection_reason())
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def resolve_vectors(valid: DataFrame, seeds: DataFrame, default_n: int) -> DataFrame:
    """request_id, n and the query features: the sent vector, else the named user's seed.

    The user join is exact (no trimming or case folding); an unknown user keeps null
    features and is therefore not answered.
    """
    seed_cols = seeds.select("USER_ID", *[F.col(f).alias(f"s_{f}") for f in FEATURES])
    joined = salted_join(valid, seed_cols, "USER_ID", how="left")
    sent = [F.element_at("features", i + 1) for i in range(len(FEATURES))]
    feats = [
        F.when(F.col("features").isNotNull(), s).otherwise(F.col(f"s_{f}")).alias(f) for s, f in zip(sent, FEATURES)
    ]
    return joined.select("request_id", F.coalesce(F.col("top_n"), F.lit(default_n)).alias("n"), *feats)


def answer_requests(requests: DataFrame, model: RecommenderModel) -> tuple[DataFrame, DataFrame]:
    """(answers: request_id, rank, ITEM_ID; quarantine: the malformed requests and reason)."""
    valid, quarantined = split_requests(first_delivery(requests))
    resolved = resolve_vectors(valid, model.seeds, model.cfg.n)
    ranked = model.recommend(resolved, ["request_id", "n"], None)
    answers = ranked.where(F.col("rank") <= F.col("n")).select("request_id", "rank", "ITEM_ID")
    return answers, quarantined
