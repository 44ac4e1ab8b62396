"""appgrove: app engagement analytics and nearest-neighbour app recommendation on Spark.

From an interaction log, a user export and an app catalogue, the library cleans and
joins the data, reports on popularity, breadth, verticals and sign-up cohorts, builds
per-user feature tables split into experience tiers, fits an exact nearest-neighbour
recommender, serves recommendation requests (batch and streaming) and scores the
recommendations against a fixed baseline by precision and recall.

Every step is a DataFrame transformation; nothing is collected to the driver except
scalars used to steer a job.
"""

from appgrove.config import RecommenderConfig

__all__ = ["RecommenderConfig"]
