"""Cluster authors into segments by which candidate they post about and with what sentiment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.analytics.candidates import sentiment_by_keyword
from postpulse.campaign import CANDIDATES, Pair
from postpulse.operators.matching import filter_single_keyword_posts
from postpulse.operators.scoring import Scorer
from postpulse.storage.workspace import checkpoint


def compute_author_stances(
    posts: DataFrame, scorer: Scorer, pair: Pair = CANDIDATES, min_posts: int = 3
) -> DataFrame:
    """Compute each author's share of posts about the first candidate and sentiment per candidate.

    Only single-candidate posts are used. Authors with fewer than `min_posts` of them are dropped.
    """
    share = F.avg((F.col("keyword") == pair[0]).cast("int")).alias(f"{pair[0]}_share")
    return (
        scorer.score(
            filter_single_keyword_posts(posts.filter(F.isnotnull("author")), pair),
            "title",
        )
        .groupBy("author")
        .agg(F.count("*").alias("posts"), share, *sentiment_by_keyword(pair))
        .filter(F.col("posts") >= min_posts)
        .drop("posts")
        .fillna(0.0)
    )


def segment_authors(
    stances: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Add each author's `segment` using k-means on the unscaled `compute_author_stances` output."""
    feature_cols = [column for column in stances.columns if column != "author"]
    features_df = checkpoint(
        stances.withColumn("features", array_to_vector(F.array(*feature_cols)))
    )
    if features_df.isEmpty():
        return features_df.drop("features").withColumn("segment", F.lit(0))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
