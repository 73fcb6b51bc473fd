"""Grouping similar documents by their term weights."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termclick.functions.text import term_array
from termclick.operators.terms import DOC_KEY, readable


def document_clusters(
    records: DataFrame, k: int = 8, num_features: int = 1 << 18, max_iter: int = 20, seed: int = 7
) -> DataFrame:
    """Assign every readable document with at least one term to one of ``k`` clusters.

    Documents become tf-idf vectors over hashed terms, scaled to unit length
    so that Euclidean k-means groups by cosine similarity.  Feature hashing
    keeps the vector size fixed however large the vocabulary grows, and all
    fitting runs in Spark's own k-means (k-means|| start).  Identical
    documents get identical vectors and therefore the same cluster.

    Returns ``path``, ``record_no`` and ``cluster`` (int, 0 to k - 1).
    """
    docs = readable(records).select(*DOC_KEY, term_array("text").alias("terms")).where(F.size("terms") > 0)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, maxIter=max_iter, seed=seed),
        ]
    )
    model = pipeline.fit(docs)
    return model.transform(docs).select(*DOC_KEY, F.col("cluster").cast("int").alias("cluster"))
