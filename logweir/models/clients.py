"""Segment clients by request volume, content type and viewing time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.requests import HAS_CLIENT_AND_TIME, IS_ERROR, IS_EVENING
from logweir.functions.syntax import typed_array, literal
from logweir.operators.frames import extend, summarise
from logweir.session import checkpointed

_FEATURES = ("ln(requests)", "linear_share", "evening_share", "error_share")


def build_client_profiles(requests: DataFrame) -> DataFrame:
    """Compute each client's request count and its shares of live TV, evening and error requests."""
    return summarise(
        requests.filter(HAS_CLIENT_AND_TIME),
        ["client_ip"],
        requests="count(*)",
        linear_share="count_if(endswith(table_name, '_linear')) / count(*)",
        evening_share=f"count_if({IS_EVENING}) / count(*)",
        error_share=f"count_if({IS_ERROR}) / count(*)",
    )


def segment_clients(
    requests: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return client profiles with a ``segment`` assigned by k-means on standardised features."""
    profiles = checkpointed(build_client_profiles(requests))
    feature_stats = profiles.selectExpr(
        *(
            f"(avg({feature}), stddev_pop({feature}), min({feature}) < max({feature}))"
            for feature in _FEATURES
        )
    ).first()
    scaled_features = [
        f"({feature} - {literal(mean)}) / {literal(stddev)}"
        for feature, (mean, stddev, has_variance) in zip(_FEATURES, feature_stats)
        if has_variance
    ]
    if not scaled_features:
        return extend(profiles, segment="0")
    training = profiles.withColumn(
        "features", array_to_vector(F.expr(typed_array(scaled_features, "double")))
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments, seed=seed, tol=0.02, solver="row", predictionCol="segment"
    ).fit(training)
    return model.transform(training).drop("features")
