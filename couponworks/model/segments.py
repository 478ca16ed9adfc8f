"""K-means segmentation of merchants by their consumption class shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponworks.functions.consumption import CLASS_COUNTS, CLASSES
from couponworks.functions.text import is_present
from couponworks.model.examples import SEED
from couponworks.operators.merchants import filter_active_merchants, total_count
from couponworks.workspace import materialize

SHARE_COLUMNS = tuple(f"{name}_share" for name in CLASSES)

# Centroid initialization mode for each attempt. Random initialization always picks distinct points.
_INIT_MODES = ("k-means||",) + ("random",) * 9


def merchant_segments(
    merchants_df: DataFrame, num_segments: int = 4, seed: int = SEED
) -> DataFrame:
    """Return each active merchant with its three class shares and its ``segment``.

    Segments are numbered from 0 by ascending share of unused coupons. Most merchants are small and
    have the same few share vectors, so k-means runs on the distinct vectors, weighted by merchant
    count.
    """
    total = total_count()
    shares_df = materialize(
        filter_active_merchants(merchants_df.filter(is_present("merchant_id"))).select(
            "merchant_id",
            *(
                (F.col(count) / total).alias(share)
                for count, share in zip(CLASS_COUNTS, SHARE_COLUMNS)
            ),
        )
    )
    share_counts_df = shares_df.groupBy(*SHARE_COLUMNS).agg(
        F.count("*").alias("merchants")
    )
    centroids = _fit_centroids(
        materialize(share_counts_df.sortWithinPartitions(*SHARE_COLUMNS)),
        num_segments,
        seed,
    )
    return shares_df.withColumn("segment", _nearest_centroid_index(centroids))


def _fit_centroids(
    share_counts_df: DataFrame, k: int, seed: int
) -> list[tuple[float, ...]]:
    """Return up to ``k`` sorted centroids, retrying if k-means leaves a cluster empty."""
    first_rows = share_counts_df.select(*SHARE_COLUMNS).take(k + 1)
    if len(first_rows) <= k:
        return sorted(map(tuple, first_rows))
    features_df = share_counts_df.select(
        array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"), "merchants"
    )
    for attempt, init_mode in enumerate(_INIT_MODES):
        k_means = KMeans(
            k=k,
            weightCol="merchants",
            initMode=init_mode,
            maxIter=300,
            seed=seed + attempt,
        )
        centroids = sorted(
            tuple(centroid.tolist())
            for centroid in k_means.fit(features_df).clusterCenters()
        )
        if (
            share_counts_df.select(_nearest_centroid_index(centroids))
            .distinct()
            .count()
            == k
        ):
            return centroids
    raise RuntimeError(
        f"K-means left a segment empty in each of {len(_INIT_MODES)} attempts"
    )


def _nearest_centroid_index(centroids: list[tuple[float, ...]]) -> Column:
    """Return the zero-based index of the centroid nearest to a row's share vector."""
    squared_distances = F.array(
        *(
            sum(
                F.pow(F.col(share) - value, 2)
                for share, value in zip(SHARE_COLUMNS, centroid)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")
