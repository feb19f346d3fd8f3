"""Cluster stocks by price level, liquidity and daily range."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit, log, stddev_pop

from wickline.operators.candles import is_close_in_range
from wickline.session import checkpoint

FEATURE_COLUMNS = ("log_price", "log_volume", "mean_range")
MIN_BARS = 20

_SEED = 7
_MAX_ITERATIONS = 100

# Training stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def extract_stock_features(bars: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Compute clustering features for each stock with at least ``min_bars`` valid current bars."""
    return (
        bars.filter(is_close_in_range() & (col("volume") > 0))
        .groupBy("stock_code")
        .agg(
            count("*").alias("bars"),
            avg(log("close_price")).alias("log_price"),
            avg(log("volume")).alias("log_volume"),
            avg(expr("(high_price - low_price) / close_price")).alias("mean_range"),
        )
        .filter(col("bars") >= min_bars)
        .drop("bars")
    )


def _standardize_varying_features(stocks: DataFrame) -> list[Column]:
    """Return the features as z-scores, skipping any that are constant up to rounding error."""
    stats = stocks.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        if stddev and stddev > 1e-12 * abs(mean)
    ]


def assign_clusters(features: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the standardised features."""
    stocks = checkpoint(features)
    scaled_features = _standardize_varying_features(stocks)
    if not scaled_features:
        return stocks.withColumn("cluster_id", lit(0))
    feature_vectors = stocks.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # With one init step per cluster, even one outlier among identical stocks gets its own centroid.
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        seed=_SEED,
        predictionCol="cluster_id",
    )
    return kmeans.fit(feature_vectors).transform(feature_vectors).drop("features")


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and unscaled feature means."""
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("stocks"), *(avg(name).alias(name) for name in FEATURE_COLUMNS)
    )
