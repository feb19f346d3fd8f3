"""Model training and scoring jobs."""

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.models import forecasts
from wickline.models.anomalies import (
    extract_quote_features,
    score_quotes,
    build_stock_profiles,
)
from wickline.models.categories import compute_accuracy_metrics, predict_categories
from wickline.models.clusters import (
    cluster_centres,
    extract_stock_features,
    assign_clusters,
)
from wickline.plans.inputs import read_bars, read_traded_bars
from wickline.reporting import report
from wickline.session import checkpoint
from wickline.sources.warehouse import Warehouse

FIRST_SCORED_DATE = date(2024, 7, 1)


def _model(
    warehouse: Warehouse,
    name: str,
    fit: Callable[[], PipelineModel],
    use_saved_model: bool,
) -> PipelineModel:
    """Train and save a model and publish its path, or load the latest published model."""
    if use_saved_model:
        if (path := warehouse.progress(name)) is None:
            raise FileNotFoundError(f"no {name} has been saved in the output folder")
        return PipelineModel.load(path)
    model = fit()
    with warehouse.publish() as publication:
        publication.progress[name] = warehouse.new_path(name)
        model.save(publication.progress[name])
    return model


def next_day_rise(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    score_from: date = FIRST_SCORED_DATE,
    use_saved_model: bool = False,
) -> DataFrame:
    """Predict the probability that each stock's next close is higher.

    Uses candle, moving-average, oscillator and volume features. Trains on the bars before
    ``score_from``, saves the model and scores the remaining bars. Skips training if
    ``use_saved_model`` is set.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    examples = checkpoint(forecasts.build_rise_examples(read_traded_bars(warehouse)))
    train_set = forecasts.filter_labeled_before(examples, score_from)
    model = _model(
        warehouse,
        "rise_model",
        lambda: forecasts.fit_rise_model(train_set),
        use_saved_model,
    )
    scored = forecasts.predict_rise_probabilities(
        model, examples.filter(col("trade_date") >= score_from)
    )
    report("log loss", forecasts.compute_log_losses(scored, train_set))
    return scored


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    score_from: date = FIRST_SCORED_DATE,
    use_saved_model: bool = False,
) -> DataFrame:
    """Forecast each stock's next volume to help identify unusually high-volume days.

    Trains on the bars before ``score_from``, saves the model and scores the remaining bars. Skips
    training if ``use_saved_model`` is set.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    examples = checkpoint(forecasts.build_volume_examples(read_bars(warehouse)))
    train_set = forecasts.filter_labeled_before(examples, score_from)
    model = _model(
        warehouse,
        "volume_model",
        lambda: forecasts.fit_volume_model(train_set),
        use_saved_model,
    )
    scored = forecasts.forecast_volumes(
        model, examples.filter(col("trade_date") >= score_from)
    )
    report("mean squared log error", forecasts.compute_mean_squared_log_errors(scored))
    return scored.drop("volume")


def stock_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    clusters: int = 5,
) -> DataFrame:
    """Cluster stocks by price level, liquidity and daily range to tune screens per cluster.

    Publishes each cluster's centre and size as ``cluster_centres``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    clustered = assign_clusters(extract_stock_features(read_bars(warehouse)), clusters)
    with warehouse.publish() as publication:
        centres = publication.replace("cluster_centres", cluster_centres(clustered))
    report("cluster", centres.orderBy("cluster_id"))
    return clustered


def category_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stock categories from price movements to fill missing labels and flag suspect ones.

    A prediction never uses the stock's own label, so the reported accuracy is a held-out estimate.
    """
    warehouse = Warehouse(spark, data_dir)
    predictions = checkpoint(
        predict_categories(read_traded_bars(warehouse), warehouse.read("stock_list"))
    )
    report("accuracy", compute_accuracy_metrics(predictions))
    return predictions


def quote_anomalies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build an intraday baseline for each stock and score every quote for possible feed errors.

    ``symptom`` is null for a normal quote, otherwise price_slip, outside_range, frozen or rewound
    (older than the previous quote). Publishes the baselines as ``quote_profiles``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    features = extract_quote_features(warehouse.documents("quote_polls"))
    with warehouse.publish() as publication:
        profiles = publication.replace("quote_profiles", build_stock_profiles(features))
    scored = checkpoint(score_quotes(features, profiles))
    report("quotes", scored.groupBy("symptom").count())
    return scored
