"""Segment loyalty cards by recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    unix_date,
)

from flowtally.functions.times import epoch_millis_to_date
from flowtally.paths import SharedPath
from flowtally.plans.loyalty.saved_model import SavedModel
from flowtally.sources.tables import read_table
from flowtally.workspace import materialize, new_workspace

RFM_FEATURES = ("purchases", "spend", "recency_days")

# K-means stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class SegmentModel(SavedModel):
    """Scaling parameters for the log-transformed ``RFM_FEATURES``, and the centroids on that scale."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return the standardised log features. A feature with zero variance maps to 0."""
        return [
            (log1p(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(RFM_FEATURES, self.means, self.deviations)
        ]

    def assign(self, cards: DataFrame) -> DataFrame:
        """Add the ``segment`` of the nearest centroid, including for cards not seen in training."""
        features = self.point()
        distances = [
            sum(
                (feature - centroid_value) ** 2
                for feature, centroid_value in zip(features, centroid)
            )
            for centroid in self.centres
        ]
        nearest = array_position("distances", array_min("distances")) - 1
        with_distances = cards.withColumn("distances", array(*distances))
        return with_distances.select(
            *cards.columns, nearest.cast("int").alias("segment")
        )


def card_habits(invoices: DataFrame) -> DataFrame:
    """Compute ``RFM_FEATURES`` per card, excluding refunds. Recency is relative to the latest sale overall."""
    sale_date = epoch_millis_to_date(col("created_time")).alias("sale_date")
    totals = (
        invoices.filter(col("total_amount") > 0)
        .select("customer_card_no", sale_date, "total_amount")
        .dropna()
        .groupBy("customer_card_no")
        .agg(
            count("*").alias("purchases"),
            F.sum("total_amount").alias("spend"),
            F.max("sale_date").alias("last_date"),
        )
    )
    cards = materialize(totals, "card-habits")
    last_sale_day = lit(cards.agg(F.max(unix_date("last_date"))).first()[0])
    return cards.withColumn(
        "recency_days", last_sale_day - unix_date("last_date")
    ).drop("last_date")


def fit_segment_model(
    cards: DataFrame, num_segments: int = 5, seed: int = 1
) -> SegmentModel:
    """Standardise the log-transformed RFM features and cluster the cards with k-means."""
    means, stddevs = cards.agg(
        array(*[avg(log1p(feature)) for feature in RFM_FEATURES]),
        array(*[stddev_pop(log1p(feature)) for feature in RFM_FEATURES]),
    ).first()
    single_segment_model = SegmentModel(
        means, stddevs, centres=[[0.0] * len(RFM_FEATURES)]
    )
    if not any(stddevs):
        return single_segment_model
    features_df = cards.select(
        array_to_vector(array(*single_segment_model.point())).alias("features")
    )
    kmeans_model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=_CONVERGENCE_TOLERANCE
    ).fit(features_df)
    centroids = sorted(centroid.tolist() for centroid in kmeans_model.clusterCenters())
    return replace(single_segment_model, centres=centroids)


def segment_cards(invoices: DataFrame, model_file: SharedPath) -> DataFrame:
    """Assign each card a segment using the saved model, fitting it first if the file is missing."""
    cards = card_habits(invoices)
    if not model_file.exists():
        fit_segment_model(cards).save(model_file)
    return SegmentModel.load(model_file).assign(cards)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's RFM features and its assignment to one of five segments."""
    model_file = new_workspace(spark, "segments") / "model.json"
    return segment_cards(read_table(spark, data_dir, "invoices"), model_file)
