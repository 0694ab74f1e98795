"""PRIME membership propensity scores based on shopping behaviour, used to target invitations."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    ln,
    log1p,
)

from flowtally.operators.logistic import fit_logistic, probability
from flowtally.paths import SharedPath
from flowtally.plans.invoices.records import HOME_DELIVERY
from flowtally.plans.loyalty.saved_model import SavedModel
from flowtally.sources.tables import read_table
from flowtally.workspace import materialize, new_workspace


@dataclass(frozen=True)
class PropensityModel(SavedModel):
    """Logistic regression model over ``features()``."""

    intercept: float
    weights: list[float]

    def score(self, profiles: DataFrame) -> DataFrame:
        """Add the membership ``probability`` for each card, including cards unseen in training."""
        terms = [
            weight * feature
            for weight, feature in zip(self.weights, features().values())
        ]
        return profiles.withColumn(
            "probability", probability(sum(terms, self.intercept))
        )


def features() -> dict[str, Column]:
    return {
        "log_purchases": ln("purchases"),
        "delivery_share": col("delivery_share"),
        "log_items": log1p("mean_items"),
    }


def card_profiles(invoices: DataFrame) -> DataFrame:
    """Aggregate purchase statistics per card and label whether it ever appeared as PRIME."""
    purchase_count = count("*")
    delivery_count = count_if(col("delivery_type") == HOME_DELIVERY)
    item_count = coalesce(array_size("invoice_line_items.item_qty"), lit(0))
    return (
        invoices.filter(col("customer_card_no").isNotNull())
        .groupBy("customer_card_no")
        .agg(
            (count_if(col("customer_type") == "PRIME") > 0).alias("is_prime"),
            purchase_count.alias("purchases"),
            (delivery_count / purchase_count).alias("delivery_share"),
            (F.sum(item_count) / purchase_count).alias("mean_items"),
        )
    )


def fit_propensity_model(profiles: DataFrame) -> PropensityModel:
    """Fit an L2-regularized logistic regression with an unpenalized intercept.

    The objective is the summed log loss plus half the sum of squared weights.
    """
    card_count, member_count = profiles.agg(count("*"), count_if("is_prime")).first()
    if member_count in (0, card_count):
        return PropensityModel(
            math.inf if member_count else -math.inf, [0.0] * len(features())
        )

    # Collapse cards with the same label and features into weighted examples to shrink the training set.
    feature_names = list(features())
    examples = (
        profiles.withColumns(features()).groupBy("is_prime", *feature_names).count()
    )
    coefficients = fit_logistic(
        materialize(examples, "card-examples"), "is_prime", feature_names, "count"
    )
    intercept, *weights = coefficients.tolist()
    return PropensityModel(intercept, weights)


def score_cards(invoices: DataFrame, model_file: SharedPath) -> DataFrame:
    """Score every card with the saved model, training it first if ``model_file`` does not exist."""
    profiles = materialize(card_profiles(invoices), "card-profiles")
    if not model_file.exists():
        fit_propensity_model(profiles).save(model_file)
    return PropensityModel.load(model_file).score(profiles)


def prime_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's profile and its probability of PRIME membership."""
    model_file = new_workspace(spark, "propensity") / "model.json"
    return score_cards(read_table(spark, data_dir, "invoices"), model_file)
