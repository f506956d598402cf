"""Jobs that compute provider features and prepare model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.domain import SEED
from claimrisk.functions.sql import assign
from claimrisk.operators import categories, features, sketches
from claimrisk.operators.learning import inputs
from claimrisk.plans.network import network_features
from claimrisk.runtime.scratch import resolve_output_folder
from claimrisk.schemas import require_columns
from claimrisk.sources.reports import publish_bundle, read_part
from claimrisk.sources.tables import load, load_all


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts, amounts, distinct patients and units per billing provider."""
    return features.compute_claim_features(
        load(spark, data_dir, "claims"), features.volume()
    )


def code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each billing provider's share of claims per therapy code."""
    return features.compute_claim_features(
        load(spark, data_dir, "claims"), features.code_mix_feature_group()
    )


def billing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upcoding and phantom billing indicators.

    These are the high-reimbursement code ratio, the billed-to-allowed ratio and claims per patient.
    """
    return features.compute_claim_features(
        load(spark, data_dir, "claims"), features.billing_feature_group()
    )


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's weekend ratio, school-hours ratio and monthly billing entropy."""
    return features.compute_claim_features(
        load(spark, data_dir, "claims"), features.temporal_feature_group()
    )


def geographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's out-of-state claim ratio and number of distinct patient states."""
    return features.compute_claim_features(
        load(spark, data_dir, "claims"), features.geographic_feature_group()
    )


def benfords_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each provider's billed amounts deviate from Benford's law, a sign of fabricated amounts."""
    return features.compute_claim_features(
        load(spark, data_dir, "claims"), features.benford_feature_group()
    )


def approx_patient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's distinct patient count and claims per patient in bounded memory."""
    return sketches.estimate_patient_reach(load(spark, data_dir, "claims"))


def top_markup_providers(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top providers by billed-to-allowed ratio, with volume, weekend ratio and Benford deviation."""
    return features.get_top_markup_providers(
        *load_all(spark, data_dir, "providers", "claims"), limit
    )


def provider_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    with_network: bool = False,
) -> DataFrame:
    """Publish the training table to ``features``, with each provider's label and 32 model inputs.

    ``with_network`` adds graph features for analysis only; the models never use them.
    """
    providers_df, claims_df = load_all(spark, data_dir, "providers", "claims")
    require_columns(providers_df, features.LABEL_COLUMNS, "providers")
    features_df = features.build_provider_features(providers_df, claims_df)
    if with_network:
        features_df = features_df.join(network_features(spark, data_dir), "provider_id")
    bundle = publish_bundle(
        resolve_output_folder(spark, out_dir, "features"),
        {"providers": features_df},
        "parquet",
    )
    return read_part(spark, bundle, "providers")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's credential and entity type with the label-encoded values used by the models."""
    providers_df = load(spark, data_dir, "providers")
    encoded_df = categories.encode(
        providers_df, categories.category_codes(providers_df)
    )
    return encoded_df.select(
        "provider_id",
        "credential",
        "credential_encoded",
        "entity_type",
        "entity_type_encoded",
    )


def standardized_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs as z-scores with a 0/1 label, for scale-sensitive algorithms."""
    scaled_df = inputs.standardize(
        provider_features(spark, data_dir), features.MODEL_INPUTS
    )
    return scaled_df.selectExpr(
        "provider_id", "int(is_fraud) AS fraud_label", *features.MODEL_INPUTS
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-provider training weights that balance the minority fraud class against the majority class."""
    labels_df = _load_labels(spark, data_dir)
    balance = inputs.ClassBalance.of(labels_df, "is_fraud")
    return assign(
        labels_df,
        boosted_weight=balance.raise_positives(),
        forest_weight=balance.equal_halves(),
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign each provider to a cross-validation fold, stratified by fraud label."""
    return inputs.with_folds(_load_labels(spark, data_dir), "is_fraud", folds, seed)


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "providers").select("provider_id", "is_fraud")
