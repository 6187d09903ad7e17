"""Regress the target on features of a user's first conversation, for interpretation rather than prediction."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.encoders import (
    ARM_CODES,
    STANDARD_PATHS,
    WITH_VOICE,
    indicator,
)
from eventmill.plans.features.deduplicated import build_feature_table
from eventmill.sources.tables import read_app_events, create_small_dataframe


def ridge_coefficients(features: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of ``ln(num_convo)`` on rows with conversation index 0 and return its coefficients.

    All terms, including the intercept, get the same penalty and none is standardised. Every term is binary, so Spark
    aggregates the input to at most 2**13 feature patterns, whose counts and label sums give the closed-form solution.
    """
    terms = {
        "intercept": F.lit(1),
        **{path: F.col(path) for path in STANDARD_PATHS},
        "with_voice": indicator(F.col("valueabonbvoi") == ARM_CODES[WITH_VOICE]),
        "slow_start": indicator(F.col("hours_since_start") >= 1),
    }
    patterns = sorted(
        features.filter(F.col("conversationindexconsta") == 0)
        .groupBy(F.array(*terms.values()).alias("terms"))
        .agg(F.count("*").alias("rows"), F.sum(F.ln("num_convo")).alias("label_sum"))
        .collect()
    )
    design = np.array([pattern.terms for pattern in patterns], dtype=np.int64).reshape(
        -1, len(terms)
    )
    row_counts = np.array([pattern.rows for pattern in patterns], dtype=np.int64)
    gram = design.T @ (design * row_counts[:, None])
    moments = design.T @ np.array([pattern.label_sum for pattern in patterns])
    coefficients = np.linalg.solve(gram + penalty * np.eye(len(terms)), moments)
    return create_small_dataframe(
        features.sparkSession,
        [
            (term, coefficients[i], gram[i, i], row_counts.sum())
            for i, term in enumerate(terms)
        ],
        "term string, coefficient double, ones long, train_rows long",
    )


def fit_target_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how paths and the experiment arm are associated with a user's conversation count."""
    return ridge_coefficients(build_feature_table(read_app_events(spark, data_dir)))
