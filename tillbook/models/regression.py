"""Ridge regression from Gram matrices that Spark aggregates in a single pass.

Only a few dozen sums per fold are collected to the driver. The matrices are additive, so the same
pass yields every leave-one-fold-out model. With no training data, a model falls back to its prior.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Regularization strength: the weight of the prior, as an equivalent number of rows.
PRIOR_ROWS = 3.0


def compute_gram_matrices(
    df: DataFrame, features: Sequence[str], label: str, weight: Column, fold: Column
) -> dict[int, np.ndarray]:
    """Compute the weighted Gram matrix of the features and label for each fold."""
    columns = [*features, label]
    upper_indices = np.triu_indices(len(columns))
    product_sums = (
        F.sum(weight * col(columns[i]) * col(columns[j]))
        for i, j in zip(*upper_indices, strict=True)
    )
    matrices = {}
    for fold_id, *values in df.groupBy(fold.alias("fold")).agg(*product_sums).collect():
        matrix = np.zeros((len(columns), len(columns)))
        matrix[upper_indices] = matrix.T[upper_indices] = values
        matrices[fold_id] = matrix
    return dict(sorted(matrices.items()))


def fit_ridge(
    gram_matrices: Iterable[np.ndarray], prior: Sequence[float]
) -> list[float]:
    """Fit coefficients from per-fold Gram matrices, regularized towards `prior`."""
    num_features = len(prior)
    combined = sum(gram_matrices, np.zeros((num_features + 1, num_features + 1)))
    gram = combined[:num_features, :num_features] + PRIOR_ROWS * np.eye(num_features)
    target = combined[:num_features, num_features] + PRIOR_ROWS * np.asarray(prior)
    return np.linalg.lstsq(gram, target, rcond=None)[0].tolist()
