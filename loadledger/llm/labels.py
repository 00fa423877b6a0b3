"""Training set sampling and score calibration for document classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, first, lit, xxhash64

from loadledger.llm.rows import bounded_sample
from loadledger.llm.text import null_to_empty, text_key
from loadledger.workspace import materialize

_NEWTON_STEPS = 100


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``text``, ``label`` and a random ``draw``.

    Documents are sampled by a hash of their id. Labels other than 0 and 1 are ignored. Texts are
    deduplicated, and those with conflicting labels are dropped.
    """
    labels_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    sampled_df = bounded_sample(valid_df, max_rows, xxhash64(lit(seed), "doc_id"))
    return materialize(
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(sampled_df.distinct()), "doc_id")
        .groupBy(text_key("text"))
        .agg(first("text").alias("text"), avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .select(
            "text", col("label").cast("int"), xxhash64(lit(seed), "text").alias("draw")
        )
    )


@dataclass(frozen=True)
class Calibration:
    """A logistic regression model that maps a few features to the probability of label 1."""

    bias: float
    weights: tuple[float, ...]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row of ``features``."""
        return np.exp(-np.logaddexp(0, -self.bias - features @ np.array(self.weights)))

    def refit(
        self, features: np.ndarray, labels: np.ndarray, pull: float
    ) -> "Calibration":
        """Return the MAP fit to these examples, with a Gaussian prior centred on this model.

        ``pull`` is the prior's precision (L2 regularisation strength). It keeps the coefficients
        finite when the classes are separable, and unchanged where the data is uninformative.
        """
        prior = np.array([self.bias, *self.weights])
        design_matrix = np.column_stack(
            [np.ones(len(labels)), features.reshape(-1, len(self.weights))]
        )

        def loss(coefs: np.ndarray) -> float:
            logits = design_matrix @ coefs
            log_loss = (np.logaddexp(0, logits) - labels * logits).sum()
            return log_loss + pull / 2 * ((coefs - prior) ** 2).sum()

        coefs = prior
        for _ in range(_NEWTON_STEPS):
            probs = np.exp(-np.logaddexp(0, -design_matrix @ coefs))
            gradient = design_matrix.T @ (probs - labels) + pull * (coefs - prior)
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + pull * np.eye(len(coefs))
            step = np.linalg.solve(hessian, gradient)
            if np.abs(step).max() < 1e-7:
                break
            coefs = min(
                (coefs - step / 2**halvings for halvings in range(12)), key=loss
            )
        return Calibration(float(coefs[0]), tuple(coefs[1:].tolist()))
