"""Linear models over movie rows.

Models are fitted with MLlib on the full training set. Predictions are plain column expressions, so
inference does not need to assemble feature vectors.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.text import split_distinct_values
from reeltally.operators.reuse import computed_once
from reeltally.schema import NUMERIC_COLUMNS

GENRE_HASH_BUCKETS = 256
RIDGE_PENALTY = 1e-3
TOLERANCE = 1e-8
UNLIMITED = 2**31 - 1

# Knots for a piecewise linear log-budget effect: budgets far outside this range are rarely in the usual unit.
BUDGET_KNOTS = (1e5, 1e8, 3e8, 1e9)


@dataclass(frozen=True)
class Features:
    """Model features: numeric expressions keyed by column name, plus hashed genres. Features are never null.

    Each row's features depend only on that row, so held-out data cannot leak into the model.
    """

    columns: dict[str, Column]

    @classmethod
    def without(cls, excluded: Collection[str]) -> Features:
        """Build features from the genres and all numeric columns not in ``excluded``.

        Numeric columns are log-transformed. Each also gets an indicator, so the model can learn
        the effect of a missing or zero value.
        """
        numeric_cols = [name for name in NUMERIC_COLUMNS if name not in excluded]
        columns = {
            f"_log_{name}": F.expr(f"ln(greatest({name}, 1))") for name in numeric_cols
        }
        columns |= {
            f"_has_{name}": F.expr(f"({name} > 0) <=> true") for name in numeric_cols
        }
        if "budget" in numeric_cols:
            columns |= {
                f"_above_{knot:.0f}": F.expr(f"ln(greatest(budget, {knot}D))")
                for knot in BUDGET_KNOTS
            }
        return cls(columns)

    def rows(self, movies: DataFrame, *keep_cols: str) -> DataFrame:
        """Select ``keep_cols`` and the feature columns for training or prediction.

        Inlining the features into downstream expressions would generate a method too large for the JVM to compile.
        """
        features = {**self.columns, "_genre_slots": _genre_slots()}
        return computed_once(
            movies.select(*keep_cols, *features.values()).toDF(*keep_cols, *features)
        )

    def estimate(self, df: DataFrame, label: Column, default: float | None) -> Column:
        """Fit a ridge regression in one pass and return the predicted ``label``, or ``default`` if ``df`` is empty."""
        return self._fit(
            GeneralizedLinearRegression(regParam=RIDGE_PENALTY), df, label, default
        )

    def probability(self, df: DataFrame, label: Column) -> Column:
        """Fit a logistic regression to convergence and return the probability that ``label`` is true."""
        estimator = LogisticRegression(
            regParam=RIDGE_PENALTY, tol=TOLERANCE, maxIter=UNLIMITED
        )
        return 1 / (1 + F.exp(-self._fit(estimator, df, label, default=0)))

    def _fit(
        self, estimator: Estimator, df: DataFrame, label: Column, default: float | None
    ) -> Column:
        if df.isEmpty():
            return F.lit(default).cast("double")
        numeric_vector = array_to_vector(
            F.expr(f"array({', '.join(f'double({name})' for name in self.columns)})")
        )
        train_df = df.select(
            numeric_vector,
            F.col("_genre_slots").cast("array<string>"),
            label.cast("double"),
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, range(GENRE_HASH_BUCKETS))), "slots", "genres"
        )
        assembler = VectorAssembler(
            inputCols=["numbers", "genres"], outputCol="features"
        )
        model = estimator.fit(
            assembler.transform(
                vectorizer.transform(train_df.toDF("numbers", "slots", "label"))
            )
        )

        weights = [f"{weight:.17g}D" for weight in model.coefficients.toArray()]
        numeric_terms = [
            f"{weight} * double({name})" for name, weight in zip(self.columns, weights)
        ]
        bucket_weight = f"array({', '.join(weights[-GENRE_HASH_BUCKETS:])})[slot]"
        genre_term = (
            f"aggregate(_genre_slots, 0D, (total, slot) -> total + {bucket_weight})"
        )
        return F.expr(" + ".join([*numeric_terms, genre_term])) + model.intercept


def _genre_slots() -> Column:
    """Hash each genre into two buckets, so genres that collide in one bucket remain distinguishable."""

    def hash_genre(genre: Column) -> Column:
        return F.array(
            *(
                F.pmod(F.hash(F.lit(seed), genre), F.lit(GENRE_HASH_BUCKETS))
                for seed in range(2)
            )
        )

    return F.coalesce(
        F.flatten(F.transform(split_distinct_values(F.lower("genres")), hash_genre)),
        F.array(),
    )
