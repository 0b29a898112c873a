"""Training, scoring, evaluation and persistence of logistic regression risk models."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from studiolake.session import create_report_df
from studiolake.sources.folders import checkpoint
from studiolake.sources.store import TableStore

_STORED_SCHEMA = (
    "test_rows bigint, test_positives bigint, area_under_roc double, squared_error double, "
    "baseline_squared_error double, base_rate double, intercept double, "
    "terms array<struct<name string, expression string, mean double, deviation double, "
    "weight double>>"
)


class EvaluationMetrics(NamedTuple):
    """Model metrics on a held-out test set. Undefined metrics are ``None``.

    Attributes:
        area_under_roc: The probability that a positive row is ranked above a negative one.
        squared_error: The mean squared error of the predicted probabilities (Brier score).
        baseline_squared_error: The Brier score of always predicting the training base rate.
    """

    test_rows: int
    test_positives: int
    area_under_roc: float | None
    squared_error: float | None
    baseline_squared_error: float | None


class Term(NamedTuple):
    """A model feature: its SQL expression, training mean and standard deviation, and weight."""

    name: str
    expression: str
    mean: float
    deviation: float
    weight: float = 0.0

    def standardised(self, value: Column) -> Column:
        """Return the z-score of ``value``, imputing nulls with the mean."""
        return coalesce((value - self.mean) / self.deviation, lit(0.0))

    def contribution(self) -> Column:
        """Return the feature's contribution to a row's log odds."""
        return self.standardised(expr(self.expression).cast("double")) * self.weight


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression model.

    If it could not be fitted, ``intercept`` is ``None`` and it predicts ``base_rate``. Training
    uses Spark ML; scoring is a plain column expression, so it also works on streaming DataFrames.
    """

    base_rate: float
    intercept: float | None = None
    terms: tuple[Term, ...] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        feature_exprs: Mapping[str, str],
        penalty: float,
        tolerance: float = 1e-4,
    ) -> "RiskModel":
        """Minimise the mean log loss plus ``penalty / 2`` times the sum of squared weights.

        ``label_col`` names a boolean column and ``feature_exprs`` maps feature names to numeric
        SQL expressions. Features are standardised, and constant features are dropped. Identical
        rows are aggregated into one row weighted by their count, so with rounded features the
        cost per iteration does not grow with the data.
        """
        feature_cols = [
            expr(sql).cast("double").alias(name) for name, sql in feature_exprs.items()
        ]
        weighted_df = checkpoint(
            train_df.groupBy(
                col(label_col).cast("int").alias("label"), *feature_cols
            ).count()
        )
        base_rate, terms = _base_rate_and_terms(weighted_df, feature_exprs)
        if base_rate in (0, 1):
            return cls(base_rate)
        if not terms:
            return cls(base_rate, math.log(base_rate / (1 - base_rate)))
        features = array_to_vector(array(*[t.standardised(col(t.name)) for t in terms]))
        model = LogisticRegression(
            weightCol="count", regParam=penalty, tol=tolerance, standardization=False
        ).fit(weighted_df.withColumn("features", features))
        term_weights = zip(terms, model.coefficients.toArray().tolist(), strict=True)
        return cls(
            base_rate,
            model.intercept,
            tuple(t._replace(weight=w) for t, w in term_weights),
        )

    def probability(self) -> Column:
        """Return the positive-class probability. Requires the columns that the features reference."""
        if self.intercept is None:
            return lit(self.base_rate)
        margin = sum((term.contribution() for term in self.terms), lit(self.intercept))
        return 1 / (1 + exp(-margin))

    def evaluate(self, test_df: DataFrame, label_col: str) -> EvaluationMetrics:
        """Evaluate the model on held-out data."""
        prediction, label = col("risk"), col("label")
        scored_df = test_df.select(
            self.probability(), col(label_col).cast("double")
        ).toDF("risk", "label")
        row_count, positive_count, mse, baseline_mse = scored_df.agg(
            count("*"),
            count_if(label == 1),
            avg((label - prediction) ** 2),
            avg((label - self.base_rate) ** 2),
        ).first()
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
        auc = evaluator.evaluate(scored_df) if 0 < positive_count < row_count else None
        return EvaluationMetrics(row_count, positive_count, auc, mse, baseline_mse)

    def save(self, store: TableStore, table: str, metrics: EvaluationMetrics) -> None:
        """Overwrite ``table`` with a single row containing this model and its metrics."""
        terms = [term._asdict() for term in self.terms]
        row = (*metrics, self.base_rate, self.intercept, terms)
        store.replace(table, create_report_df(store.spark, [row], _STORED_SCHEMA))

    @classmethod
    def load(cls, store: TableStore, table: str) -> "RiskModel":
        """Load the model most recently saved to ``table``."""
        row = store.read(table).first()
        return cls(
            row.base_rate, row.intercept, tuple(Term(*term) for term in row.terms)
        )


def _base_rate_and_terms(
    weighted_df: DataFrame, feature_exprs: Mapping[str, str]
) -> tuple[float, list[Term]]:
    """Compute the base rate and each non-constant feature's mean and sample standard deviation."""
    weight = col("count")

    def summarise_column(name: str) -> Column:
        mean = F.sum(weight * col(name)) / F.sum(when(isnotnull(name), weight))
        return struct(
            mean.alias("mean"), (F.min(name) < F.max(name)).alias("varies")
        ).alias(name)

    stats = weighted_df.agg(*map(summarise_column, ["label", *feature_exprs])).first()
    means = {name: stats[name].mean for name in feature_exprs if stats[name].varies}
    # Mean-imputed rows add nothing to the sum of squares, but are included in the row count.
    row_count, *sums_of_squares = weighted_df.agg(
        F.sum(weight),
        *[F.sum(weight * (col(name) - mean) ** 2) for name, mean in means.items()]
    ).first()
    return stats.label.mean or 0.0, [
        Term(
            name, feature_exprs[name], mean, math.sqrt(sum_of_squares / (row_count - 1))
        )
        for (name, mean), sum_of_squares in zip(
            means.items(), sums_of_squares, strict=True
        )
    ]
