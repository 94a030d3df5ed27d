"""Linear models fitted with MLlib and stored in a lake table, one weight per row.

In this format a model can be replaced atomically, queried with SQL, and evaluated as a native
column expression inside the JVM.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from emberline.errors import ConvergenceError
from emberline.operators.columns import single_row_dataframe
from emberline.sources.table import Table

Features = Mapping[str, Column]


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and a weight for each named feature."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, features: Features, label: Column
    ) -> Self:
        """Fit an MLlib linear estimator. Raise `ConvergenceError` if a GLM reaches `maxIter`."""
        vectors = array_to_vector(array(*features.values()))
        train_df = df.select(
            vectors.alias("features"), label.cast("double").alias("label")
        )
        try:
            model = estimator.fit(train_df.persist())
        finally:
            train_df.unpersist()
        is_glm = isinstance(model, GeneralizedLinearRegressionModel)
        if is_glm and model.summary.numIterations >= model.getMaxIter():
            raise ConvergenceError(
                f"the weights still move after {model.getMaxIter()} steps"
            )
        return cls(
            float(model.intercept), dict(zip(features, map(float, model.coefficients)))
        )

    @classmethod
    def load(cls, table: Table) -> Self:
        """Load a model written by `save`."""
        weights = dict(table.read().collect())
        return cls(weights.pop("intercept"), weights)

    def save(self, table: Table) -> None:
        """Overwrite the table with this model's intercept and weights."""
        terms = single_row_dataframe(
            table.spark, intercept=self.intercept, **self.weights
        )
        table.replace(terms.unpivot([], terms.columns, "term", "weight"))

    def predict(self, features: Features) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (weight * features[name] for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))
