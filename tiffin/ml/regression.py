"""Persisted regression models that support high-cardinality categorical features."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import zero_if_null
from tiffin.ml.store import ModelStore
from tiffin.operators.joins import look_up
from tiffin.operators.rows import single_row
from tiffin.session import map_concurrently
from tiffin.sources.scratch import materialize, scratch_scope
from tiffin.sources.warehouse import Warehouse

_RIDGE_PENALTY = 1e-5


@dataclass(frozen=True)
class Regression:
    """A linear or logistic regression on numeric features and target-encoded ids and categories.

    An id is encoded as the deviation of its mean training label from the global mean, smoothed towards 0. Null and
    unseen ids are encoded as 0. Encodings are tables joined to the input, so no data that grows with the number of
    customers passes through a single machine, and the regression has only a few coefficients.

    Attributes:
        name: The name under which the model is saved.
        family: ``gaussian`` or ``binomial``.
        prior_labels: Two plausible labels, each added as a pseudo-observation with all-zero features. They keep the
            fit well defined when the training set is empty or constant.
        numbers: SQL expressions for the numeric features, which must never be null.
        track_records: The columns to target-encode, each mapped to its smoothing weight (a pseudo-count of rows at
            the global mean).
    """

    name: str
    family: str
    prior_labels: tuple[float, float]
    numbers: tuple[str, ...] = ()
    track_records: Mapping[str, int] = field(default_factory=dict)

    def fit(self, warehouse: Warehouse, train_df: DataFrame, label: Column) -> None:
        """Fit the model and save it to the warehouse."""
        spark = warehouse.spark
        store = ModelStore(warehouse, self.name)
        path = store.new_path()
        with scratch_scope():
            columns = [
                label.cast("double").alias("label"),
                self._numbers(),
                *self.track_records,
            ]
            df = materialize(train_df.select(*columns))
            global_mean = df.agg(F.avg("label")).first()[0] or 0.0
            residual = F.col("label") - global_mean

            def write_encoding_table(key: str) -> None:
                aggregates = [
                    F.sum(residual).alias(f"{key}_excess"),
                    F.count("*").alias(f"{key}_rows"),
                ]
                df.dropna(subset=key).groupBy(key).agg(*aggregates).write.parquet(
                    f"{path}/{key}"
                )

            map_concurrently(spark, write_encoding_table, self.track_records)
            # Leave-one-out encoding: exclude each row's own label to avoid overfitting through target leakage.
            encoded = self._with_records(df, path).select(
                "label", self._features(residual, 1).alias("features")
            )
            zero_features = F.array_repeat(
                F.lit(0.0), len(self.numbers) + len(self.track_records)
            )
            prior = single_row(
                spark,
                label=F.explode(F.lit(list(self.prior_labels))),
                features=zero_features,
            )
            vectors = materialize(encoded.unionByName(prior)).withColumn(
                "features", array_to_vector("features")
            )
            GeneralizedLinearRegression(
                family=self.family, regParam=_RIDGE_PENALTY
            ).fit(vectors).save(f"{path}/regression")
        store.publish(path=path)

    def predict(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column using the saved model. For a binomial model, it is a probability."""
        path = ModelStore(warehouse, self.name).current()["path"]
        enriched = self._with_records(df.select("*", self._numbers()), path)
        vectors = enriched.withColumn(
            "features", array_to_vector(self._features(F.lit(0.0), 0))
        )
        model = GeneralizedLinearRegressionModel.load(f"{path}/regression")
        return model.transform(vectors).selectExpr(*df.columns, "prediction")

    def _numbers(self) -> Column:
        return F.expr(
            f"CAST(array({', '.join(self.numbers)}) AS array<double>) AS numbers"
        )

    def _with_records(self, df: DataFrame, path: str) -> DataFrame:
        spark, dtypes = df.sparkSession, dict(df.dtypes)
        encoding_tables = {
            key: spark.read.schema(
                f"{key} {dtypes[key]}, {key}_excess double, {key}_rows long"
            ).parquet(f"{path}/{key}")
            for key in self.track_records
        }
        return look_up(df, encoding_tables)

    def _features(self, own_residual: Column, own_count: int) -> Column:
        encodings = [
            zero_if_null(
                (F.col(f"{key}_excess") - own_residual)
                / (F.col(f"{key}_rows") + (smoothing - own_count))
            )
            for key, smoothing in self.track_records.items()
        ]
        return F.concat("numbers", F.array(*encodings))
