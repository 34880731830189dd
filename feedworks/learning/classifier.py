"""A Spark ML logistic regression risk model over token and numeric features."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.common import total
from feedworks.sources.files import join_uri
from feedworks.sources.scratch import materialize
from feedworks.sources.warehouse import Snapshot, Transaction

_NUM_HASH_FEATURES = 1 << 13
_RISK_BINS = 10_000


@dataclass(frozen=True)
class RiskModel:
    """A risk model stored under ``name``, with its feature columns.

    ``numbers`` lists log-scaled numeric columns. ``words`` names a token array column; it is
    feature-hashed, so out-of-vocabulary tokens need no special handling.
    """

    name: str
    numbers: Sequence[str]
    words: str | None = None

    def train(self, tx: Transaction, train_df: DataFrame) -> None:
        """Fit on the boolean ``label`` column and record the saved model's path in table ``name``.

        Numeric features are rounded to one decimal and identical examples are collapsed into
        weighted rows, so the optimizer iterates over distinct examples only. One all-zero example
        per class acts as a prior, so empty or single-class training data still yields a model.
        """
        feature_exprs = {name: F.round(name, 1) for name in self.numbers}
        zero_features = dict.fromkeys(self.numbers, F.lit(0.0))
        if self.words:
            feature_exprs[self.words] = F.sort_array(self.words)
            zero_features[self.words] = F.array().cast("array<string>")
        prior_df = (
            tx.spark.range(2, numPartitions=1).toDF("label").withColumns(zero_features)
        )
        examples_df = train_df.withColumns(feature_exprs).select(
            F.col("label").cast("bigint"), *feature_exprs
        )
        weighted_df = materialize(
            examples_df.unionByName(prior_df).groupBy(*prior_df.columns).count()
        )
        estimator = LogisticRegression(
            regParam=0.01, maxIter=25, tol=1e-4, weightCol="count"
        )
        model_path = join_uri("_models", f"{self.name}-{uuid.uuid4().hex[:16]}")
        estimator.fit(self._with_features(weighted_df)).save(
            join_uri(tx.location, model_path)
        )
        tx.replace(
            self.name,
            prior_df.filter("label = 0").select(F.lit(model_path).alias("folder")),
        )

    def score(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Add a ``risk`` column, from 0 to 1, using the model saved by `train`."""
        model_path = join_uri(
            snapshot.location, snapshot.read(self.name).first().folder
        )
        scored_df = LogisticRegressionModel.load(model_path).transform(
            self._with_features(df)
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("risk")
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        input_cols = list(self.numbers)
        if self.words:
            hashing_tf = HashingTF(
                numFeatures=_NUM_HASH_FEATURES, binary=True, outputCol="hashed"
            )
            df = hashing_tf.setInputCol(self.words).transform(df)
            input_cols = [*input_cols, "hashed"]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)


def compute_ranking_metrics(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the labeled row count, the positive row count and the ROC AUC.

    Risk scores are aggregated into a fixed number of bins, which bounds the window's input size.
    """
    histogram_df = (
        scored_df.dropna(subset=label_col)
        .groupBy(F.floor(F.col("risk") * _RISK_BINS).alias("step"))
        .agg(
            F.count_if(label_col).alias("yes"),
            F.count_if(~F.col(label_col)).alias("no"),
        )
    )
    negatives_below = F.sum("no").over(Window.orderBy("step")) - F.col("no") / 2
    return histogram_df.withColumn("outranked", negatives_below).agg(
        total(F.col("yes") + F.col("no")).alias("holdout_rows"),
        total("yes").alias("positive_rows"),
        F.try_divide(
            F.sum(F.col("yes") * F.col("outranked")),
            F.sum("yes").cast("double") * F.sum("no"),
        ).alias("area_under_roc"),
    )
