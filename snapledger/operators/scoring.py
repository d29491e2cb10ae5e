"""Train a binary classifier on 75% of voters, score all voters, and evaluate it on the held-out 25%."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from snapledger.sources.scratch import stage

_NUM_HASHED_FEATURES = 2**12
# L2 penalty per coefficient, relative to the summed log loss, so its effect shrinks as the data grows.
_REGULARIZATION_STRENGTH = 5.0
_SCORE_BINS = 10_000


def score_voters(
    examples: DataFrame, label_column: str, features: Sequence[str]
) -> DataFrame:
    """Return ``ncid``, ``fold``, the boolean label and its predicted probability ``score`` for each example.

    The fold depends only on the ncid, so the train/test split is stable across runs. String features are
    categorical, numeric features should be roughly unit scale, and null features are ignored.
    """
    examples = stage(
        examples.withColumn("fold", expr("if(md5(ncid) < '4', 'test', 'train')"))
    )
    # Aggregate identical examples into weighted rows, so each training iteration reads far less than the voter roll.
    weighted_train = (
        examples.filter("fold = 'train'").groupBy(*features, label_column).count()
    )
    weighted_train = stage(weighted_train.sortWithinPartitions(*features, label_column))
    total, positives = weighted_train.selectExpr(
        "nvl(sum(count), 0)", f"nvl(sum(count * int({label_column})), 0)"
    ).first()
    if positives in (0, total):
        return examples.select(
            "ncid",
            "fold",
            label_column,
            lit((positives + 1) / (total + 2)).alias("score"),
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION_STRENGTH / total,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = estimator.fit(
        hasher.transform(
            weighted_train.withColumn("label", col(label_column).cast("double"))
        )
    )
    score = vector_to_array(col("probability"))[1]
    return stage(
        model.transform(hasher.transform(examples)).select(
            "ncid", "fold", label_column, score.alias("score")
        )
    )


def evaluate_test_fold(scores: DataFrame, label_column: str) -> DataFrame:
    """Compute ``voters``, ``positives``, ``brier_score`` and ``auc`` (area under the ROC curve) on the test fold."""
    bins = (
        scores.filter("fold = 'test'")
        .groupBy("fold", expr(f"floor(score * {_SCORE_BINS}) AS bin"))
        .agg(
            expr(f"count_if({label_column}) AS yes"),
            expr(f"count_if(NOT {label_column}) AS no"),
            expr(f"sum(pow(score - int({label_column}), 2)) AS error"),
        )
    )
    cumulative = bins.withColumn(
        "no_so_far", F.sum("no").over(Window.partitionBy("fold").orderBy("bin"))
    )
    return cumulative.selectExpr(
        "nvl(sum(yes + no), 0) AS voters",
        "nvl(sum(yes), 0) AS positives",
        "sum(error) / sum(yes + no) AS brier_score",
        "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no)) AS auc",
    )
