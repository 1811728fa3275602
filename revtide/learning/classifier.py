"""Logistic regression for risk scoring."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.storage.scratch import cached, materialize

# Gaussian prior precision per coefficient. Regularises rare categories, less so as data grows.
PRIOR_PRECISION = 1.0
# Round to the nearest 1/32 so that similar examples aggregate into one weighted row.
NUMERIC_FEATURE_SQL = "coalesce(rint(DOUBLE({}) * 32) / 32, 0)"
# Spark's encoders do not accept nulls or empty strings as categories.
CATEGORICAL_FEATURE_SQL = "coalesce('=' || STRING({}), '?')"


def predict_probability(
    df: DataFrame,
    keep_cols: Sequence[str],
    numeric_exprs: Mapping[str, str],
    categorical_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Train on rows with a boolean ``outcome`` and score the rows where it is null.

    ``numeric_exprs`` and ``categorical_exprs`` map feature names to SQL expressions. Null numeric
    values are imputed as 0. Returns ``keep_cols`` and ``probability``. Uses iteratively reweighted
    least squares, which needs a few passes over the data where gradient descent would need dozens.
    """
    categorical_exprs = categorical_exprs or {}
    exprs = {
        name: NUMERIC_FEATURE_SQL.format(sql) for name, sql in numeric_exprs.items()
    }
    exprs |= {
        name: CATEGORICAL_FEATURE_SQL.format(sql)
        for name, sql in categorical_exprs.items()
    }
    features_df = materialize(
        df.selectExpr(
            *keep_cols, "outcome", *(f"{sql} AS {name}" for name, sql in exprs.items())
        )
    )
    counts_df = materialize(
        features_df.filter("outcome IS NOT NULL")
        .groupBy(*exprs)
        .agg(F.expr("count(*) AS size"), F.expr("count_if(outcome) AS positives"))
    )
    unlabelled_df = features_df.filter("outcome IS NULL")
    total, positives = (
        n or 0 for n in counts_df.agg(F.sum("size"), F.sum("positives")).first()
    )
    if positives in (0, total):
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        return unlabelled_df.select(
            *keep_cols, F.lit((positives + 1) / (total + 2)).alias("probability")
        )

    # Spark scales the penalty by the total example weight during fitting; this approximates it.
    total_weight = positives * (total - positives) / total
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="size",
        regParam=PRIOR_PRECISION / total_weight,
        tol=1e-3,
    )
    encoder = _build_feature_pipeline(list(numeric_exprs), list(categorical_exprs)).fit(
        counts_df
    )
    train_df = encoder.transform(counts_df).selectExpr(
        "positives / size AS label", "size", "features"
    )
    with cached(train_df):
        model = regression.fit(train_df)
    scored_df = model.transform(encoder.transform(unlabelled_df))
    return scored_df.select(*keep_cols, F.col("prediction").alias("probability"))


def _build_feature_pipeline(
    numeric_cols: list[str], categorical_cols: list[str]
) -> Pipeline:
    """Build a pipeline that assembles ``features``. Unseen categories encode as all zeros."""
    index_cols = [f"{name}_index" for name in categorical_cols]
    one_hot_cols = [f"{name}_indicators" for name in categorical_cols]
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    )
    if not categorical_cols:
        return Pipeline(stages=[assembler])
    indexer = StringIndexer(
        inputCols=categorical_cols,
        outputCols=index_cols,
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
    return Pipeline(stages=[indexer, encoder, assembler])
