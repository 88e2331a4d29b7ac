"""Predict a rating for every unrated title from its genres, type, year, runtime and cast.

Features are built with DataFrame joins and aggregates:

* ``titleType`` one-hot and the genre list as a multi-hot vector;
* start year and runtime (log-scaled), with missing-value indicators;
* the cast signal: for each credited person, their mean rating over their
  *other* rated titles (leave-one-out, so a rated title's own rating never
  leaks into its features), averaged over the title's cast, plus how many of
  the cast have such a mean and the cast size.

A ridge-regularised linear regression from Spark ML is trained on the rated
titles, with the regularisation strength chosen on a held-out validation
split (so features that carry no signal shrink towards the mean rating), and
applied to the unrated ones; training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions import genre_list
from reelspark.session import materialize

NUMERIC = ["year", "year_missing", "log_runtime", "runtime_missing", "cast_mean", "cast_mean_missing",
           "cast_known", "cast_size", "is_adult"]


def title_features(basics: DataFrame, ratings: DataFrame, principals: DataFrame) -> DataFrame:
    """One row per title: ``tconst``, ``label`` (its rating, null if unrated) and raw features."""
    rated = ratings.select("tconst", F.col("averageRating").cast("double").alias("own"))
    cast = principals.where(F.col("nconst").isNotNull()).select("tconst", "nconst").distinct()
    person = (cast.join(rated, "tconst")
              .groupBy("nconst").agg(F.sum("own").alias("s"), F.count(F.lit(1)).alias("n")))
    loo = (cast.join(person, "nconst").join(rated, "tconst", "left")
           .select("tconst", (F.col("s") - F.coalesce("own", F.lit(0.0))).alias("s"),
                   (F.col("n") - F.when(F.col("own").isNotNull(), 1).otherwise(0)).alias("n"))
           .where(F.col("n") > 0))
    cast_signal = loo.groupBy("tconst").agg(F.avg(F.col("s") / F.col("n")).alias("cast_mean"),
                                            F.count(F.lit(1)).alias("cast_known"))
    cast_size = cast.groupBy("tconst").agg(F.count(F.lit(1)).alias("cast_size"))
    titles = basics.select("tconst", "titleType", "isAdult", "startYear", "runtimeMinutes",
                           genre_list("genres").alias("genre_list"))
    joined = (titles.join(rated, "tconst", "left").join(cast_signal, "tconst", "left")
              .join(cast_size, "tconst", "left"))
    return joined.select(
        "tconst", F.col("own").alias("label"), "titleType", "genre_list",
        F.coalesce(F.col("startYear").cast("double"), F.lit(0.0)).alias("year"),
        F.col("startYear").isNull().cast("double").alias("year_missing"),
        F.log1p(F.greatest(F.coalesce("runtimeMinutes", F.lit(0)), F.lit(0)).cast("double")).alias("log_runtime"),
        F.col("runtimeMinutes").isNull().cast("double").alias("runtime_missing"),
        F.coalesce("cast_mean", F.lit(0.0)).alias("cast_mean"),
        F.col("cast_mean").isNull().cast("double").alias("cast_mean_missing"),
        F.coalesce(F.col("cast_known").cast("double"), F.lit(0.0)).alias("cast_known"),
        F.coalesce(F.col("cast_size").cast("double"), F.lit(0.0)).alias("cast_size"),
        F.coalesce(F.col("isAdult").cast("double"), F.lit(0.0)).alias("is_adult"))


REG_PARAMS = (0.001, 0.01, 0.1, 1.0, 10.0)


def rating_model(seed: int = 7) -> TrainValidationSplit:
    """The feature pipeline and regressor with its regularisation search, unfitted."""
    regression = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0,
                                  standardization=True)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="titleType", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=["type_vec", "genre_vec", *NUMERIC], outputCol="features"),
        regression,
    ])
    grid = ParamGridBuilder().addGrid(regression.regParam, list(REG_PARAMS)).build()
    return TrainValidationSplit(estimator=pipeline, estimatorParamMaps=grid,
                                evaluator=RegressionEvaluator(labelCol="label", metricName="rmse"),
                                trainRatio=0.8, seed=seed)


def fit_rating_model(features: DataFrame, **params) -> PipelineModel:
    """Fit on the rated titles; returns the best pipeline found by the search."""
    return rating_model(**params).fit(features.where(F.col("label").isNotNull())).bestModel


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(tconst, predicted_rating)``, clipped to the 1.0 to 10.0 scale."""
    scored = model.transform(features)
    return scored.select("tconst", F.least(F.greatest("prediction", F.lit(1.0)), F.lit(10.0))
                         .alias("predicted_rating"))


def rating_prediction_unrated(basics: DataFrame, ratings: DataFrame, principals: DataFrame) -> DataFrame:
    """A predicted rating for every title without a rating."""
    # The search passes over the features many times.
    features = materialize(title_features(basics, ratings, principals))
    model = fit_rating_model(features)
    return predict(model, features.where(F.col("label").isNull()))
