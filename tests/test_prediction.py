"""Rating prediction: held-out accuracy against always predicting the training mean."""

from pyspark.sql import functions as F

from reelspark.plans import prediction as pr
from reelspark.sources import Tables
from tests.test_plans import plan_of


def test_held_out_accuracy(spark, sf001):
    t = Tables(spark, sf001)
    features = pr.title_features(t.basics, t.ratings, t.principals).cache()
    rated = features.where(F.col("label").isNotNull())
    held_out = F.abs(F.xxhash64("tconst")) % 5 == 0
    train, test = rated.where(~held_out), rated.where(held_out)
    model = pr.fit_rating_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = pr.predict(model, test).join(test.select("tconst", "label"), "tconst")
    rmse, base = scored.agg(
        F.sqrt(F.avg((F.col("predicted_rating") - F.col("label")) ** 2)),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2))).first()
    print(f"held-out RMSE {rmse:.3f} vs mean baseline {base:.3f}")
    assert scored.count() == test.count()
    # The model must not do worse than the mean by more than noise (1%).
    assert rmse <= base * 1.01


def test_predicts_every_unrated_title(spark, sf0001):
    t = Tables(spark, sf0001)
    out = pr.rating_prediction_unrated(t.basics, t.ratings, t.principals)
    assert "Join" not in plan_of(out)  # features are read, not computed again
    unrated = t.basics.join(t.ratings, "tconst", "left_anti")
    assert sorted(r[0] for r in out.select("tconst").collect()) == sorted(
        r[0] for r in unrated.select("tconst").collect())
    bounds = out.agg(F.min("predicted_rating"), F.max("predicted_rating")).first()
    assert 1.0 <= bounds[0] <= bounds[1] <= 10.0
