"""Table readers, SQL views and the JSON-lines sink."""

import json
import os
import tempfile

import pytest

from reelspark.sources import Tables, read_table


def test_views_answer_sql(spark, sf0001):
    t = Tables(spark, sf0001)
    t.register_views(("title_basics", "title_ratings"))
    n = spark.sql("SELECT count(*) AS n FROM title_basics b JOIN title_ratings r USING (tconst)").first()["n"]
    assert n == t.basics.join(t.ratings, "tconst").count()


def test_type_drift_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # A made-up ratings table whose vote count arrives as text.
    spark.createDataFrame([("tt1", "7.5", "12")], "tconst string, averageRating string, numVotes string") \
        .write.parquet(os.path.join(folder, "title_ratings.parquet"))
    with pytest.raises(ValueError, match="unexpected types"):
        read_table(spark, folder, "title_ratings")
