"""Releases of a table: what changed since the stored one, and taking over the new one.

A store folder holds numbered copies under ``release/v=N``, the change log
between a copy and the one before under ``changes/v=N``, and one entry
``current/v=N`` per finished version.  The entry is written last and makes the
new copy the current one in a single step, so a run stopped at any point leaves
the stored copy whole; the next run writes the same version again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def compare_releases(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose rows differ: ``(key, change, changed_columns)``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns``
    names the differing columns in the order of ``new``, and is empty for added
    and removed rows.  Nulls equal nulls and text compares exactly.  A column
    that only one release has counts as null in the other.
    """
    columns = [c for c in [*new.columns, *(c for c in stored.columns if c not in new.columns)] if c != key]

    def packed(release: DataFrame, name: str) -> DataFrame:
        values = [F.col(c) if c in release.columns else F.lit(None).alias(c) for c in columns]
        return release.select(key, F.struct(*values).alias(name))

    both = packed(stored, "_old").join(packed(new, "_new"), key, "full_outer")
    differs = [F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in columns]
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed"))
    named = F.when(change == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return (both.select(key, change.alias("change"), named.alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))


def _version(spark: SparkSession, store_dir: str) -> int | None:
    try:
        return spark.read.parquet(f"{store_dir}/current").agg(F.max("v")).first()[0]
    except AnalysisException:
        return None


def stored_release(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The current copy in ``store_dir``; None if there is none."""
    version = _version(spark, store_dir)
    return None if version is None else spark.read.parquet(f"{store_dir}/release/v={version}")


def take_over(spark: SparkSession, new: DataFrame, key: str, store_dir: str) -> DataFrame:
    """Make ``new`` the stored copy and return what changed, as logged.

    Without a stored copy every row is an added one.  A release equal to the
    stored copy changes nothing and writes no new version.
    """
    version = _version(spark, store_dir)
    following = 0 if version is None else version + 1
    stored = new.limit(0) if version is None else spark.read.parquet(f"{store_dir}/release/v={version}")
    log = f"{store_dir}/changes/v={following}"
    compare_releases(stored, new, key).write.mode("overwrite").parquet(log)
    changes = spark.read.parquet(log)
    if version is None or not changes.isEmpty():
        new.write.mode("overwrite").parquet(f"{store_dir}/release/v={following}")
        spark.range(1).write.mode("overwrite").parquet(f"{store_dir}/current/v={following}")
    return changes
