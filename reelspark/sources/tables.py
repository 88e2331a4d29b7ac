"""Catalogue tables: Parquet datasets, or the raw tab-separated dump files.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Tables are read with their
declared schema so a type drift in a delivery fails the read instead of
silently changing results; Catalyst then prunes columns and pushes filters
into the scan for each query.

When a table has no Parquet dataset, the dump file of the public layout is
read instead (``title.basics.tsv`` or ``title.basics.tsv.gz`` and so on), by
position under the declared schema, failing on a malformed row.  A gzip file
is read by one task, so its rows are spread over ``DUMP_PARTITIONS`` tasks
right after reading.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.schemas import INPUT_SCHEMAS
from reelspark.sources.tsv import read_tsv

# File name stems of the dump files, per table.
DUMP_STEMS = {
    "title_basics": "title.basics",
    "title_ratings": "title.ratings",
    "title_principals": "title.principals",
    "name_basics": "name.basics",
}
DUMP_PARTITIONS = 200


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under its declared schema.

    Parquet stores nullability loosely, so the declared schema is applied by
    casting the stored columns: names must match and types must be castable.
    """
    try:
        df = spark.read.parquet(table_path(root, name))
    except AnalysisException:
        if name not in DUMP_STEMS:
            raise
        return read_dump(spark, root, name)
    schema = INPUT_SCHEMAS.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    wrong = [f.name for f in schema.fields
             if df.schema[f.name].dataType.simpleString() != f.dataType.simpleString()
             and not _safe_widening(df.schema[f.name].dataType, f.dataType)]
    if wrong:
        raise ValueError(f"table {name} has unexpected types for {wrong}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_dump(spark: SparkSession, root: str, name: str, partitions: int = DUMP_PARTITIONS) -> DataFrame:
    """Read a table from its dump file (``<stem>.tsv`` or ``<stem>.tsv.gz``) under ``root``."""
    path = f"{root.rstrip('/')}/{DUMP_STEMS[name]}.tsv*"
    return read_tsv(spark, path, INPUT_SCHEMAS[name], min_partitions=partitions)


def _safe_widening(stored, declared) -> bool:
    # Timestamps may be stored with or without a zone; both read as instants.
    return stored.typeName().startswith("timestamp") and declared.typeName().startswith("timestamp")


class Tables:
    """Lazy accessors for the catalogue tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def register_views(self, names: tuple[str, ...] = tuple(INPUT_SCHEMAS)) -> None:
        """Name the tables as temporary views so ``spark.sql`` can query them."""
        for name in names:
            read_table(self.spark, self.root, name).createOrReplaceTempView(name)

    @property
    def basics(self) -> DataFrame:
        return read_table(self.spark, self.root, "title_basics")

    @property
    def ratings(self) -> DataFrame:
        return read_table(self.spark, self.root, "title_ratings")

    @property
    def principals(self) -> DataFrame:
        return read_table(self.spark, self.root, "title_principals")

    @property
    def names(self) -> DataFrame:
        return read_table(self.spark, self.root, "name_basics")

    @property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.root, "ratings_feed")
