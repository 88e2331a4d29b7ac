"""Tab-separated files in the public dump layout.

The layout: one header line per file, fields separated by a tab, no quoting
of any kind (a leading ``"`` is ordinary text), ``\\N`` for a missing value,
and an empty field meaning the empty string.  Spark's CSV reader cannot keep
an empty field apart from a missing one, so files are read as text lines and
split with built-in expressions; that keeps the whole parse in generated JVM
code and lets Spark split plain files across tasks (``.gz`` files are read
whole, one task per file, and are repartitioned after reading).

Malformed rows fail the read by default (``mode="FAILFAST"``): a wrong field
count or a value that does not cast to its declared type raises.  With
``mode="DROPMALFORMED"`` such rows are dropped instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"
SEP = "\t"


def _field(parts: Column, i: int) -> Column:
    raw = F.get(parts, i)
    return F.when(raw == F.lit(NULL_TOKEN), F.lit(None).cast("string")).otherwise(raw)


def read_tsv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
             mode: str = "FAILFAST", min_partitions: int | None = None, by_name: bool = False) -> DataFrame:
    """Read TSV files (plain or gzip) with a header line in every file.

    With ``schema`` the fields are taken by position and cast to its types;
    without it every column is text, named from the header.  With ``by_name``
    the columns of ``schema`` are found by their names in the header, in any
    order and among others; a missing one raises.  Header lines are recognised
    by their exact text, so every part file may carry one.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.text(paths)
    if schema is None or by_name:
        header = lines.limit(1).collect()
        if not header:
            raise ValueError(f"no lines under {paths}")
        names = header[0][0].lstrip("\ufeff").split(SEP)
        schema = schema or T.StructType([T.StructField(n, T.StringType()) for n in names])
        missing = [f.name for f in schema.fields if f.name not in names]
        if missing:
            raise ValueError(f"no columns {missing} under {paths}")
    else:
        names = schema.fieldNames()
    header_text = SEP.join(names)
    parts = F.split(F.col("value"), SEP, -1)
    body = lines.where(F.regexp_replace(F.col("value"), "^\ufeff", "") != F.lit(header_text))
    body = body.select(parts.alias("_p"), F.col("value").alias("_line"))
    if min_partitions:
        body = body.repartition(min_partitions)
    good_count = F.size("_p") == len(names)
    raw_fields = [_field(F.col("_p"), names.index(f.name)) for f in schema.fields]
    typed = []
    bad_value = F.lit(False)
    for f, raw in zip(schema.fields, raw_fields):
        if isinstance(f.dataType, T.StringType):
            typed.append(raw.alias(f.name))
        else:
            value = raw.try_cast(f.dataType)
            typed.append(value.alias(f.name))
            bad_value = bad_value | (raw.isNotNull() & value.isNull())
    bad = ~good_count | bad_value
    if mode.upper() == "FAILFAST":
        # A filter, unlike an unused column, is never pruned: every row is checked.
        guard = F.when(bad, F.raise_error(F.concat(F.lit("malformed TSV row: "), F.col("_line"))))
        return body.where(guard.isNull()).select(*typed)
    if mode.upper() == "DROPMALFORMED":
        return body.where(~bad).select(*typed)
    raise ValueError(f"unknown mode {mode}")


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as TSV with a header in every part file.

    Nulls become ``\\N``; nothing is quoted, escaped or trimmed; an empty
    string stays an empty field.  Values must not contain tabs or line breaks,
    which the layout cannot represent.
    """
    (df.write.mode(mode)
       .option("sep", SEP)
       .option("header", True)
       .option("quote", "\u0000")
       .option("escapeQuotes", False)
       .option("quoteAll", False)
       .option("nullValue", NULL_TOKEN)
       .option("emptyValue", "")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("encoding", "UTF-8")
       .csv(path))
