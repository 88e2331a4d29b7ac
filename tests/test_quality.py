"""Data-quality reports against their reference SQL, and the quarantine folders."""

import os
import tempfile

import pytest

from reelspark.plans import quality as qa
from reelspark.sources import Tables
from tests.conftest import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_quality_report(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    t = Tables(spark, root)
    out = qa.catalogue_quality_report(t.basics, t.ratings, t.principals, t.names)
    assert_same_rows(rows_of(out), duck(root, qa.CATALOGUE_QUALITY_REPORT_SQL))


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_integrity_report(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    t = Tables(spark, root)
    out = qa.referential_integrity_report(t.basics, t.ratings, t.principals, t.names)
    assert_same_rows(rows_of(out), duck(root, qa.REFERENTIAL_INTEGRITY_REPORT_SQL))


def test_quarantine_matches_counts(spark, odd):
    t = Tables(spark, odd)
    dst = os.path.join(tempfile.mkdtemp(prefix="run-"), "quarantine")
    qa.quarantine_rule_breakers(spark, t.basics, t.ratings, t.principals, t.names, dst)
    counts = {(r["table_name"], r["rule"]): r["n_rows"]
              for r in rows_of(qa.catalogue_quality_report(t.basics, t.ratings, t.principals, t.names))}
    for table in ("title_basics", "name_basics", "title_ratings"):
        got = {r["rule"]: r["count"] for r in rows_of(spark.read.parquet(f"{dst}/{table}").groupBy("rule").count())}
        for (tb, rule), n in counts.items():
            if tb == table:
                assert got.get(rule, 0) == n
