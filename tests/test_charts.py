"""Daily charts against reference SQL, careers and the word index."""

import random

import pytest
from pyspark.sql import functions as F

from reelspark.plans import careers, charts, search
from reelspark.schemas import TITLE_BASICS, TITLE_PRINCIPALS
from reelspark.sources import Tables
from tests.conftest import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_charts_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    t = Tables(spark, root)
    assert_same_rows(rows_of(charts.movie_chart_daily(t.basics, t.ratings, t.feed)), duck(root, charts.MOVIE_CHART_DAILY_SQL))


def test_short_charts_with_few_extra_voters(spark, sf001):
    t = Tables(spark, sf001)
    # With few places, most movies are ruled out before they are laid out by day.
    sql = charts.MOVIE_CHART_DAILY_SQL.replace("25000", "40").replace("rank <= 250", "rank <= 7")
    out = rows_of(charts.movie_chart_daily(t.basics, t.ratings, t.feed, k=7, m=40))
    assert_same_rows(out, duck(sf001, sql))
    # Movies without a rating before their first feed line appear only from that day on.
    late = t.ratings.where("tconst > 'tt5'")
    assert charts.movie_chart_daily(t.basics, late, t.feed).count() > 0


def test_no_feed_no_chart(spark, sf0001):
    t = Tables(spark, sf0001)
    assert rows_of(charts.movie_chart_daily(t.basics, t.ratings, t.feed.limit(0))) == []
    assert rows_of(charts.movie_chart_daily(t.basics.limit(0), t.ratings, t.feed)) == []


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["character_portrayals", "career_retention"])
def test_careers_match_sql(spark, request, root_name, name):
    root = request.getfixturevalue(root_name)
    t = Tables(spark, root)
    assert_same_rows(rows_of(getattr(careers, name)(t.basics, t.principals)), duck(root, getattr(careers, f"{name.upper()}_SQL")))


def test_role_lists_are_decoded_or_set_aside(spark):
    # Made-up values of every kind a role list may have.
    good = {r'["A \"B\"","C\\D"]': ['A "B"', "C\\D"], r' [ "Élan" , "x\ty" ] ': ["Élan", "x\ty"], "[]": [], '[""]': [""],
            '["' + "long " * 50_000 + '"]': ["long " * 50_000], "[" + ",".join(['"a"'] * 30_000) + "]": ["a"]}
    bad = ["", "A", '"A"', '["A"', '["A",]', "[1]", "[null]", '["A",2]', '{"a":"b"}', '["a"] x', '["\\x"]', '[["a"]]', '["a\nb"]']
    rows = [(f"tt{i}", 1, "nm1", "actor", None, v) for i, v in enumerate([*good, *bad, None])]
    credits = spark.createDataFrame(rows, TITLE_PRINCIPALS)
    out = rows_of(careers.character_portrayals(spark.createDataFrame([], TITLE_BASICS), credits))
    assert sorted(r["role_name"] for r in out) == sorted({name for names in good.values() for name in names})
    assert sorted(r["characters"] for r in rows_of(careers.unreadable_characters(credits))) == sorted(bad)


def _index(rows):
    words = {}
    for t, primary, original in rows:
        for column, text in enumerate((primary, original)):
            for w in search.title_words(text):
                words.setdefault((w, t), [0, 0])[column] += 1
    n = {}
    for w, _ in words:
        n[w] = n.get(w, 0) + 1
    return {(w, t, *counts, n[w]) for (w, t), counts in words.items()}


def test_words_of_a_title():
    assert search.title_words("  L’Été: 2² STRASSE/straße_हिन्दी ") == [
        "l", "été", "22", "strasse", "strasse", "हिन्दी"]
    assert search.title_words("é") == search.title_words("É") != search.title_words("e")
    assert search.title_words(None) == search.title_words("?!") == []


def test_index_holds_every_word(spark, odd):
    basics = Tables(spark, odd).basics
    rows = [(r["tconst"], r["primaryTitle"], r["originalTitle"]) for r in rows_of(basics)]
    out = {tuple(r.values()) for r in rows_of(search.title_search_index(basics))}
    assert out == _index(rows)


def test_a_lookup_reads_few_files(spark, sf001, tmp_path):
    basics, path = Tables(spark, sf001).basics, str(tmp_path / "index")
    search.write_index(search.title_search_index(basics), path)
    stored = rows_of(spark.read.parquet(path).drop("folder"))
    files = len(list((tmp_path / "index").glob("*/*.parquet")))
    for word in random.Random(1).sample(sorted({r["word"] for r in stored}), 5):
        found = search.find_titles(spark, path, word.upper() if word.isascii() else word)
        assert_same_rows(rows_of(found), [r for r in stored if r["word"] == word])
        plan = found._jdf.queryExecution().executedPlan()
        found._jdf.queryExecution().toRdd().count()
        scan = plan.collectLeaves().head()
        assert scan.metrics().apply("numFiles").value() <= files / 16
    with pytest.raises(ValueError):
        search.find_titles(spark, path, "two words")
