"""TSV round trips on generated text: quotes, spaces, empty strings and any script survive."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelspark.sources import read_tsv, write_tsv
from tests.conftest import assert_same_rows, rows_of

SCHEMA = "id int, a string, b string"
# Any text the layout can carry: no tab, line break or NUL, and not the null token itself.
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\t\n\r\x00"),
               max_size=12).filter(lambda s: s != "\\N")
rows_strategy = st.lists(st.tuples(st.one_of(st.none(), text), st.one_of(st.none(), text)), max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_round_trip(spark, rows):
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    write_tsv(spark.createDataFrame(data, SCHEMA).repartition(3), out)
    back = rows_of(read_tsv(spark, out, spark.createDataFrame([], SCHEMA).schema))
    assert_same_rows(back, [{"id": i, "a": a, "b": b} for i, a, b in data], ["id", "a", "b"])
