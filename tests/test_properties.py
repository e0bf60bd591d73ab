"""Generated inputs checked against plain Python: JSON validity and number rounding."""

import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlake.functions.variant import json_integer, parse_json_strict

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12), st.text(max_size=5))
documents = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=3), inner, max_size=3)), max_leaves=6)


def _python_valid(text: str) -> bool:
    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        json.loads(text, object_pairs_hook=no_duplicates)
        return True
    except ValueError:
        return False


@SETTINGS
@given(
    st.lists(
        st.one_of(
            documents.map(json.dumps),
            st.text(alphabet='{}[]:,"a1 .-e', max_size=12),
            st.tuples(documents.map(json.dumps), st.text(alphabet="[]{},0 ", max_size=4)).map("".join),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_strict_parse_agrees_with_python(spark, texts):
    texts = [t for t in texts if t.strip()]
    if not texts:
        return
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    got = {r.i: r.ok for r in rows.select("i", parse_json_strict(F.col("line")).isNotNull().alias("ok")).collect()}
    assert got == {i: _python_valid(t) for i, t in enumerate(texts)}


@SETTINGS
@given(st.lists(st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False), min_size=1, max_size=20), st.booleans())
def test_integers_round_half_away_from_zero(spark, numbers, as_strings):
    docs = [json.dumps({"x": str(n)}) if as_strings else '{"x":' + str(n) + "}" for n in numbers]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, line string")
    got = {r.i: r.x for r in rows.select("i", json_integer(F.try_parse_json("line"), "x").alias("x")).collect()}
    assert got == {i: int(n.quantize(Decimal(1), rounding=ROUND_HALF_UP)) for i, n in enumerate(numbers)}
