"""The splitting expressions agree with plain-Python versions of their rules on generated strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import split_fields, tokens, trim_field


def positional_split(value: str, sep: str) -> list[str]:
    """Split keeping interior empty fields and dropping trailing ones; no separator: the value itself."""
    pieces = value.split(sep)
    if len(pieces) == 1:
        return [value]
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def trimmed(value: str) -> str:
    start, end = 0, len(value)
    while start < end and ord(value[start]) <= 0x20:
        start += 1
    while end > start and ord(value[end - 1]) <= 0x20:
        end -= 1
    return value[start:end]


texts = st.lists(st.text(alphabet=[":", "|", "a", "b", " ", "\t", "é"], max_size=12), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(values=texts)
def test_split_tokens_and_trim_match_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s", split_fields("s", "::").alias("f"), tokens("s", "|").alias("t"), trim_field(F.col("s")).alias("r")
    ).collect()
    for row in rows:
        assert row.f == positional_split(row.s, "::"), row.s
        assert row.t == [p for p in row.s.split("|") if p], row.s
        assert row.r == trimmed(row.s), row.s
