"""Repeated tag rows are grouped without holding the rows that occur once."""

from fillrate.operators import quality
from fillrate.schemas import RUN_TAGS
from tests.compare import rows_of_spark


def _tag(uid, depth=0.0, item="item"):
    return uid, "B", 1, 1, 1, 7, depth, 1, item, 10, 0, 1


def test_only_repeats_are_compared_in_full(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(quality, "bounded_broadcast", lambda df: sent.append(df.count()) or df)
    once = [_tag(i) for i in range(300)]
    zero, nan, none = _tag(900, 0.0), _tag(901, float("nan")), (None,) * 12
    rows = once + [zero, _tag(900, -0.0), nan, nan, none, none, none, _tag(902), _tag(902, item="Item")]
    found = rows_of_spark(quality.repeated_tag_rows(spark.createDataFrame(rows, RUN_TAGS)).select("uid", "copies"))
    assert sorted(found, key=str) == [(900, 2), (901, 2), (None, 3)]
    assert sent == [3]
