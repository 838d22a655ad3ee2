"""Test that joins stay exact when the bitmap prefilter has a high false positive rate."""

from collections import Counter

import pytest

from claimhouse.llm import bitmap
from tests.llm.support import table
from tests.support import row_multiset

KEYS = [None, *range(200), 7]
SMALL_SIDE = {None: "a", 7: "b", **dict.fromkeys(range(150, 250), "c")}


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(key, SMALL_SIDE[key]) for key in KEYS if key in SMALL_SIDE]),
        ("left", [(key, SMALL_SIDE.get(key)) for key in KEYS]),
        ("anti", [(key,) for key in KEYS if key not in SMALL_SIDE]),
    ],
)
def test_join_is_exact_with_saturated_bitmap(spark, monkeypatch, how, expected):
    monkeypatch.setattr(bitmap, "ROW_BITS", 1)
    df = table(spark, zip(KEYS), "key long")
    lookup = table(spark, SMALL_SIDE.items(), "key long, value string")
    assert row_multiset(
        bitmap.join_with_prefilter(df, lookup, ["key"], how)
    ) == Counter(expected)
