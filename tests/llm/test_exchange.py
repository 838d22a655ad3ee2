"""Test that shuffles preserve packed records and co-locate keys, and that word hashes match word equality."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from claimhouse.llm import exchange
from claimhouse.llm.arrays import mix64, build_structured_array
from claimhouse.llm.words import WordBatch
from tests.llm.support import split
from tests.support import row_multiset


@pytest.mark.parametrize(("fan_out", "hops"), [(exchange.MAX_FAN_OUT, 1), (3, 3)])
def test_shuffle_colocates_equal_keys_regardless_of_hop_count(
    spark, monkeypatch, fan_out, hops
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    dtype = np.dtype([("id", "<i8"), ("key", "<i4")])
    pack = exchange.pack
    unpack = exchange.unpack

    def pack_batches(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield pack(
                build_structured_array(dtype, id=ids, key=ids % 200),
                mix64(ids % 200),
                11,
            )

    def unpack_batches(batches):
        for records in unpack(batches, dtype, limit=50):
            yield pa.record_batch({name: records[name].copy() for name in dtype.names})

    blocks = exchange.shuffle_to_buckets(spark.range(0, 3000, 1, 4), pack_batches, 11)
    result = (
        blocks.mapInArrow(unpack_batches, "id long, key int")
        .withColumn("bucket", spark_partition_id())
        .checkpoint()
    )
    assert (
        blocks._jdf.queryExecution().executedPlan().toString().count("Exchange") == hops
    )
    assert row_multiset(result, "id", "key") == Counter(
        (i, i % 200) for i in range(3000)
    )
    assert (
        len(row_multiset(result, "key", "bucket")),
        len(row_multiset(result, "bucket")),
    ) == (200, 11)


@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from(["a", "abcdefgh", "é", "\x00", " ", "\n", "\x1c"])
        ).map("".join)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = WordBatch(pa.array([*texts, "end"]))
    expected = [*map(split, texts), ["end"]]
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )
