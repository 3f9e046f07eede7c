"""Iterating over cached loop state avoids serialization overhead."""

from skillharbor.runtime import CachedLoop


def test_loop_state_is_cached_deserialized(spark):
    with CachedLoop(spark, spark.sparkContext.parallelize([1, 2], 1)) as loop:
        assert loop.state.collect() == [1, 2]
        loop.advance(lambda step, value: value + step.value, 10)
        assert (
            loop.state.collect() == [11, 12]
            and loop.state.getStorageLevel().deserialized
        )
