"""Tests that joins return the same rows at any input size and shuffle or broadcast only as needed."""

import pytest
from pyspark.sql import functions as F

from kerbline.operators.joins import anti_join, join_lookup, semi_join, measure
from kerbline.operators.key_filter import BloomFilter, get_block_index
from kerbline.session import BROADCAST_BYTES_CONF
from tests.support import plan_of, collect_sorted_values

# 1,000 lookup keys take 40,000 bytes; their Bloom filter takes 4,536.
BROADCAST_THRESHOLDS = {
    "keys are sent": 100_000,
    "a filter is sent": 10_000,
    "nothing is sent": 0,
}


@pytest.fixture
def limited_to(spark):
    def create_session(broadcast_limit):
        session = spark.newSession()
        session.conf.set(BROADCAST_BYTES_CONF, str(broadcast_limit))
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return session

    return create_session


@pytest.mark.parametrize(
    "limit", BROADCAST_THRESHOLDS.values(), ids=BROADCAST_THRESHOLDS
)
def test_semi_and_anti_joins_are_exact_at_any_broadcast_limit(limited_to, limit):
    spark = limited_to(limit)
    stored_df = spark.range(50_000)
    keys_df = spark.range(49_500, 50_500)
    assert collect_sorted_values(semi_join(stored_df, keys_df), "id") == list(
        range(49_500, 50_000)
    )
    assert collect_sorted_values(anti_join(keys_df, ["id"], stored_df), "id") == list(
        range(50_000, 50_500)
    )


@pytest.mark.parametrize(
    "nested",
    [
        "sequence(1, 2000)",
        "array(NULL, array(repeat('x', 16000)))",
        "map(1, repeat('x', 16000))",
        "named_struct('a.b', repeat('x', 16000))",
    ],
)
def test_nested_values_count_towards_broadcast_limit(limited_to, nested):
    spark = limited_to(10_000)
    lookup_df = spark.range(2).selectExpr("id", f"IF(id = 0, {nested}, NULL) AS value")
    assert measure(lookup_df) == (2, False)
    assert measure(lookup_df.where("value IS NULL")) == (1, True)


def test_anti_join_strategy_depends_on_broadcast_limit(limited_to):
    def detect_broadcast_and_shuffle(scenario):
        spark = limited_to(BROADCAST_THRESHOLDS[scenario])
        plan = plan_of(anti_join(spark.range(1000), ["id"], spark.range(50_000)))
        return "BroadcastExchange" in plan, "Exchange hashpartitioning" in plan

    assert detect_broadcast_and_shuffle("keys are sent") == (True, False)
    assert detect_broadcast_and_shuffle("a filter is sent") == (True, True)
    assert detect_broadcast_and_shuffle("nothing is sent") == (False, True)


def test_moderately_oversized_bloom_filter_shrinks_to_fit_broadcast_limit(limited_to):
    spark = limited_to(2_000)
    unmatched_df = anti_join(spark.range(49_500, 50_500), ["id"], spark.range(50_000))
    assert "BroadcastExchange" in plan_of(unmatched_df)
    assert measure(spark.read.parquet(*unmatched_df.inputFiles())).fits_broadcast
    assert collect_sorted_values(unmatched_df, "id") == list(range(50_000, 50_500))


def test_each_bloom_filter_block_is_built_from_one_partition(spark):
    keys_df = spark.range(1000).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "id"
    )
    bloom_filter = BloomFilter.along_partitions(keys_df, 63)
    block_index = get_block_index(
        bloom_filter.key, bloom_filter.block_count, bloom_filter.block_hash
    )
    assert (
        keys_df.select(block_index, F.spark_partition_id()).distinct().count()
        == bloom_filter.blocks.count()
    )
    assert bloom_filter.probe(keys_df).where("maybe_present").count() == 1000


def test_long_strings_count_towards_broadcast_limit(limited_to):
    df = limited_to(10_000).range(10)
    assert measure(df.withColumn("text", F.lit("x"))) == (10, True)
    assert measure(df.withColumn("text", F.lit("x" * 1000))) == (10, False)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_does_not_drop_or_duplicate_rows(huge_spark, how):
    id_col = F.col("id")
    skewed_key = F.when(id_col % 3 == 0, 1).when(id_col % 3 == 1, id_col)
    facts_df = huge_spark.range(900).withColumn("key", skewed_key)
    lookup_df = huge_spark.range(1000).select(
        (id_col % 500).alias("key"), id_col.alias("value")
    )
    salted_df = join_lookup(facts_df, lookup_df, ["key"], how)
    assert "_salt" in plan_of(salted_df)
    columns = ("id", "key", "value")
    assert collect_sorted_values(salted_df, *columns) == collect_sorted_values(
        facts_df.join(lookup_df, "key", how), *columns
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    key_count = 20_000
    ids_df = spark.range(2 * key_count).withColumn(
        "event_id", F.md5(F.col("id").cast("string"))
    )
    is_member = F.col("id") < key_count
    bloom_filter = BloomFilter.of(ids_df.where(is_member).select("event_id"), key_count)
    candidates_df = bloom_filter.probe(ids_df).where("maybe_present")
    assert candidates_df.where(is_member).count() == key_count
    assert candidates_df.where(~is_member).count() < 0.005 * key_count
    assert (
        bloom_filter.blocks.count() * 8 * len(bloom_filter.blocks.columns)
        <= 3 * key_count
    )
