import pytest
from pyspark.sql.functions import spark_partition_id

from mindgauge.llm.tables import salted_join
from tests.builders import make_df


@pytest.fixture
def sides(spark):
    keys = [*[1] * 200, *[2] * 20, 3, 4, None]
    skewed_df = make_df(
        spark, [(key, i) for i, key in enumerate(keys)], "key int, tasks int"
    )
    return skewed_df, make_df(
        spark, [(1, "hot"), (3, "rare"), (5, "unused")], "key int, name string"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(sides, small_tasks, how):
    skewed_df, lookup_df = sides
    actual_df = salted_join(skewed_df, lookup_df, ["key"], how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert (
        actual_df.orderBy("tasks").collect() == expected_df.orderBy("tasks").collect()
    )


def test_salted_join_distributes_hot_key_across_partitions(
    sides, no_broadcasts, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = salted_join(*sides, ["key"])
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 201
    assert max(sizes) < 80
