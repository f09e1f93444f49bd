import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg

from mindgauge.operators import literature, reshape
from tests.builders import make_df, table
from tests.compare import assert_same_rows

LONG_FORMAT_SCHEMA = "id int, name string, x double"


def test_union_tagged_fills_missing_columns_and_tags_source(spark):
    dfs = {
        "left": make_df(spark, [(1,)], "a int"),
        "right": make_df(spark, [(2, 3)], "b int, a int"),
    }
    union_df = reshape.union_tagged(dfs, "side").select("side", "a", "b")
    assert_same_rows(union_df.collect(), [("left", 1, None), ("right", 3, 2)])


def test_union_runs_parses_labels_into_typed_keys(spark):
    runs = {"scores_g_7_1": spark.range(1), "scores_g_11_2": spark.range(1)}
    union_df = reshape.union_runs(
        runs, "scores_g", {"num_vars": "int", "id_pairs": "int"}
    )
    assert_same_rows(union_df.collect(), [(0, 7, 1), (0, 11, 2)])
    with pytest.raises(ValueError, match="does not spell out"):
        reshape.union_runs(runs, "scores_g", {"num_vars": "int"})


def test_wide_long_round_trip_handles_special_characters_in_names(spark):
    rows = [(1, "a.b", 1), (1, "c`d", 2), (2, "a.b", 3)]
    wide_df = reshape.to_wide(
        make_df(spark, rows, LONG_FORMAT_SCHEMA),
        ["id"],
        "name",
        ["a.b", "c`d"],
        ["x"],
        "{level}",
    )
    assert_same_rows(
        reshape.to_long(wide_df, ["id"], "name", "x").collect(),
        [*rows, (2, "c`d", None)],
    )


def test_duplicate_keys_require_a_reducer(spark):
    long_df = make_df(spark, [(1, "a", 1), (1, "a", 3)], LONG_FORMAT_SCHEMA)
    assert (
        reshape.to_wide(long_df, ["id"], "name", ["a"], ["x"], reducer=avg).first()[
            "x_a"
        ]
        == 2
    )
    with pytest.raises(PySparkException, match="several rows"):
        reshape.to_wide(long_df, ["id"], "name", ["a"], ["x"]).collect()
    with pytest.raises(PySparkException, match="DUPLICATED_MAP_KEY"):
        reshape.pack_profiles(long_df, ["id"], "name", "x").collect()


def test_disambiguates_colliding_column_names():
    assert reshape.disambiguate_column_names(["a", "A", "a", "Id"], taken=["id"]) == [
        "a",
        "A_",
        "a__",
        "Id_",
    ]


def test_nested_rows_are_sorted(spark):
    nested_df = reshape.nest_rows(
        make_df(spark, [(1, "b", 1), (1, "a", 2)], LONG_FORMAT_SCHEMA),
        ["id"],
        "name",
        "rows",
    )
    assert list(map(tuple, nested_df.first()["rows"])) == [("a", 2), ("b", 1)]


def test_keeps_voxels_present_in_every_map_with_positive_sum(spark):
    voxels = {
        1: (0, 0),
        2: (1, 0),
        3: (1, None),
        4: (1,),
        5: (1, -2),
        6: (1, float("inf")),
    }
    rows = [
        (voxel, name, x)
        for voxel, values in voxels.items()
        for name, x in zip("ab", values)
    ]
    merged_df = literature.merge_maps(table(spark, "activation_maps", rows * 2))
    assert dict(literature.drop_empty_rows(merged_df, ["a", "b"]).collect()) == {
        2: {"a": 1, "b": 0}
    }


def test_paradigm_support_counts_studies_and_sorts_descending(spark):
    labels = [
        ("x", "Stroop"),
        ("x", "Stroop"),
        ("x", "Colour"),
        ("y", "Stroop"),
        ("z", None),
    ]
    terms = [
        (1, "x", 2),
        (2, "x", 1),
        (2, "y", 1),
        (3, "y", 5),
        (3, "y", None),
        (4, "z", 9),
    ]
    counts_df = literature.count_study_labels(
        table(spark, "study_terms", terms), table(spark, "term_labels", labels)
    )
    support = literature.rank_labels_by_support(counts_df, above=0).collect()
    assert list(map(tuple, support)) == [("Stroop", 2), ("Colour", 1)]
