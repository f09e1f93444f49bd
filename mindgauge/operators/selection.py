"""Select indices using manually maintained rule sheets and orient them so that higher is better."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, countDistinct, when

from mindgauge.operators.bounded import broadcast_if_small
from mindgauge.operators.occasions import SERIES_KEY
from mindgauge.operators.outliers import flag_iqr_outliers

RULE_KEY = ["game_name", "game_name_abbr", "index_name"]


def deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep the rule with the lowest `rule_no` for each series."""
    row_number = F.row_number().over(Window.partitionBy(SERIES_KEY).orderBy("rule_no"))
    return rules.withColumn("_place", row_number).where("_place = 1").drop("_place")


def select_retest_rules(rules: DataFrame, check_results: Sequence[str]) -> DataFrame:
    """Return the test-retest rules whose `check_result` is in `check_results`."""
    retest_rules = rules.where(
        (col("study") == "retest") & col("check_result").isin(list(check_results))
    )
    is_reversed = _parse_reversed_flag(rules, spelled=col("reversed") == "yes")
    return deduplicate_rules(retest_rules).select(
        *RULE_KEY, "dimension", is_reversed, "skew_fix"
    )


def select_single_occasion_rules(rules: DataFrame) -> DataFrame:
    """Return the single-occasion rules that assign a dimension."""
    single_rules = rules.where("study = 'single' AND dimension IS NOT NULL")
    parsed_flag = when(col("reversed") == "t", True).when(col("reversed") == "f", False)
    return deduplicate_rules(single_rules).select(
        *RULE_KEY, "dimension", _parse_reversed_flag(rules, parsed_flag)
    )


def orient_scores(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Copy `value_col` to `output_col`, negated if `reversed` is true and null if it is null."""
    is_reversed = col("reversed")
    return df.withColumn(
        output_col,
        when(is_reversed, -col(value_col)).when(~is_reversed, col(value_col)),
    )


def select_indices(pairs: DataFrame, selected_rules: DataFrame) -> DataFrame:
    """Join pairs to the selected rules and add `score`, the oriented `test` value."""
    return orient_scores(pairs.join(selected_rules, RULE_KEY), "test", "score")


def find_unmatched_rules(selected_rules: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the selected rules that have no matching pair.

    A left outer join from the rules would also find them, but could not broadcast the rules and
    would shuffle each series into a single task.
    """
    return selected_rules.join(pairs.select(RULE_KEY).distinct(), RULE_KEY, "left_anti")


def indices_of_interest(
    cleaned_scores: DataFrame, selected_rules: DataFrame, id_col: str = "attempt_id"
) -> DataFrame:
    """Return the selected single-occasion scores, oriented as `score_adj`, with outliers flagged.

    `game_index` identifies the series and is shared by parallel forms. `id_col` is the attempt
    ID column.
    """
    selected_scores = orient_scores(
        cleaned_scores.join(selected_rules, RULE_KEY), "score", "score_adj"
    ).select(
        id_col,
        "index_name",
        "user_id",
        "game_id",
        "game_name",
        "game_name_abbr",
        "game_time",
        concat_ws(".", "game_name_abbr", "index_name").alias("game_index"),
        "dimension",
        "score",
        "score_adj",
    )
    return flag_iqr_outliers(
        selected_scores, ["game_index"], "score", name="is_outlier_iqr"
    )


def label_variables(df: DataFrame, always_suffix: bool = False) -> DataFrame:
    """Add a `variable` label of the form `<game>.<index>`.

    Games with only one index in `df` use just the game name, unless `always_suffix` is set.
    """
    full_name = concat_ws(".", *SERIES_KEY)
    if always_suffix:
        return df.withColumn("variable", full_name)
    index_counts = df.groupBy("game_name").agg(
        countDistinct("index_name").alias("_indices")
    )
    label = when(col("_indices") == 1, col("game_name")).otherwise(full_name)
    labelled_df = df.join(broadcast_if_small(index_counts), "game_name").withColumn(
        "variable", label
    )
    return labelled_df.drop("_indices")


def _parse_reversed_flag(rules: DataFrame, spelled: Column) -> Column:
    """Return `reversed` as a boolean column.

    It is already boolean in rules read from sheets. Other sources store it as a string, which the
    `spelled` expression parses.
    """
    is_boolean = dict(rules.dtypes)["reversed"] == "boolean"
    return col("reversed") if is_boolean else spelled.alias("reversed")
