"""Reduce scored attempts to one test and one retest score per user and index.

A game whose abbreviation ends in A or B is a parallel form: form A is taken at the test and form B
at the retest. Other games are simply played twice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    dense_rank,
    desc,
    desc_nulls_last,
    expr,
    first,
    lag,
    lead,
    lit,
    regexp_replace,
    regexp_substr,
    struct,
    when,
)

from mindgauge.functions.numeric import finite_or_null
from mindgauge.operators.bounded import find_skewed_groups
from mindgauge.operators.members import filter_by_users

# A series is one index of one game, across users.
SERIES_KEY = ["game_name", "index_name"]
PAIR_KEY = ["user_id", "game_name", "game_name_abbr", "index_name"]
ATTEMPT_COLUMNS = ["form", "game_time", "attempt_id", "score"]
OCCASIONS = ["test", "retest"]

_FORM_SUFFIX_PATTERN = r"[AB]\z"


def join_game_catalog(indices: DataFrame, games: DataFrame) -> DataFrame:
    """Add the game's `form`, and its `base_name` and `game_name_abbr` without the form suffix.

    Rows whose game id and name match no catalog entry are dropped; non-finite scores become null.
    """
    form = regexp_substr("game_name_abbr", lit(_FORM_SUFFIX_PATTERN))
    stripped_name = regexp_replace("game_name", _FORM_SUFFIX_PATTERN, "")
    catalog = games.select(
        "game_id",
        "game_name",
        form.alias("form"),
        when(form.isNull(), col("game_name"))
        .otherwise(stripped_name)
        .alias("base_name"),
        regexp_replace("game_name_abbr", _FORM_SUFFIX_PATTERN, "").alias(
            "game_name_abbr"
        ),
    )
    return indices.join(catalog, ["game_id", "game_name"]).withColumn(
        "score", finite_or_null("score")
    )


def clean_single_occasion_scores(
    indices: DataFrame, completed_users: DataFrame, games: DataFrame
) -> DataFrame:
    """Return the deduplicated scores of users who completed a single-occasion study.

    Repeat attempts are kept. The form suffix is stripped from the abbreviation but not the name.
    """
    scores = join_game_catalog(indices, games).drop("form", "base_name")
    return filter_by_users(
        scores, completed_users.select("user_id"), source=indices, distinct=True
    )


def merge_forms(indices: DataFrame, games: DataFrame) -> DataFrame:
    """Normalise parallel forms to one game name, keeping each attempt's `form`."""
    attempts = join_game_catalog(indices, games).drop("game_name")
    return attempts.withColumnRenamed("base_name", "game_name")


def get_latest_attempts(
    attempts: DataFrame,
    by: Sequence[str] = (),
    busy_users: DataFrame | None = None,
    pair_key: Sequence[str] = PAIR_KEY,
    gather: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate attempts and keep the latest of each form, or the latest two if there is no form.

    This takes one shuffle. Only the rows of `busy_users`, the skewed users with too many rows for
    one task, are pruned beforehand; if not provided, they are detected with a count. For custom
    partitioning, pass `gather`, which performs that shuffle on a subset of the `by` columns.
    """
    key = [*by, *pair_key]
    if busy_users is None:
        busy_users = find_skewed_groups(attempts, ["user_id"])
    if not busy_users.isEmpty():
        pruned = _prune_attempts(attempts.join(busy_users, "user_id", "left_semi"), key)
        attempts = attempts.join(busy_users, "user_id", "left_anti").unionByName(pruned)
    if gather:
        attempts = gather(attempts)

    window = _retest_first_window(key)
    is_latest_of_form = ~lag("form").over(window).eqNullSafe(col("form"))
    is_among_latest_two = (
        first("form").over(window.rowsBetween(Window.unboundedPreceding, 0)).isNull()
        & (dense_rank().over(window) <= 2)
        & ~lag("attempt_id").over(window).eqNullSafe(col("attempt_id"))
    )
    should_keep = when(col("form").isNull(), is_among_latest_two).otherwise(
        is_latest_of_form
    )
    return attempts.withColumn("_counts", should_keep).where("_counts").drop("_counts")


def label_occasions(
    latest_attempts: DataFrame,
    by: Sequence[str] = (),
    pair_key: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Add `occasion` to the output of `get_latest_attempts`.

    The test is form A or, for games without forms, the earlier attempt.
    """
    is_earliest = (
        lead("attempt_id").over(_retest_first_window([*by, *pair_key])).isNull()
    )
    is_test = coalesce(col("form") == "A", is_earliest)
    return latest_attempts.withColumn(
        "occasion", when(is_test, "test").otherwise("retest")
    )


def pair_attempts(
    latest_attempts: DataFrame,
    by: Sequence[str] = (),
    pair_key: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Pivot the output of `get_latest_attempts` to `test`, `retest` and their source `attempts`."""
    key = [*by, *pair_key]
    window = _retest_first_window(key)
    attempt = struct(*latest_attempts.drop(*key).columns)
    # The rows are already sorted for this window, so `lead` is much cheaper than a `groupBy`.
    with_next = latest_attempts.withColumns(
        {
            "_place": F.row_number().over(window),
            "_next_score": lead("score").over(window),
            "_next": lead(attempt).over(window),
        }
    )
    return (
        label_occasions(with_next, by, pair_key)
        .where("_place = 1")
        .select(
            *key,
            expr("if(occasion = 'test', score, _next_score)").alias("test"),
            expr("if(occasion = 'retest', score, NULL)").alias("retest"),
            array_compact(array(attempt, "_next")).alias("attempts"),
        )
    )


def pair_occasions(
    indices: DataFrame,
    games: DataFrame,
    by: Sequence[str] = (),
    series: DataFrame | None = None,
    busy_users: DataFrame | None = None,
) -> DataFrame:
    """Return one row per user, game and index with its `test` and `retest` score.

    Attempts are ordered by `game_time`, then `attempt_id`. A missing occasion is null. If `series`
    is given, all other series are dropped before the shuffle. If `indices` is expensive to
    compute, pass the `busy_users` of its source to avoid computing it twice.
    """
    attempts = merge_forms(indices, games).select(*by, *PAIR_KEY, *ATTEMPT_COLUMNS)
    if series is not None:
        attempts = attempts.join(series, SERIES_KEY, "left_semi")
    if busy_users is None:
        busy_users = find_skewed_groups(indices, ["user_id"])
    return pair_attempts(get_latest_attempts(attempts, by, busy_users), by).drop(
        "attempts"
    )


def _prune_attempts(attempts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the latest two attempts per key and form, in two steps that reduce on the map side.

    The first removes duplicates and the second drops older attempts, however many there are.
    """
    row_number = F.row_number().over(_retest_first_window([*key, "form"]))
    deduplicated = attempts.dropDuplicates([*key, *ATTEMPT_COLUMNS])
    return (
        deduplicated.withColumn("_place", row_number)
        .where("_place <= 2")
        .drop("_place")
    )


def _retest_first_window(key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `key` and ordered by form (B, A, null), then latest first."""
    latest_first = [desc("game_time"), desc("attempt_id")]
    return Window.partitionBy(*key).orderBy(desc_nulls_last("form"), *latest_first)
