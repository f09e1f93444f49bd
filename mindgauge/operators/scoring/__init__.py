"""Indices computed from the trials of a session.

All games are scored in one scan. Each session evaluates only its own scorer, on the trials nested
in its row, so scoring needs no shuffle and works unchanged on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from mindgauge.functions.formulas import let
from mindgauge.functions.numeric import finite_or_null
from mindgauge.operators.scoring import counts, memory, perception, speed
from mindgauge.operators.scoring.base import IS_CORRECT, Scorer, where

SCORERS: tuple[Scorer, ...] = (
    *counts.SCORERS,
    *speed.SCORERS,
    *memory.SCORERS,
    *perception.SCORERS,
)


def get_scorers_by_name(name: str) -> tuple[Scorer, ...]:
    """Return the built-in scorers with the given name, one per setting."""
    matches = tuple(scorer for scorer in SCORERS if scorer.name == name)
    if not matches:
        raise ValueError(f"there is no scorer {name!r}")
    return matches


def score_sessions(
    sessions: DataFrame,
    key: Sequence[str] = ("session_id",),
    keep: Sequence[str] = ("user_id", "game_id", "game_name", "game_time"),
    scorers: Sequence[Scorer] = SCORERS,
) -> DataFrame:
    """Return one row per session and index: `key`, `index_name`, the `keep` columns and `score`.

    Sessions need typed `trials` and their game's `scorer` and `setting`. The first of `scorers`
    that matches both is used, and sessions without a match are dropped. An undefined score is
    null.
    """
    branches = " ".join(
        f"WHEN {scorer.applies()} THEN {scorer.scores()}" for scorer in scorers
    )
    # Binding `trials` stops Spark from extracting the fields of all scorers for every session.
    score_map = expr(let({"trials": "trials"}, f"CASE {branches} END"))
    scores = explode(score_map).alias("index_name", "score")
    return sessions.select(*key, *keep, scores).select(
        *key, "index_name", *keep, finite_or_null("score").alias("score")
    )


def score_items(sessions: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per session, with an `items` map from each item shown to its score.

    Each item is scored on its last trial: its points in a points-based game, otherwise 1 if
    correct and 0 if not.
    """
    last_trial_expr = "element_at(newest_first, int(array_position(shown, item)))"
    score_expr = let(
        {"t": last_trial_expr}, f"if(scorer = 'points', t.points, double({IS_CORRECT}))"
    )
    items_expr = let(
        {
            "newest_first": f"reverse({where('t.item IS NOT NULL')})",
            "shown": "newest_first.item",
        },
        f"map_from_entries(transform(array_distinct(shown), item -> struct(item, {score_expr})))",
    )
    return sessions.select(*keep, expr(items_expr).alias("items"))
