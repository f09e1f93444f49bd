"""Scorers for perceptual precision: thresholds, errors and the Weber fraction."""

from mindgauge.functions.formulas import let, sql_literal, mean, total
from mindgauge.functions.normal import normal_upper_tail
from mindgauge.operators.scoring.base import (
    IS_CORRECT,
    OVERALL_INDICES,
    Scorer,
    values,
    where,
)

_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_NUMBER_PATTERN = sql_literal(rf"\A{_DECIMAL_PATTERN}\z")
_POINT_PATTERN = sql_literal(rf"\A{_DECIMAL_PATTERN},{_DECIMAL_PATTERN}\z")
_REFERENCE_FRAMES = {"allo": "'allo'", "ego": "'ego'", "both": "'allo', 'ego'"}

_ABSOLUTE_ERROR_EXPR = "abs(double(t.resp) - double(t.cresp))"
_ANGULAR_ERROR_EXPR = let(
    {"turn": f"{_ABSOLUTE_ERROR_EXPR} % 360"}, "least(turn, 360 - turn)"
)
_EUCLIDEAN_ERROR_EXPR = """hypot(
    double(substring_index(t.resp, ',', 1)) - double(substring_index(t.cresp, ',', 1)),
    double(substring_index(t.resp, ',', -1)) - double(substring_index(t.cresp, ',', -1)))"""


def _build_error_terms(pattern: str, error_expr: str) -> dict[str, str]:
    """Build the `misses` term, an array of per-trial strand and error.

    Only trials whose `resp` and `cresp` both match `pattern` are included.
    """
    valid_trials = where(f"t.resp RLIKE {pattern} AND t.cresp RLIKE {pattern}")
    return {
        "misses": f"transform({valid_trials}, t -> struct(t.strand AS strand, {error_expr} AS error))"
    }


def _build_error_indices(
    index_name: str, log_index_name: str, errors: str = "misses"
) -> dict[str, str]:
    return {
        index_name: mean(f"{errors}.error"),
        log_index_name: mean(f"transform({errors}, miss -> log1p(miss.error))"),
    }


def _build_error_indices_per_frame() -> dict[str, str]:
    indices = {}
    for frame, strands in _REFERENCE_FRAMES.items():
        frame_errors = where(f"t.strand IN ({strands})", "misses")
        indices |= _build_error_indices(
            f"mean_dist_err_{frame}", f"mean_log_err_{frame}", frame_errors
        )
    return indices


# Halberda et al. (2008): the probability of discriminating numerosities a and b is the normal CDF
# of |a - b| / (w * sqrt(a^2 + b^2)). The Weber fraction w is fitted by grid search from 0.01 to 1
# in steps of 0.01.
_COMPARISON_TRIALS_EXPR = where(
    "t.n_left > 0 AND t.n_right > 0 AND t.n_left <> t.n_right"
)
_OUTCOMES_EXPR = f"""transform({_COMPARISON_TRIALS_EXPR}, t -> struct(
    abs(t.n_left - t.n_right) / hypot(t.n_left, t.n_right) AS ease, {IS_CORRECT} AS is_right))"""
_OUTCOME_COUNTS_EXPR = """transform(array_distinct(outcomes.ease), ease -> struct(
    ease AS ease,
    size(filter(outcomes, o -> o.ease = ease AND o.is_right)) AS n_right,
    size(filter(outcomes, o -> o.ease = ease AND NOT o.is_right)) AS n_wrong))"""
_ERROR_RATES_EXPR = f"""transform(
    transform(tallies.ease, ease -> ease / w), z -> greatest({normal_upper_tail("z")}, 1e-9D))"""
_LOG_LIKELIHOOD_EXPR = total(f"""zip_with(tallies, {_ERROR_RATES_EXPR},
    (tally, rate) -> tally.n_right * log1p(-rate) + tally.n_wrong * ln(rate))""")
_LOG_LIKELIHOOD_GRID_EXPR = (
    f"transform(transform(sequence(1, 100), n -> n / 100), w -> {_LOG_LIKELIHOOD_EXPR})"
)
_BEST_FIT_POSITION_EXPR = let(
    {"best": "array_max(fits)"},
    "array_position(transform(fits, fit -> fit >= best - 1e-9D), true)",
)

SCORERS = (
    Scorer(
        "staircase",
        terms={
            "levelled": where("t.level IS NOT NULL"),
            "steps": where("NOT t.level <=> get(levelled, i - 1).level", "levelled")
            + ".level",
            "last_block": "array_max(levelled.block)",
        },
        indices={
            # A reversal is a local maximum or minimum. Endpoints compare to null and are dropped.
            "thresh_peak_valley": mean(
                "filter(steps, (x, i) -> (x > get(steps, i - 1)) = (x > get(steps, i + 1)))"
            ),
            "thresh_last_block": mean(values("level", where("t.block = last_block"))),
        },
    ),
    Scorer(
        "error",
        setting="line",
        terms=_build_error_terms(_NUMBER_PATTERN, _ABSOLUTE_ERROR_EXPR),
        indices=_build_error_indices("mean_abs_err", "mean_log_err"),
    ),
    Scorer(
        "error",
        setting="angle",
        terms=_build_error_terms(_NUMBER_PATTERN, _ANGULAR_ERROR_EXPR),
        indices=_build_error_indices("mean_ang_err", "mean_log_err"),
    ),
    Scorer(
        "error",
        setting="plane",
        terms=_build_error_terms(_POINT_PATTERN, _EUCLIDEAN_ERROR_EXPR),
        indices=_build_error_indices_per_frame(),
    ),
    Scorer(
        "weber",
        terms={
            "outcomes": _OUTCOMES_EXPR,
            "tallies": _OUTCOME_COUNTS_EXPR,
            "fits": _LOG_LIKELIHOOD_GRID_EXPR,
        },
        indices={
            **OVERALL_INDICES,
            "w": f"if(size(tallies) > 0, {_BEST_FIT_POSITION_EXPR} / 100, NULL)",
        },
    ),
)
