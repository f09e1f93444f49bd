"""Scorers for speeded tasks: response times, speed-accuracy trade-offs and condition contrasts."""

from mindgauge.functions.formulas import let, mean, sample_sd, named_struct_expr, total
from mindgauge.operators.scoring.base import (
    IS_CORRECT,
    CORRECT_RTS,
    OVERALL_INDICES,
    HAS_VALID_RT,
    Scorer,
    count,
    detection,
    compute_per_subset,
    share,
    values,
    where,
)

# Direction of each measure: proportion correct, mean correct RT, inverse efficiency score, rate
# correct score and linear integrated speed-accuracy score (Vandierendonck, 2017).
_HIGHER_IS_BETTER = {
    "pc": True,
    "mrt": False,
    "ies": False,
    "rcs": True,
    "lisas": False,
}


def _build_performance_struct(trials: str) -> str:
    """Return SQL for a struct of the five speed and accuracy measures over `trials`."""
    base_stats = named_struct_expr(
        {
            "n": f"size({trials})",
            "nc": count(IS_CORRECT, trials),
            "mrt": mean(f"{where(f'{IS_CORRECT} AND {HAS_VALID_RT}', trials)}.rt"),
            "times": f"{where(HAS_VALID_RT, trials)}.rt",
        }
    )
    pc = "try_divide(b.nc, b.n)"
    error_sd = f"sqrt(try_divide(b.nc * (1 - {pc}), b.n - 1))"
    penalty = f"try_divide((1 - {pc}) * {sample_sd('b.times')}, {error_sd})"
    measures = {
        "pc": pc,
        "mrt": "b.mrt",
        "ies": f"try_divide(b.mrt, {pc})",
        "rcs": f"try_divide(b.nc, {total('b.times')})",
        "lisas": f"b.mrt + if(b.nc = b.n, 0, {penalty})",
    }
    return let({"b": base_stats}, named_struct_expr(measures))


def _build_condition_terms(**conditions: str) -> dict[str, str]:
    """Build the `under` term, which maps each condition to its performance struct."""
    return {
        "under": compute_per_subset(conditions, _build_performance_struct("subset"))
    }


def _build_condition_indices(*conditions: str) -> dict[str, str]:
    return {
        f"{measure}_{condition}": f"under['{condition}'].{measure}"
        for condition in conditions
        for measure in _HIGHER_IS_BETTER
    }


def _build_contrast_indices(prefix: str, easy: str, hard: str) -> dict[str, str]:
    """Build difference scores that are positive when performance is better in `easy`."""
    contrasts = {}
    for measure, higher_is_better in _HIGHER_IS_BETTER.items():
        left, right = (easy, hard) if higher_is_better else (hard, easy)
        difference = f"under['{left}'].{measure} - under['{right}'].{measure}"
        contrasts[f"{prefix}_{measure}"] = difference
    return contrasts


def _build_cueing_scorer(setting: str, first_cue: str, second_cue: str) -> Scorer:
    """Build a scorer comparing two cues, separately and pooled, with no cue (Fan et al., 2002)."""
    return Scorer(
        "cueing",
        setting=setting,
        terms=_build_condition_terms(
            baseline="t.cue = 'none'",
            first=f"t.cue = '{first_cue}'",
            second=f"t.cue = '{second_cue}'",
            either=f"t.cue IN ('{first_cue}', '{second_cue}')",
        ),
        indices={
            **_build_contrast_indices(setting, easy="either", hard="baseline"),
            **_build_contrast_indices(
                f"{setting}_{first_cue}", easy="first", hard="baseline"
            ),
            **_build_contrast_indices(
                f"{setting}_{second_cue}", easy="second", hard="baseline"
            ),
        },
    )


_RT_INDICES = {"mrt": mean(CORRECT_RTS), "rtsd": sample_sd(CORRECT_RTS)}
_CHANNELS = {
    "aud": "t.strand = 'aud'",
    "vis": "t.strand = 'vis'",
    "both": "t.strand IN ('aud', 'vis')",
}
# The go RT at the quantile given by the failed-stop rate. The rank uses integer ceiling division.
_FAILED_STOP_COUNT_EXPR = count(f"NOT {IS_CORRECT}", "stops")
_NTH_GO_RT_EXPR = let(
    {"times": f"sort_array({where(HAS_VALID_RT, 'goes')}.rt)"},
    f"""CASE WHEN size(stops) > 0 THEN get(times, int(greatest(
        (bigint(size(times)) * {_FAILED_STOP_COUNT_EXPR} + size(stops) - 1) div size(stops), 1)) - 1) END""",
)

SCORERS = (
    Scorer("rt", indices=_RT_INDICES),
    Scorer(
        "speed_accuracy",
        terms={"overall": _build_performance_struct("trials")},
        indices={
            "nc": count(IS_CORRECT),
            "rtsd": sample_sd(CORRECT_RTS),
            **{measure: f"overall.{measure}" for measure in _HIGHER_IS_BETTER},
        },
    ),
    Scorer(
        "congruency",
        terms=_build_condition_terms(con="t.type = 'con'", inc="t.type = 'inc'"),
        indices={
            **OVERALL_INDICES,
            **_build_condition_indices("con", "inc"),
            **_build_contrast_indices("cong_eff", easy="con", hard="inc"),
        },
    ),
    Scorer(
        "switching",
        terms=_build_condition_terms(
            repeat="t.task = get(trials, i - 1).task",
            switch="t.task <> get(trials, i - 1).task",
        ),
        indices={
            **OVERALL_INDICES,
            **_build_condition_indices("repeat", "switch"),
            **_build_contrast_indices("switch_cost", easy="repeat", hard="switch"),
        },
    ),
    _build_cueing_scorer("alert", "aud", "vis"),
    _build_cueing_scorer("orient", "endo", "exo"),
    Scorer(
        "detection",
        terms={"found": detection("trials")},
        indices={
            "dprime": "found.dprime",
            "omissions": "found.omissions",
            "commissions": "found.commissions",
            "nc": count(IS_CORRECT),
            **_RT_INDICES,
        },
    ),
    Scorer(
        "dual_stream",
        terms={
            **_build_condition_terms(**_CHANNELS),
            "found": compute_per_subset(_CHANNELS, detection("subset")),
        },
        indices={
            **_build_condition_indices(*_CHANNELS),
            **{
                f"dprime_{channel}": f"found['{channel}'].dprime"
                for channel in _CHANNELS
            },
        },
    ),
    # Estimate SSRT with the integration method of Verbruggen et al. (2019).
    Scorer(
        "stop_signal",
        terms={
            "goes": where("t.type = 'go'"),
            "stops": where("t.type = 'stop'"),
            "delay": mean(values("level", "stops")),
            "nth_time": _NTH_GO_RT_EXPR,
        },
        indices={
            "pc_all": share(IS_CORRECT, "concat(goes, stops)"),
            "pc_go": share(IS_CORRECT, "goes"),
            "pc_stop": share(IS_CORRECT, "stops"),
            "mean_ssd": "delay",
            "rt_nth": "nth_time",
            "ssrt": "nth_time - delay",
        },
    ),
)
