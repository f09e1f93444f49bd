"""Scorers for memory tasks."""

from mindgauge.functions.formulas import let, mean, total
from mindgauge.operators.scoring.base import (
    IS_CORRECT,
    Scorer,
    compute_per_subset,
    probit_rate,
    share,
    where,
)

_ITEM_TYPES = {
    item_type: f"t.type = '{item_type}'" for item_type in ("target", "lure", "foil")
}
_SET_SIZES = (3, 5, 7, 9)

# One struct per recall trial: the sequence length and the number of correctly recalled positions.
_HIT_COUNT_EXPR = "size(filter(shown, (token, place) -> token = get(given, place)))"
_RECALL_EXPR = let(
    {"shown": "split(t.cresp, ',')", "given": "split(t.resp, ',')"},
    f"struct(size(shown) AS length, {_HIT_COUNT_EXPR} AS hits)",
)
_SEQUENCE_TRIALS_EXPR = where("t.cresp <> ''")
_RECALLS_EXPR = f"transform({_SEQUENCE_TRIALS_EXPR}, t -> {_RECALL_EXPR})"


def _mean_span(credit_expr: str) -> str:
    """Return SQL for the mean span: minimum length - 0.5 + the sum of each length's mean credit."""
    credits = f"transform(filter(recalls, r -> r.length = span), r -> {credit_expr})"
    mean_credits = f"transform(array_distinct(recalls.length), span -> {mean(credits)})"
    return f"array_min(recalls.length) - 0.5D + {total(mean_credits)}"


def _build_recognition_indices(prefix: str, item_type: str) -> dict[str, str]:
    return {
        f"{prefix}_dprime": f"called_old['{item_type}'] - called_old['foil']",
        f"{prefix}_bias": f"-(called_old['{item_type}'] + called_old['foil']) / 2",
    }


def _accuracy_at_set_size(trial_type: str) -> str:
    return share(IS_CORRECT, where(f"t.level = set_size AND t.type = '{trial_type}'"))


# Cowan (2001): K = set size * (hit rate - false alarm rate).
_CAPACITIES_EXPR = f"""transform(array{_SET_SIZES}, set_size ->
    set_size * ({_accuracy_at_set_size("change")} - (1 - {_accuracy_at_set_size("same")})))"""

SCORERS = (
    Scorer(
        "false_memory",
        terms={
            "called_old": compute_per_subset(
                _ITEM_TYPES, probit_rate("t.resp = 'old'", "subset")
            )
        },
        indices={
            **_build_recognition_indices("tm", "target"),
            **_build_recognition_indices("fm", "lure"),
        },
    ),
    # Stark et al. (2013).
    Scorer(
        "pattern_separation",
        terms={
            "called_similar": compute_per_subset(
                _ITEM_TYPES, share("t.resp = 'similar'", "subset")
            )
        },
        indices={
            "pc": share(IS_CORRECT),
            **{
                f"p_sim_{item_type}": f"called_similar['{item_type}']"
                for item_type in _ITEM_TYPES
            },
            "bps_score": "called_similar['lure'] - called_similar['foil']",
        },
    ),
    # Partial and all-or-nothing credit as in Conway et al. (2005).
    Scorer(
        "span",
        terms={"recalls": _RECALLS_EXPR},
        indices={
            "nc": total("recalls.hits"),
            "max_span": "array_max(filter(recalls, r -> r.hits = r.length).length)",
            "mean_span_pcu": _mean_span("r.hits / r.length"),
            "mean_span_anu": _mean_span("int(r.hits = r.length)"),
        },
    ),
    Scorer(
        "capacity",
        terms={"capacities": _CAPACITIES_EXPR},
        indices={
            **{f"k{size}": f"capacities[{i}]" for i, size in enumerate(_SET_SIZES)},
            "k": mean("filter(capacities, k -> k IS NOT NULL)"),
        },
    ),
)
