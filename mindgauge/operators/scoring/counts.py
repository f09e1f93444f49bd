"""Scorers based on response counts and point totals."""

from mindgauge.functions.formulas import mean, total
from mindgauge.operators.scoring.base import (
    IS_CORRECT,
    HAS_VALID_RT,
    Scorer,
    count,
    share,
    values,
    where,
)

_ACCURACY_INDICES = {"nc": count(IS_CORRECT), "pc": share(IS_CORRECT)}


def _count_correct(*strands: str) -> str:
    strands_sql = ", ".join(f"'{strand}'" for strand in strands)
    return count(f"{IS_CORRECT} AND t.strand IN ({strands_sql})")


def _sum_points(strand: str) -> str:
    return total(values("points", where(f"t.strand = '{strand}'")))


def _filter_test_pairs(stimulus: str, without: str) -> str:
    return where(
        f"contains(t.item, '{stimulus}') AND NOT contains(t.item, '{without}')",
        "tested",
    )


SCORERS = (
    Scorer(
        "accuracy",
        setting="phases",
        indices={
            **_ACCURACY_INDICES,
            "nc_prac": _count_correct("prac"),
            "nc_test": _count_correct("test"),
            "nc_total": _count_correct("prac", "test"),
        },
    ),
    Scorer(
        "accuracy",
        setting="faces",
        indices={
            **_ACCURACY_INDICES,
            "fnn": _count_correct("name"),
            "fno": _count_correct("job"),
            "fntotal": _count_correct("name", "job"),
        },
    ),
    Scorer("accuracy", indices=_ACCURACY_INDICES),
    # Unanswered trials count as neither correct nor incorrect.
    Scorer(
        "corrected_count",
        indices={"nc_cor": f"{count(IS_CORRECT)} - {count('t.acc = 0')}"},
    ),
    # Frank et al. (2004): stimulus A is rewarded most often and B least often.
    Scorer(
        "selection_learning",
        terms={"tested": where("t.strand = 'test'")},
        indices={
            "pc_learn": share(IS_CORRECT, where("t.strand = 'learn'")),
            "pc_test": share(IS_CORRECT, "tested"),
            "pc_approach": share(IS_CORRECT, _filter_test_pairs("A", without="B")),
            "pc_avoid": share(IS_CORRECT, _filter_test_pairs("B", without="A")),
        },
    ),
    Scorer(
        "planning",
        indices={
            "prop_perfect": share(
                f"{IS_CORRECT} AND t.moves = t.minmove", where("t.minmove IS NOT NULL")
            ),
            "mrt_init": mean(f"{where(HAS_VALID_RT)}.rt"),
        },
    ),
    Scorer(
        "points",
        setting="components",
        terms={strand: _sum_points(strand) for strand in ("aud", "mem", "vis")},
        indices={
            "score_aud": "aud",
            "score_mem": "mem",
            "score_vis": "vis",
            "score_total": "aud + mem + vis",
        },
    ),
    Scorer(
        "points", setting="mean", indices={"mean_score": mean(values("escortscore"))}
    ),
    Scorer("points", setting="sum", indices={"nc_score": total(values("points"))}),
)
