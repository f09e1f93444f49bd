"""The scorer definition and SQL expression helpers shared by the scorers.

Formulas are Spark SQL expressions over `trials`, an array of structs. In a condition, `t` is the
trial and `i` its index. A trial is correct only if `acc` is 1; null counts as incorrect.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from mindgauge.functions.formulas import (
    let,
    sql_literal,
    map_expr,
    mean,
    named_struct_expr,
)
from mindgauge.functions.normal import normal_quantile
from mindgauge.operators.parsing import TRIAL_FIELDS

IS_CORRECT = "t.acc <=> 1"
HAS_VALID_RT = "t.rt > 0"


@dataclass(frozen=True)
class Scorer:
    """Index definitions for the games whose catalog entry references this scorer.

    `indices` maps each index name to its formula. `terms` are named intermediate results, each
    computed once per session. If `setting` is given, only games with that setting are scored.
    """

    name: str
    indices: Mapping[str, str]
    terms: Mapping[str, str] = field(default_factory=dict)
    setting: str | None = None

    def applies(self) -> str:
        """Return the SQL predicate matching the sessions that this scorer handles."""
        name_matches = f"scorer = {sql_literal(self.name)}"
        return (
            name_matches
            if self.setting is None
            else f"{name_matches} AND setting = {sql_literal(self.setting)}"
        )

    def scores(self) -> str:
        """Return the SQL expression for a session's map of index name to score."""
        score_exprs = {
            name: f"double({formula})" for name, formula in self.indices.items()
        }
        formula = let(self.terms, map_expr(score_exprs))
        # Formulas scan the trials many times, so extract the referenced fields only once.
        used_fields = [
            f"trials.{name}"
            for name in TRIAL_FIELDS
            if re.search(rf"\b{name}\b", formula)
        ]
        return (
            let({"trials": f"arrays_zip({', '.join(used_fields)})"}, formula)
            if used_fields
            else formula
        )


def where(condition: str, trials: str = "trials") -> str:
    """Return SQL that filters `trials` by `condition`."""
    return f"filter({trials}, (t, i) -> {condition})"


def count(condition: str, trials: str = "trials") -> str:
    """Return SQL that counts the trials matching `condition`."""
    return f"size({where(condition, trials)})"


def share(condition: str, trials: str = "trials") -> str:
    """Return SQL for the proportion of trials matching `condition`; null if `trials` is empty."""
    return let({"pool": trials}, f"try_divide({count(condition, 'pool')}, size(pool))")


def values(field_name: str, trials: str = "trials") -> str:
    """Return SQL for the non-null values of a trial field."""
    return f"{where(f't.{field_name} IS NOT NULL', trials)}.{field_name}"


def compute_per_subset(conditions: Mapping[str, str], formula: str) -> str:
    """Return SQL mapping each condition name to `formula` over its trials, bound as `subset`."""
    subsets = map_expr(
        {name: where(condition) for name, condition in conditions.items()}
    )
    return f"transform_values({subsets}, (label, subset) -> {formula})"


def probit_rate(condition: str, trials: str) -> str:
    """Return SQL for the normal quantile of a response rate; null if `trials` is empty.

    The log-linear correction (Hautus, 1995) avoids rates of exactly 0 or 1.
    """
    rate = f"({count(condition, trials)} + 0.5D) / (size({trials}) + 1)"
    return f"if(size({trials}) > 0, {normal_quantile(rate)}, NULL)"


def detection(trials: str) -> str:
    """Return SQL for a signal detection struct of `dprime`, `omissions` and `commissions`.

    Targets are the signal trials; lures and foils are the noise trials.
    """
    # The false alarm rate is one minus the correct rejection rate, so
    # z(false alarms) = -z(correct rejections) and the two quantiles can be summed.
    probits = (
        f"transform(array(signal, noise), side -> {probit_rate(IS_CORRECT, 'side')})"
    )
    return let(
        {
            "signal": where("t.type = 'target'", trials),
            "noise": where("t.type IN ('lure', 'foil')", trials),
        },
        named_struct_expr(
            {
                "dprime": f"aggregate({probits}, 0D, (so_far, z) -> so_far + z)",
                "omissions": count(f"NOT {IS_CORRECT}", "signal"),
                "commissions": count(f"NOT {IS_CORRECT}", "noise"),
            }
        ),
    )


CORRECT_RTS = f"{where(f'{IS_CORRECT} AND {HAS_VALID_RT}')}.rt"
OVERALL_INDICES = {"pc": share(IS_CORRECT), "mrt": mean(CORRECT_RTS)}
