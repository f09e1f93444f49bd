"""Study design configuration that jobs take as an argument, and its defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any, Self

from mindgauge.operators.cohorts import Cohort, Condition

_BATTERY_PROJECTS = ("Battery A", "Battery B", "Battery C", "Battery D", "Battery E")


@dataclass(frozen=True)
class StudyDesign:
    """Cohort definitions, identifiers and thresholds shared across jobs."""

    # Users who took the battery once.
    single: Cohort = Cohort(
        "single",
        (
            Condition("participants", "school", values=("Velmora", "Ostrelle")),
            Condition("projects", "course_name", values=_BATTERY_PROJECTS),
        ),
    )
    # Users who played the games on two occasions.
    retest: Cohort = Cohort(
        "retest",
        (
            Condition(
                "participants",
                "school",
                values=("Velmora Lab", "Quenlow Lab", "Tarnwick Lab"),
            ),
            Condition("participants", "grade", pattern="2.+ intake"),
        ),
    )
    # The projects that a user must complete.
    battery_projects: Sequence[str] = _BATTERY_PROJECTS
    # The values of `check_result` that select an index for the structure analysis.
    selected_results: Sequence[str] = ("target", "target-alt2")
    # The ability dimensions, in reporting order.
    dimensions: Sequence[str] = (
        "attention",
        "control",
        "reasoning",
        "updating",
        "span",
        "recall",
        "speed",
        "perception",
    )
    # The schools whose users are also analysed as a separate subgroup.
    main_schools: Sequence[str] = ("Velmora", "Velmora Lab")
    # The abbreviation of the self-paced game in which fast responses indicate careless responding.
    careless_game: str = "TLogB"
    # The reasoning test used to validate the general factor, and therefore excluded from fitting.
    criterion_game: str = "Mosaic"
    criterion_index: str = "nc_test"
    # The minimum test-retest ICC for an index to be included in the factor analysis.
    min_icc: float = 0.5
    # Task set resampling: the number of set sizes and the number of draws per size.
    n_set_sizes: int = 10
    n_draws: int = 100
    # A directory of CSV rule sheets to read instead of the `index_rules` table.
    rules_dir: str | None = None

    def __post_init__(self):
        for field in fields(self):
            if isinstance(field.default, tuple) and isinstance(
                getattr(self, field.name), str
            ):
                raise ValueError(f"{field.name} must be a list, not one text")

    @property
    def cohorts(self) -> tuple[Cohort, Cohort]:
        """The single-occasion and retest cohorts."""
        return self.single, self.retest

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Self:
        """Build a design from parsed JSON or YAML, using defaults for missing keys."""
        cohorts = {
            name: Cohort(
                name, tuple(Condition(**condition) for condition in settings[name])
            )
            for name in ("single", "retest")
            if name in settings
        }
        return cls(**{**settings, **cohorts})


DEFAULT = StudyDesign()
