"""Run a query or job on a directory of tables, and display or save the result."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame

from mindgauge.plans.cohorts import queries as cohorts
from mindgauge.plans.design import DEFAULT, StudyDesign
from mindgauge.plans.general import queries as general
from mindgauge.plans.literature import queries as literature
from mindgauge.plans.scores import queries as scores
from mindgauge.plans.screening import queries as screening
from mindgauge.plans.sessions import queries as sessions
from mindgauge.plans.structure import queries as structure
from mindgauge.plans.studies import queries as studies
from mindgauge.session import build_session
from mindgauge.sources.stages import StageStore

_QUERY_MODULES = (
    studies,
    cohorts,
    sessions,
    scores,
    screening,
    structure,
    general,
    literature,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all `queries` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries = available_queries()
    args = _build_parser(queries).parse_args(argv)
    query = queries[args.query]
    design = DEFAULT
    if args.design:
        design = StudyDesign.from_dict(
            json.loads(args.design.read_text(encoding="utf-8"))
        )
    if args.rules:
        design = replace(design, rules_dir=args.rules)
    options = {
        "out_dir": args.out,
        "design": design,
        "seed": args.seed,
        "seeds": args.seeds,
    }
    query_params = inspect.signature(query).parameters
    query_kwargs = {
        name: value for name, value in options.items() if name in query_params
    }

    spark = build_session(f"mindgauge {args.query}")
    if args.out:
        settings = {
            "data": args.data,
            "design": design,
            "seed": args.seed,
            "seeds": args.seeds,
        }
        result_store = StageStore(spark, f"{args.out}/results", **settings)
        result_store.stage(args.query, lambda: query(spark, args.data, **query_kwargs))
        print(f"{result_store.folder}/{args.query}")
    else:
        query(spark, args.data, **query_kwargs).show()


def _build_parser(
    queries: dict[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mindgauge", description=__doc__)
    commands = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        docstring = inspect.getdoc(query)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument(
            "--data", required=True, help="folder with the Parquet tables"
        )
        command.add_argument(
            "--out", help="folder for stages and result; a rerun resumes from it"
        )
        command.add_argument(
            "--design", type=Path, help="JSON file with changes to the design"
        )
        command.add_argument(
            "--rules", help="folder of CSV rule sheets to use for index_rules"
        )
        command.add_argument(
            "--seed", type=int, default=1, help="seed of any random draws"
        )
        command.add_argument(
            "--seeds",
            type=int,
            nargs="+",
            default=general.SEEDS,
            help="seeds of compared runs",
        )
    return parser
