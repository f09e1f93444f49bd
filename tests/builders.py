"""Builders for small test tables. All rows are synthetic."""

import json
import math
import random
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mindgauge.sources.schemas import SCHEMAS

NOON = datetime(2024, 9, 1, 12)

_OPTIONAL_COLUMNS = {
    "game_sessions": ["project_id", "game_version", "game_duration", "game_data"],
    "index_scores": ["score"],
    "participants": ["school", "grade", "user_name"],
    "enrolments": ["progress"],
    "platform_scores": ["project_id", "ab_type", "ab_name_first"],
    "games": ["setting", "rule_from", "rule_to", "payload_field"],
    "index_rules": ["dimension", "reversed", "skew_fix", "chance"],
    "study_terms": ["occurrence"],
    "term_labels": ["meta_name"],
    "activation_maps": ["activation"],
}
_TABLES_WITH_DUPLICATES = (
    "game_sessions",
    "index_scores",
    "course_games",
    "study_terms",
    "term_labels",
    "activation_maps",
)


def make_arrow_table(rows, ddl):
    """Build an Arrow table from dicts or tuples, filling missing fields with null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, ddl):
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def table(spark, name, rows):
    return make_df(spark, rows, SCHEMAS[name])


def write_tables(data_dir, **rows_by_table):
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), ddl),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_dirty_tables(data_dir):
    """Return each table's rows with a few nulls, non-finite values and duplicates injected."""
    rng = random.Random(3)
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    for name, columns in _OPTIONAL_COLUMNS.items():
        overrides_by_row = {}
        for row in tables[name]:
            overrides = {}
            if rng.random() < 0.04:
                column = rng.choice(columns)
                is_double = isinstance(row[column], float)
                overrides[column] = (
                    rng.choice([None, math.nan, -math.inf]) if is_double else None
                )
            row |= overrides_by_row.setdefault(str(row), overrides)
    for name in _TABLES_WITH_DUPLICATES:
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 20)
    return tables


def make_game(game_id, abbr=None, **rules):
    abbr = abbr or f"G{game_id}x"
    identifiers = {
        "game_id": game_id,
        "game_name": f"Game {abbr}",
        "game_name_abbr": abbr,
    }
    return {**identifiers, "needs_keyboard": False, "right_is_key": False, **rules}


def session(session_id, trials, **overrides):
    """Build a session row. A list of trials is serialized to JSON; other payloads are unchanged."""
    return {
        "session_id": session_id,
        "user_id": 1,
        "game_id": 1,
        "game_version": "1.0.0",
        "game_time": NOON,
        "uploaded_at": NOON,
        "game_data": json.dumps(trials) if isinstance(trials, list) else trials,
        **overrides,
    }


def make_attempt(attempt_id, game, score, day=1, user_id=1, index_name="nc"):
    return {
        "attempt_id": attempt_id,
        "user_id": user_id,
        "game_id": game["game_id"],
        "game_name": game["game_name"],
        "game_time": NOON.replace(day=day),
        "index_name": index_name,
        "score": score,
    }


def make_variable_names(count):
    return [f"v{i:02}" for i in range(count)]


def profiles(spark, matrix):
    """Build a DataFrame with one profile per matrix row, treating NaN as a missing value."""
    names = make_variable_names(matrix.shape[1])
    rows = [
        (
            user_id,
            [(name, value) for name, value in zip(names, row) if not np.isnan(value)],
        )
        for user_id, row in enumerate(matrix.tolist())
    ]
    return make_df(spark, rows, "user_id bigint, profile map<string, double>")


def correlations(spark, matrices, n_cases=100):
    """Build a correlation table from matrices keyed by `cohort`, converting NaN to null."""
    rows = [
        (cohort, x, y, n_cases, None if np.isnan(r) else r)
        for cohort, matrix in matrices.items()
        for x, row in zip(
            make_variable_names(len(matrix)), np.asarray(matrix, dtype=float).tolist()
        )
        for y, r in zip(make_variable_names(len(matrix)), row)
    ]
    ddl = (
        "cohort string, variable_x string, variable_y string, n_cases bigint, r double"
    )
    return make_df(spark, rows, ddl)
