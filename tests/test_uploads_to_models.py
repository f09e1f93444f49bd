"""Test raw uploads through to factor models, using a synthetic battery with a known general factor."""

import csv
from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd

from mindgauge import cli
from tests.builders import NOON, make_game, read_rows, session, write_tables
from tests.test_general_factor import generate_one_factor_data

LOADINGS = [0.8, 0.8, 0.7, 0.7, 0.6, 0.5]
N_USERS = 300
UNRELIABLE, RARE = 6, 7


def write_battery_tables(output_dir, study, school):
    abilities = generate_one_factor_data([*LOADINGS, 0, 0], N_USERS)
    noise = np.random.default_rng(1).normal(scale=5, size=(*abilities.shape, 2))
    noise[:, UNRELIABLE] *= 40
    response_times = 1000 + 100 * abilities[:, :, None] + noise
    session_keys = product(
        range(N_USERS), range(8 if study == "retest" else 6), range(2)
    )
    sessions = [
        session(
            session_id,
            [{"acc": 1, "rt": response_times[user_id, game_id, day]}],
            user_id=user_id,
            game_id=game_id,
            project_id=1,
            game_time=NOON.replace(day=1 + day),
        )
        for session_id, (user_id, game_id, day) in enumerate(session_keys)
        if game_id != RARE or user_id == 0
    ]
    games = [make_game(game_id, scorer="rt") for game_id in range(8)]
    rule = {
        "index_name": "mrt",
        "dimension": "speed",
        "check_result": "target",
        "reversed": "f",
    }
    participant_fields = {"school": school, "grade": "24 intake"}
    return write_tables(
        output_dir,
        game_sessions=sessions,
        games=games,
        index_rules=[
            {"rule_no": n, "study": study, **rule, **g} for n, g in enumerate(games)
        ],
        participants=[
            {"user_id": user_id, **participant_fields} for user_id in range(N_USERS)
        ],
        projects=[(1, "Battery A", 1, "Battery A")],
        enrolments=[(user_id, user_id, 1, 1, 100) for user_id in range(N_USERS)],
    )


def test_factor_report_accepts_csv_rules_and_reports_status_of_every_index(
    spark, tmp_path, capsys
):
    data_dir = write_battery_tables(tmp_path / "data", "retest", "Quenlow Lab")
    rules = read_rows(data_dir, "index_rules")
    rules_dir = tmp_path / "rules"
    rules_dir.mkdir()
    with open(
        rules_dir / "retest.csv", "w", encoding="utf-8-sig", newline=""
    ) as csv_file:
        csv.writer(csv_file).writerows([rules[0].keys(), *map(dict.values, rules)])
    pd.DataFrame({"rule_no": [0]}).to_parquet(f"{data_dir}/index_rules.parquet")

    options = {
        "--data": data_dir,
        "--out": f"{tmp_path}/out",
        "--rules": str(rules_dir),
    }
    cli.main(
        ["uploads_factor_report", *(arg for pair in options.items() for arg in pair)]
    )
    report_df = pd.read_parquet(capsys.readouterr().out.strip()).sort_values(
        "game_name"
    )
    statuses = report_df.groupby(["cohort", "n_factors"])["status"].agg(list)
    assert statuses["whole", 3] == ["fitted"] * 6 + ["unreliable", "sparse"]
    assert statuses["whole", 6] == ["skipped"] * 6 + ["unreliable", "sparse"]
    assert statuses["main", 3] == ["sparse"] * 6 + ["unreliable", "sparse"]
    fitted_df = report_df.dropna(
        subset=["loadings", "communality", "min_pair_n"], how="all"
    )
    assert (
        list(fitted_df["loadings"].map(len)) == [3] * 6
        and fitted_df["min_pair_n"].min() > 280
    )
    output_tables = {
        path.name for path in (tmp_path / "out" / "factor_report").iterdir()
    }
    assert {
        "guessing_shares",
        "reliability",
        "correlations",
        "factor_counts",
        "loadings",
    } <= output_tables
