"""Row-by-row Python reference implementations of parsing, validation, scoring and pairing."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime, time
from fractions import Fraction
from itertools import groupby
from statistics import NormalDist, fmean, stdev

import numpy as np

Z = NormalDist().inv_cdf
INTEGER_FIELDS = ("acc", "block", "n_left", "n_right", "minmove", "moves")
DOUBLE_FIELDS = ("rt", "level", "points", "escortscore")
STRING_FIELDS = (
    "resp",
    "cresp",
    "device",
    "type",
    "status",
    "item",
    "strand",
    "task",
    "cue",
)
MEASURES = ("pc", "mrt", "ies", "rcs", "lisas")


def raw_trials(payload):
    """Parse trials into dicts of strings with lowercase keys, or return None if malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    def to_string(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    try:
        parsed = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return None
    if not (
        isinstance(parsed, list) and parsed and all(isinstance(t, dict) for t in parsed)
    ):
        return None
    return [{key.lower(): to_string(value) for key, value in t.items()} for t in parsed]


def parse_typed_trials(session, game):
    def parse_number(text, is_integer):
        if not re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", text or ""
        ):
            return None
        value = json.loads(text)
        if is_integer:
            return (
                value if isinstance(value, int) and -(2**31) <= value < 2**31 else None
            )
        return float(value) if math.isfinite(value) else None

    keys = {
        name: (game.get(f"{name}_key") or name).lower()
        for name in (*INTEGER_FIELDS, *DOUBLE_FIELDS)
    }
    return [
        {
            name: parse_number(raw.get(key), name in INTEGER_FIELDS)
            for name, key in keys.items()
        }
        | {name: raw.get(name) for name in STRING_FIELDS}
        for raw in raw_trials(session["game_data"]) or []
    ]


def start_of_day(day):
    return day and datetime.combine(day, time())


def extract_major_version(session):
    match = re.search(r"([0-9]+)\.[0-9]+\.[0-9]+", session["game_version"] or "")
    return int(match[1]) if match and int(match[1]) < 2**63 else None


def is_valid(session, game, latest):
    raw = raw_trials(session["game_data"])
    played_at = session["game_time"]
    if raw is None:
        return False
    start = start_of_day(game.get("rule_from"))
    end = start_of_day(game.get("rule_to"))
    in_period = {
        "exempt": True,
        "blackout": (start and played_at < start) or (end and played_at > end),
        "cutover": start and played_at > start,
    }.get(
        game.get("date_rule"),
        extract_major_version(session) is not None
        and extract_major_version(session) == latest,
    )

    devices = [t.get("device") for t in raw]
    if game["right_is_key"]:
        devices = [
            {None: None, "right": "keyboard"}.get(t.get("resp"), t.get("device"))
            for t in raw
        ]
    used_keyboard = any("device" in t for t in raw) and all(
        device is not None and "mouse" not in device.split("-") for device in devices
    )

    field = game.get("payload_field") and game["payload_field"].lower()
    values = [t[field] for t in raw if t.get(field) is not None]
    passes_payload_rule = {
        "present": any(field in t for t in raw),
        "digit": any(re.search("[0-9]", value) for value in values),
        "equals": game.get("payload_value") in values,
    }.get(game.get("payload_rule"), True)
    return bool(
        in_period
        and passes_payload_rule
        and (used_keyboard or not game["needs_keyboard"])
    )


def valid_sessions(sessions, games):
    """Yield each distinct valid session with its game and its corrected trials."""
    games_by_id = {game["game_id"]: game for game in games}
    latest = defaultdict(int)
    for session in sessions:
        latest[session["game_id"]] = max(
            latest[session["game_id"]], extract_major_version(session) or 0
        )
    for session in {s["session_id"]: s for s in sessions}.values():
        game = games_by_id.get(session["game_id"])
        if game and is_valid(session, game, latest[session["game_id"]]):
            trials = parse_typed_trials(session, game)
            if session["game_time"] < (
                start_of_day(game.get("rescore_before")) or datetime.min
            ):
                for t in trials:
                    answered = t["resp"] is not None and t["cresp"] is not None
                    t["acc"] = int(
                        answered and {*t["cresp"].split(",")} <= {*t["resp"].split(",")}
                    )
            yield session, game, trials


def attempts(sessions, games, trial_slice=slice(None)):
    """Score a slice of each valid session's trials and return rows in the score archive format."""
    return [
        {
            "attempt_id": session["session_id"],
            "index_name": name,
            "user_id": session["user_id"],
            "game_id": session["game_id"],
            "game_name": game["game_name"],
            "game_time": session["game_time"],
            "score": value,
        }
        for session, game, trials in valid_sessions(sessions, games)
        for name, value in scores(game, trials[trial_slice]).items()
    ]


def scores(game, trials):
    scorer = globals().get(f"score_{game.get('scorer')}")
    return scorer(trials, game.get("setting")) if scorer and trials else {}


def mean(values):
    values = [value for value in values if value is not None]
    return fmean(values) if values else None


def subtract_or_none(a, b):
    return None if a is None or b is None else a - b


def having(trials, field, *values):
    return [t for t in trials if t[field] in values]


def nc(trials):
    return len(having(trials, "acc", 1))


def pc(trials):
    return mean(t["acc"] == 1 for t in trials)


def times(trials):
    return [t["rt"] for t in trials if (t["rt"] or 0) > 0]


def pick_indices(indices, *names):
    return {name: indices[name] for name in names}


def score_speed_accuracy(trials, _=None):
    correct_rts = times(having(trials, "acc", 1))
    all_rts = times(trials)
    mrt, accuracy = mean(correct_rts), pc(trials)
    lisas = mrt if accuracy == 1 else None
    if correct_rts and accuracy < 1 and len(all_rts) > 1:
        lisas = mrt + (1 - accuracy) * stdev(all_rts) / stdev(
            int(t["acc"] != 1) for t in trials
        )
    return {
        "nc": nc(trials),
        "pc": accuracy,
        "mrt": mrt,
        "rtsd": stdev(correct_rts) if len(correct_rts) > 1 else None,
        "ies": mrt / accuracy if correct_rts else None,
        "rcs": nc(trials) / sum(all_rts) if all_rts else None,
        "lisas": lisas,
    }


def score_rt(trials, _):
    return pick_indices(score_speed_accuracy(trials), "mrt", "rtsd")


def score_accuracy(trials, setting):
    indices = {"nc": nc(trials), "pc": pc(trials)}
    if setting == "phases":
        a = nc(having(trials, "strand", "prac"))
        b = nc(having(trials, "strand", "test"))
        indices |= {"nc_prac": a, "nc_test": b, "nc_total": a + b}
    if setting == "faces":
        a = nc(having(trials, "strand", "name"))
        b = nc(having(trials, "strand", "job"))
        indices |= {"fnn": a, "fno": b, "fntotal": a + b}
    return indices


def compute_condition_indices(**conditions):
    metrics = {
        name: score_speed_accuracy(trials) for name, trials in conditions.items()
    }
    return {f"{m}_{name}": metrics[name][m] for name in conditions for m in MEASURES}


def compute_contrast_indices(prefix, easy, hard):
    easy, hard = score_speed_accuracy(easy), score_speed_accuracy(hard)
    return {
        f"{prefix}_{m}": (
            subtract_or_none(easy[m], hard[m])
            if m in ("pc", "rcs")
            else subtract_or_none(hard[m], easy[m])
        )
        for m in MEASURES
    }


def overall(trials):
    return pick_indices(score_speed_accuracy(trials), "pc", "mrt")


def score_congruency(trials, _):
    con = having(trials, "type", "con")
    inc = having(trials, "type", "inc")
    return (
        overall(trials)
        | compute_condition_indices(con=con, inc=inc)
        | compute_contrast_indices("cong_eff", con, inc)
    )


def score_switching(trials, _):
    transitions = [
        (a["task"], b)
        for a, b in zip(trials, trials[1:])
        if None not in (a["task"], b["task"])
    ]
    repeat = [t for prev_task, t in transitions if t["task"] == prev_task]
    switch = [t for prev_task, t in transitions if t["task"] != prev_task]
    return (
        overall(trials)
        | compute_condition_indices(repeat=repeat, switch=switch)
        | compute_contrast_indices("switch_cost", repeat, switch)
    )


def score_cueing(trials, setting):
    cues = {"alert": ("aud", "vis"), "orient": ("endo", "exo")}.get(setting)
    if not cues:
        return {}
    baseline = having(trials, "cue", "none")
    indices = compute_contrast_indices(setting, having(trials, "cue", *cues), baseline)
    for cue in cues:
        indices |= compute_contrast_indices(
            f"{setting}_{cue}", having(trials, "cue", cue), baseline
        )
    return indices


def score_detection(trials, _=None):
    signal = having(trials, "type", "target")
    noise = having(trials, "type", "lure", "foil")
    false_alarms = len(noise) - nc(noise)
    dprime = Z((nc(signal) + 0.5) / (len(signal) + 1)) - Z(
        (false_alarms + 0.5) / (len(noise) + 1)
    )
    return pick_indices(score_speed_accuracy(trials), "nc", "mrt", "rtsd") | {
        "omissions": len(signal) - nc(signal),
        "commissions": false_alarms,
        "dprime": dprime if signal and noise else None,
    }


def score_dual_stream(trials, _):
    conditions = {name: having(trials, "strand", name) for name in ("aud", "vis")}
    conditions["both"] = conditions["aud"] + conditions["vis"]
    dprimes = {
        f"dprime_{name}": score_detection(subset)["dprime"]
        for name, subset in conditions.items()
    }
    return compute_condition_indices(**conditions) | dprimes


def score_stop_signal(trials, _):
    go = having(trials, "type", "go")
    stop = having(trials, "type", "stop")
    sorted_rts = sorted(times(go))
    mean_ssd = mean(t["level"] for t in stop)
    nth_rt = None
    if sorted_rts and stop:
        rank = math.ceil(Fraction(len(sorted_rts) * (len(stop) - nc(stop)), len(stop)))
        nth_rt = sorted_rts[max(rank, 1) - 1]
    accuracies = {"pc_go": pc(go), "pc_stop": pc(stop), "pc_all": pc(go + stop)}
    return accuracies | {
        "mean_ssd": mean_ssd,
        "rt_nth": nth_rt,
        "ssrt": subtract_or_none(nth_rt, mean_ssd),
    }


def score_false_memory(trials, _):
    def probit(trial_type):
        subset = having(trials, "type", trial_type)
        return (
            Z((len(having(subset, "resp", "old")) + 0.5) / (len(subset) + 1))
            if subset
            else None
        )

    indices = {}
    for prefix, trial_type in (("tm", "target"), ("fm", "lure")):
        dprime = indices[f"{prefix}_dprime"] = subtract_or_none(
            probit(trial_type), probit("foil")
        )
        indices[f"{prefix}_bias"] = (
            None if dprime is None else -(probit(trial_type) + probit("foil")) / 2
        )
    return indices


def score_pattern_separation(trials, _):
    similar_rates = {
        f"p_sim_{trial_type}": mean(
            t["resp"] == "similar" for t in having(trials, "type", trial_type)
        )
        for trial_type in ("target", "lure", "foil")
    }
    return similar_rates | {
        "bps_score": subtract_or_none(
            similar_rates["p_sim_lure"], similar_rates["p_sim_foil"]
        ),
        "pc": pc(trials),
    }


def score_span(trials, _):
    hits = defaultdict(list)
    for t in trials:
        if t["cresp"]:
            target, response = t["cresp"].split(","), (
                [] if t["resp"] is None else t["resp"].split(",")
            )
            hits[len(target)].append(sum(a == b for a, b in zip(target, response)))
    partial_credit = sum(fmean(counts) / length for length, counts in hits.items())
    all_or_nothing = sum(
        counts.count(length) / len(counts) for length, counts in hits.items()
    )
    return {
        "nc": sum(map(sum, hits.values())),
        "max_span": max(
            (length for length, counts in hits.items() if length in counts),
            default=None,
        ),
        "mean_span_pcu": min(hits) - 0.5 + partial_credit if hits else None,
        "mean_span_anu": min(hits) - 0.5 + all_or_nothing if hits else None,
    }


def score_staircase(trials, _):
    trials = [t for t in trials if t["level"] is not None]
    levels = [level for level, _ in groupby(t["level"] for t in trials)]
    reversals = [
        b
        for a, b, c in zip(levels, levels[1:], levels[2:])
        if b > max(a, c) or b < min(a, c)
    ]
    last_block = sorted({t["block"] for t in trials} - {None})[-1:]
    return {
        "thresh_peak_valley": mean(reversals),
        "thresh_last_block": mean(
            t["level"] for t in having(trials, "block", *last_block)
        ),
    }


def score_error(trials, setting):
    pattern = ",".join([r"-?[0-9]+(\.[0-9]+)?"] * (2 if setting == "plane" else 1))

    def iter_errors(subset):
        for t in subset:
            if all(
                re.fullmatch(pattern, t[field] or "") for field in ("resp", "cresp")
            ):
                distance = math.dist(
                    *([*map(float, t[field].split(","))] for field in ("resp", "cresp"))
                )
                yield (
                    abs((distance + 180) % 360 - 180)
                    if setting == "angle"
                    else distance
                )

    def average_errors(index_name, suffix, subset):
        return {
            index_name: mean(iter_errors(subset)),
            f"mean_log_err{suffix}": mean(map(math.log1p, iter_errors(subset))),
        }

    if setting == "plane":
        return (
            average_errors(
                "mean_dist_err_allo", "_allo", having(trials, "strand", "allo")
            )
            | average_errors(
                "mean_dist_err_ego", "_ego", having(trials, "strand", "ego")
            )
            | average_errors(
                "mean_dist_err_both", "_both", having(trials, "strand", "allo", "ego")
            )
        )
    index_name = {"line": "mean_abs_err", "angle": "mean_ang_err"}.get(setting)
    return average_errors(index_name, "", trials) if index_name else {}


def score_weber(trials, _):
    comparisons = [(t["n_left"] or 0, t["n_right"] or 0, t["acc"] == 1) for t in trials]
    valid_comparisons = [
        (a, b, is_correct)
        for a, b, is_correct in comparisons
        if min(a, b) > 0 and a != b
    ]

    def iter_log_likelihoods(w):
        for a, b, is_correct in valid_comparisons:
            p_error = max(
                math.erfc(abs(a - b) / (w * math.hypot(a, b) * math.sqrt(2))) / 2, 1e-9
            )
            yield math.log(1 - p_error if is_correct else p_error)

    fits = {step / 100: sum(iter_log_likelihoods(step / 100)) for step in range(1, 101)}
    best_w = min(w for w, fit in fits.items() if fit >= max(fits.values()) - 1e-9)
    return overall(trials) | {"w": best_w if valid_comparisons else None}


def score_capacity(trials, _):
    indices = {}
    for set_size in (3, 5, 7, 9):
        subset = having(trials, "level", set_size)
        rate = subtract_or_none(
            pc(having(subset, "type", "change")),
            subtract_or_none(1, pc(having(subset, "type", "same"))),
        )
        indices[f"k{set_size}"] = None if rate is None else set_size * rate
    return indices | {"k": mean(indices.values())}


def score_corrected_count(trials, _):
    return {"nc_cor": nc(trials) - len(having(trials, "acc", 0))}


def score_selection_learning(trials, _):
    test_trials = having(trials, "strand", "test")
    return {
        "pc_learn": pc(having(trials, "strand", "learn")),
        "pc_test": pc(test_trials),
        "pc_approach": pc(
            [t for t in test_trials if {*(t["item"] or "")} & {"A", "B"} == {"A"}]
        ),
        "pc_avoid": pc(
            [t for t in test_trials if {*(t["item"] or "")} & {"A", "B"} == {"B"}]
        ),
    }


def score_planning(trials, _):
    scorable_trials = [t for t in trials if t["minmove"] is not None]
    return {
        "prop_perfect": mean(
            t["acc"] == 1 and t["moves"] == t["minmove"] for t in scorable_trials
        ),
        "mrt_init": mean(times(trials)),
    }


def score_points(trials, setting):
    def sum_points(subset):
        return sum(t["points"] or 0 for t in subset)

    components = {
        f"score_{s}": sum_points(having(trials, "strand", s))
        for s in ("aud", "mem", "vis")
    }
    return {
        "components": components | {"score_total": sum(components.values())},
        "mean": {"mean_score": mean(t["escortscore"] for t in trials)},
        "sum": {"nc_score": sum_points(trials)},
    }.get(setting, {})


def pairs(attempts, games):
    """Return (user, game name, abbreviation, index, test score, retest score) rows."""
    abbr_by_game = {
        (game["game_id"], game["game_name"]): game["game_name_abbr"] for game in games
    }
    groups = defaultdict(dict)
    for a in attempts:
        name = a["game_name"]
        abbr = abbr_by_game.get((a["game_id"], a["game_name"]))
        form = None
        if abbr is None:
            continue
        if abbr.endswith(("A", "B")):
            name, abbr, form = re.sub("[AB]$", "", name), abbr[:-1], abbr[-1]
        score = (
            a["score"] if a["score"] is not None and math.isfinite(a["score"]) else None
        )
        key = a["user_id"], name, abbr, a["index_name"]
        groups[key][a["game_time"], a["attempt_id"]] = form, score
    rows = []
    for key, group in groups.items():
        history = [group[sort_key] for sort_key in sorted(group)]
        latest_by_form = dict(history)
        if latest_by_form.keys() != {None}:
            rows.append((*key, latest_by_form.get("A"), latest_by_form.get("B")))
        else:
            rows.append((*key, *([score for _, score in history[-2:]] + [None])[:2]))
    return rows


def flag_iqr_outliers(values):
    non_null = [value for value in values if value is not None]
    q1, q3 = np.quantile(non_null, [0.25, 0.75]) if non_null else (0, 0)
    margin = 1.5 * (q3 - q1) + 1e-9
    return [None if v is None else not q1 - margin <= v <= q3 + margin for v in values]


def compute_robust_distances(pairs):
    """Return squared robust distances for an array of pairs, or None if they have no spread."""

    def scaled_mad(points):
        return 1.4826 * np.median(np.abs(points - np.median(points, axis=0)), axis=0)

    if not len(pairs) or scaled_mad(pairs).min() < 1e-9:
        return None
    rotated = (pairs / scaled_mad(pairs)) @ np.array([[1, 1], [1, -1]])
    if scaled_mad(rotated).min() < 1e-9:
        return None
    return (((rotated - np.median(rotated, axis=0)) / scaled_mad(rotated)) ** 2).sum(
        axis=1
    )


def agreement(pairs):
    """Return the pair count, ICC(2,1) from a two-way ANOVA, and Pearson's r."""
    matrix = np.array(pairs, dtype=float).reshape(-1, 2)
    n = len(matrix)
    if n < 3 or matrix.std(axis=0, ddof=1).min() < 1e-9:
        return n, None, None
    user_means = matrix.mean(axis=1, keepdims=True)
    occasion_means = matrix.mean(axis=0)
    ms_rows = 2 * user_means.var(ddof=1)
    ms_columns = n * occasion_means.var(ddof=1)
    ms_error = ((matrix - user_means - occasion_means + matrix.mean()) ** 2).sum() / (
        n - 1
    )
    icc = (ms_rows - ms_error) / (ms_rows + ms_error + 2 * (ms_columns - ms_error) / n)
    return n, float(icc), float(np.corrcoef(matrix.T)[0, 1])
