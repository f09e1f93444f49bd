"""Parse a session's JSON payload into trials.

Trials stay nested in the session's row. All transformations here are row-wise, so they need no
shuffle and work unchanged on streaming DataFrames.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, posexplode_outer

from mindgauge.functions.formulas import let, sql_literal, named_struct_expr

TRIAL_FIELDS = {
    "acc": "int",
    "rt": "double",
    "resp": "string",
    "cresp": "string",
    "device": "string",
    "type": "string",
    "status": "string",
    "item": "string",
    "strand": "string",
    "task": "string",
    "cue": "string",
    "block": "int",
    "level": "double",
    "n_left": "int",
    "n_right": "int",
    "minmove": "int",
    "moves": "int",
    "points": "double",
    "escortscore": "double",
}

# Fields that a game may record under another key, and the catalog column that names this key.
_KEY_OVERRIDES = {"acc": "acc_key", "rt": "rt_key"}

# Strict JSON number syntax. A cast alone would also accept ' 1', '+1', '1d' or 'NaN'.
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*+)"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "double": rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
}
# The subset of that syntax that is too short to overflow a double.
_PLAIN_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "double": r"-?(?:0|[1-9][0-9]{0,99}+)(?:\.[0-9]++)?",
}

# Spark's parser reformats unquoted numbers other than plain integers (0.0005 becomes 5.0E-4), so
# quote them first. The pattern scans from the start of the payload, so it skips over strings whole.
_SKIPPED_TOKEN_PATTERN = (
    rf"""[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0){_INTEGER_PATTERN}(?![.eE])"""
)
_UNQUOTED_NUMBER_PATTERN = sql_literal(
    rf"\G((?:{_SKIPPED_TOKEN_PATTERN})*+)({_NUMBER_PATTERNS['double']})(?=\s*+[,}}\]])"
)
_NEEDS_QUOTING_PATTERN = sql_literal(r":\s*+(?:-?[0-9]++[.eE]|-0|[\[{])")
_NESTED_VALUE_PATTERN = sql_literal(r":\s*+[\[{]")
# Quotes added inside nested values must be stripped after parsing, so tag them with a marker.
_NUMBER_MARKER = "~bare number~"
_QUOTE_REPLACEMENT_EXPR = f"""CASE WHEN NOT game_data RLIKE {_NEEDS_QUOTING_PATTERN} THEN NULL
    WHEN game_data RLIKE {_NESTED_VALUE_PATTERN} THEN '$1"<{_NUMBER_MARKER}$2{_NUMBER_MARKER}>"' ELSE '$1"$2"' END"""
_QUOTED_PAYLOAD_EXPR = f"if(quoting IS NULL, game_data, regexp_replace(game_data, {_UNQUOTED_NUMBER_PATTERN}, quoting))"
_STRIP_MARKERS_EXPR = f"""transform(get(wrapped, 0), t -> transform_values(t, (name, text) ->
    regexp_replace(text, '"?<{_NUMBER_MARKER}|{_NUMBER_MARKER}>"?', '')))"""

# Spark's parser ignores text after the first JSON value and accepts a single object as an array.
# Wrapping the payload in an outer array, followed by a sentinel element, detects both cases.
_SENTINEL_KEY = "end of the wrapped payload"
_WRAPPED_PAYLOAD_EXPR = f"""from_json(
    concat('[', {_QUOTED_PAYLOAD_EXPR}, ',[{{"{_SENTINEL_KEY}": null}}]]'),
    'array<array<map<string, string>>>',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
_JSON_OBJECTS_EXPR = f"""CASE
    WHEN size(wrapped) = 2 AND map_contains_key(get(get(wrapped, 1), 0), '{_SENTINEL_KEY}')
        AND forall(get(wrapped, 0), t -> t IS NOT NULL)
    THEN if(contains(quoting, '{_NUMBER_MARKER}'), {_STRIP_MARKERS_EXPR}, get(wrapped, 0)) END"""
_PAYLOAD_STATUS_EXPR = r"""CASE
    WHEN size(objects) > 0 THEN 'ok'
    WHEN size(objects) = 0 THEN 'empty'
    WHEN game_data RLIKE '[^ \t\r\n]' THEN 'malformed'
    ELSE 'missing' END"""

# Lowercase a trial's keys, keeping the last value for duplicate keys.
_LOWERCASE_KEYS_EXPR = let(
    {"names": "transform(map_keys(t), name -> lower(name))"},
    """map_from_entries(filter(
        arrays_zip(names, map_values(t)),
        (entry, i) -> NOT array_contains(slice(names, i + 2, size(names)), names[i])))""",
)
# Most payloads already have unique lowercase keys; checking their few distinct key lists is cheap.
_RAW_TRIALS_EXPR = f"""CASE
    WHEN size(objects) = 0 THEN NULL
    WHEN exists(key_lists, names ->
        size(array_distinct(transform(names, name -> lower(name)))) < size(names))
    THEN transform(objects, t -> {_LOWERCASE_KEYS_EXPR})
    WHEN size(array_except(flatten(key_lists), present)) > 0
    THEN transform(objects, t -> transform_keys(t, (name, text) -> lower(name)))
    ELSE objects END"""
_FIELD_NAMES_EXPR = """CASE WHEN size(objects) > 0
    THEN sort_array(array_distinct(transform(flatten(key_lists), name -> lower(name)))) END"""

# Trial numbers are 1-based, while the index `i` is 0-based.
_TRIAL_SETS = {
    "whole": "every_trial",
    "odd": "filter(every_trial, (t, i) -> i % 2 = 0)",
    "even": "filter(every_trial, (t, i) -> i % 2 = 1)",
}


def parse_payloads(sessions: DataFrame) -> DataFrame:
    """Parse `game_data`, adding `payload_status`, `trial_fields` and `raw_trials`.

    The status is 'ok' for a JSON array of objects. Otherwise it is 'missing', 'empty' or
    'malformed', and the other columns are null. `trial_fields` lists the keys present. `raw_trials`
    holds one string map per trial, with lowercase keys; duplicate keys keep the last value.
    """
    return _parse(sessions, raw_trials="raw")


def type_payloads(
    sessions: DataFrame, fields: Collection[str] = TRIAL_FIELDS
) -> DataFrame:
    """Parse like `parse_payloads`, but output `trials`, the given fields as typed structs.

    Numbers may be quoted or unquoted; anything but a finite number of the field's type is null.
    The sessions must include their game's `acc_key`, `rt_key` and `payload_field`. The distinct raw
    values of that last field, which need not be in `TRIAL_FIELDS`, are kept as `payload_values`.
    """
    # Casting field by field costs nothing for the many fields that a game does not have.
    trials_expr = let(
        {
            "typed": named_struct_expr(
                {field: _cast_field_values(field) for field in fields}
            )
        },
        f"arrays_zip({', '.join(f'typed.{field}' for field in fields)})",
    )
    values_expr = "array_distinct(transform(raw, t -> t[lower(payload_field)]))"
    return _parse(
        sessions,
        trials=trials_expr,
        payload_values=f"if(payload_field IS NULL, NULL, {values_expr})",
    )


def parse_trials(
    sessions: DataFrame, fields: Collection[str] = TRIAL_FIELDS
) -> DataFrame:
    """Return the sessions that have a valid payload, with their typed `trials`."""
    return type_payloads(sessions, fields).where("payload_status = 'ok'")


def explode_trials(sessions: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode to one row per trial, with the `keep` columns, 1-based `trial_no` and its fields."""
    # The outer variant stops Spark from inferring a non-empty filter that would recompute `trials`.
    trials = sessions.select(
        *keep, posexplode_outer("trials").alias("_position", "_trial")
    )
    return trials.where("_position IS NOT NULL").select(
        *keep, (col("_position") + 1).alias("trial_no"), "_trial.*"
    )


def split_half(
    sessions: DataFrame, trial_sets: Sequence[str] = ("odd", "even")
) -> DataFrame:
    """Return one row per session and `trial_set` ('whole', 'odd' or 'even') with those trials.

    Empty sets, such as the even half of a one-trial session, are dropped.
    """
    set_structs = ", ".join(
        named_struct_expr({"trial_set": sql_literal(name), "trials": _TRIAL_SETS[name]})
        for name in trial_sets
    )
    other_cols = [column for column in sessions.columns if column != "trials"]
    exploded_sets = inline(
        expr(let({"every_trial": "trials"}, f"array({set_structs})"))
    )
    return sessions.select(*other_cols, exploded_sets).where("size(trials) > 0")


def _parse(sessions: DataFrame, **outputs: str) -> DataFrame:
    """Add the status, the field list and `outputs` (SQL expressions over `raw` and `present`)."""
    parsed_expr = let(
        {
            "quoting": _QUOTE_REPLACEMENT_EXPR,
            "wrapped": _WRAPPED_PAYLOAD_EXPR,
            "objects": _JSON_OBJECTS_EXPR,
            "key_lists": "array_distinct(transform(objects, t -> map_keys(t)))",
            "present": _FIELD_NAMES_EXPR,
            "raw": _RAW_TRIALS_EXPR,
        },
        named_struct_expr(
            {
                "payload_status": _PAYLOAD_STATUS_EXPR,
                "trial_fields": "present",
                **outputs,
            }
        ),
    )
    # A generator is evaluated once per row. With a projection, predicate pushdown would copy the
    # parsing expression into every downstream filter pushed through it.
    return sessions.selectExpr("*", f"inline(array({parsed_expr}))")


def _cast_field_values(field: str) -> str:
    """Build the SQL expression for the field's typed value in each trial."""
    key = sql_literal(field)
    data_type = TRIAL_FIELDS[field]
    if field in _KEY_OVERRIDES:
        resolved_key = f"coalesce(lower({_KEY_OVERRIDES[field]}), {key})"
        return let({"key": resolved_key}, _values("key", data_type))
    return _values(key, data_type)


def _values(key: str, kind: str) -> str:
    values_expr = f"transform(raw, t -> t[{key}])"
    if kind != "string":
        values_expr = let(
            {"texts": values_expr},
            f"try_cast({_nullify_invalid_numbers(kind)} AS array<{kind}>)",
        )
    return f"if(array_contains(present, {key}), {values_expr}, array_repeat({kind}(NULL), size(raw)))"


def _nullify_invalid_numbers(kind: str) -> str:
    """Build the SQL expression that nulls every element of `texts` that is not a finite number.

    A single regex match on the joined array usually avoids checking each element.
    """
    all_plain_pattern = sql_literal(
        rf"\A(?:{_PLAIN_NUMBER_PATTERNS[kind]}(?:,|\z))*+\z"
    )
    number_pattern = sql_literal(rf"\A{_NUMBER_PATTERNS[kind]}\z")
    return f"""if(array_join(texts, ',') RLIKE {all_plain_pattern}, texts, transform(texts, text ->
        if(text RLIKE {number_pattern} AND abs(double(text)) < double('inf'), text, NULL)))"""
