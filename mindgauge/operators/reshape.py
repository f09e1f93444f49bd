"""Union DataFrames and reshape between long, wide and nested formats."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    get,
    lit,
    map_from_entries,
    raise_error,
    sort_array,
    struct,
    when,
)

from mindgauge.functions.formulas import string_array


def quoted(name: str) -> str:
    """Quote a column name that may contain dots or backticks as a Spark identifier."""
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str | None = None) -> DataFrame:
    """Union like `union_all`, recording each row's source label in `tag_col` if given."""
    tagged_dfs = [
        df.withColumn(tag_col, lit(label)) if tag_col else df
        for label, df in dfs.items()
    ]
    return union_all(tagged_dfs)


def union_runs(
    dfs: Mapping[str, DataFrame],
    prefix: str,
    key_types: Mapping[str, str],
    separator: str = "_",
) -> DataFrame:
    """Union runs whose labels encode their keys, such as `scores_7_2` for prefix `scores`.

    `key_types` gives the column name and data type of each part of the label after the prefix.
    """

    def add_key_columns(label: str, df: DataFrame) -> DataFrame:
        parts = label.removeprefix(prefix + separator).split(separator)
        if len(parts) != len(key_types):
            raise ValueError(f"{label!r} does not spell out {list(key_types)}")
        return df.withColumns(
            {
                name: lit(part).cast(data_type)
                for (name, data_type), part in zip(key_types.items(), parts)
            }
        )

    return union_tagged(
        {label: add_key_columns(label, df) for label, df in dfs.items()}
    )


def pack_profiles(
    long_df: DataFrame, id_cols: Sequence[str], name: str, value_col: str
) -> DataFrame:
    """Aggregate to one row per case, with a `profile` map from variable name to value.

    Null values are omitted, and duplicate rows are removed before the shuffle. Conflicting values
    for the same case and variable raise an error, so a profile has at most one entry per
    variable.
    """
    entry = when(col(value_col).isNotNull(), struct(name, value_col))
    return long_df.groupBy(*id_cols).agg(
        map_from_entries(collect_set(entry)).alias("profile")
    )


def disambiguate_column_names(
    names: Sequence[str], taken: Sequence[str] = ()
) -> list[str]:
    """Return unique column names for `names`, appending underscores to resolve collisions.

    Spark cannot write columns whose names are equal or differ only in case.
    """
    used = {name.lower() for name in taken}
    columns = []
    for name in names:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        columns.append(name)
    return columns


def expand_profiles(
    profiles: DataFrame, id_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Expand the `profile` map into one column per name."""
    aliases = zip(names, disambiguate_column_names(names, taken=id_cols))
    return profiles.select(
        *id_cols, *[col("profile")[name].alias(alias) for name, alias in aliases]
    )


def to_wide(
    long_df: DataFrame,
    id_cols: Sequence[str],
    pivot_col: str,
    levels: Sequence,
    value_cols: Sequence[str],
    name_template: str = "{value}_{level}",
    reducer: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Pivot to one column per level of `pivot_col` and value column, named by `name_template`.

    Multiple rows for the same cell raise an error, unless a `reducer` is given to aggregate them.
    """
    aggregations = []
    for level in levels:
        matches_level = col(pivot_col) == level
        duplicate_check = when(
            count_if(matches_level) > 1,
            raise_error(f"several rows for {pivot_col} {level}"),
        )
        for value_col in value_cols:
            level_value = when(matches_level, col(value_col))
            aggregation = (
                reducer(level_value)
                if reducer
                else duplicate_check.otherwise(F.max(level_value))
            )
            aggregations.append(
                aggregation.alias(name_template.format(value=value_col, level=level))
            )
    return long_df.groupBy(*id_cols).agg(*aggregations)


def to_long(
    wide_df: DataFrame, id_cols: Sequence[str], name: str, value_col: str
) -> DataFrame:
    """Unpivot every column except `id_cols`, keeping null values.

    This explodes a single array, because Spark's `unpivot` plans one projection per column.
    """
    columns = [column for column in wide_df.columns if column not in id_cols]
    explode_expr = (
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (_place, _cell)"
    )
    output_cols = get(string_array(columns), "_place").alias(name), col("_cell").alias(
        value_col
    )
    return wide_df.selectExpr(*map(quoted, id_cols), explode_expr).select(
        *map(quoted, id_cols), *output_cols
    )


def nest_rows(df: DataFrame, by: Sequence[str], order_by: str, name: str) -> DataFrame:
    """Collect the non-key columns into one array of structs per group, sorted by `order_by`.

    Each group becomes a single row, so use this only for bounded groups, like a session's trials.
    """
    other_cols = [column for column in df.columns if column not in (*by, order_by)]
    return df.groupBy(*by).agg(
        sort_array(collect_list(struct(order_by, *other_cols))).alias(name)
    )
