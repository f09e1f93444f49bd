"""Read the study-by-term count matrix from the literature source's wide CSV format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    lit,
    raise_error,
    when,
)

from mindgauge.functions.formulas import string_array
from mindgauge.operators.reshape import to_long


def read_term_matrix(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Unpivot the matrix to one `occurrence` per `study_id` and `term_name`.

    Zeros and nulls are preserved. The first column holds the study ID, and mismatched term headers
    across files raise an error. Headers are read as data because terms that differ only in case
    would collide as column names. Line endings are auto-detected, but line breaks within terms
    may require setting `line_sep`.
    """
    options = {"escape": '"', "maxColumns": 1_000_000, "lineSep": line_sep}
    header = spark.read.csv(path, multiLine=True, **options).first()
    terms = [term or "" for term in header[1:]] if header else []
    if not terms:
        return spark.createDataFrame(
            [], "study_id bigint, term_name string, occurrence bigint"
        )
    term_cols = [f"`{i}`" for i in range(len(terms))]
    raw_rows = spark.read.csv(
        path,
        ", ".join(f"{name} string" for name in ("study", *term_cols)),
        mode="FAILFAST",
        # Enable multiLine only when needed, because it makes files unsplittable.
        multiLine=any("\n" in term or "\r" in term for term in terms),
        **options,
    )
    row_values = expr(
        f"transform(array({', '.join(term_cols)}), term -> coalesce(term, ''))"
    )
    header_check = assert_true(
        row_values == string_array(terms), f"{path} has different headers"
    )
    is_header = col("study").eqNullSafe(header[0])
    studies = raw_rows.where(when(is_header, header_check.isNotNull()).otherwise(True))
    return to_long(studies, ["study"], "place", "count").select(
        _parse_bigint("study").alias("study_id"),
        get(string_array(terms), col("place").cast("int")).alias("term_name"),
        _parse_bigint("count").alias("occurrence"),
    )


def _parse_bigint(col_name: str) -> Column:
    cast_error = raise_error(concat(lit("not a whole number: "), col_name))
    return coalesce(
        col(col_name).try_cast("bigint"), when(isnotnull(col_name), cast_error)
    )
