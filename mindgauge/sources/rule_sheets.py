"""Read manually maintained rule tables exported from a spreadsheet as CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, when
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from mindgauge.sources.schemas import SCHEMAS

INDEX_RULES_SCHEMA = SCHEMAS["index_rules"].replace(
    "reversed string", "reversed boolean"
)

# Boolean literals used in the rule sheets.
_TRUE_VALUES = ("yes", "t")
_FALSE_VALUES = ("no", "f")


def read_rules(
    spark: SparkSession,
    path: str,
    schema: str = INDEX_RULES_SCHEMA,
    line_sep: str | None = None,
) -> DataFrame:
    """Read a UTF-8 CSV file, or a directory of them, into a DataFrame with the given schema.

    Empty cells and unrecognized boolean values become null; other strings are unchanged. Quoted
    and multiline fields are supported, and a byte order mark is ignored. A header that does not
    match the schema or a malformed number raises an error, so rules are never silently dropped.
    Line endings are auto-detected, but line breaks within cells may require setting `line_sep`.
    """
    target_schema = StructType.fromDDL(schema)
    csv_fields = [
        (
            StructField(field.name, StringType())
            if field.dataType == BooleanType()
            else field
        )
        for field in target_schema
    ]
    raw_rules = spark.read.csv(
        path,
        StructType(csv_fields),
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep=line_sep,
        escape='"',
        mode="FAILFAST",
        pathGlobFilter="*.csv",
    )
    return raw_rules.select(
        *[_parse_field(field).alias(field.name) for field in target_schema]
    )


def _parse_field(field: StructField) -> Column:
    col = F.col(field.name)
    if field.dataType == BooleanType():
        return when(col.isin(*_TRUE_VALUES), True).when(col.isin(*_FALSE_VALUES), False)
    return nullif(col, lit("")) if field.dataType == StringType() else col
