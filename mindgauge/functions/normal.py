"""Spark SQL expressions for the standard normal distribution, accurate to double precision."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mindgauge.functions.formulas import let

# Numerator and denominator coefficients, in ascending degree, of the three rational approximations
# to the normal quantile in Wichura (1988), algorithm AS 241.
_QUANTILE_CENTRAL_COEFFS = (
    (
        3.3871328727963666080,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.18700749205790830,
        5394.1960214247511077,
        21213.794301586595867,
        39307.895800092710610,
        28729.085735721942674,
        5226.4952788528545610,
    ),
)
_QUANTILE_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.63033784615654529590,
        5.76949722146069140550,
        3.64784832476320460504,
        1.27045825245236838258,
        0.241780725177450611770,
        2.27238449892691845833e-2,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.67638483018380384940,
        0.689767334985100004550,
        0.148103976427480074590,
        1.51986665636164571966e-2,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
_QUANTILE_FAR_TAIL_COEFFS = (
    (
        6.65790464350110377720,
        5.46378491116411436990,
        1.78482653991729133580,
        0.296560571828504891230,
        2.65321895265761230930e-2,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.599832206555887937690,
        0.136929880922735805310,
        1.48753612908506148525e-2,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)
# Coefficients in the same layout for the upper tail divided by exp(-x^2 / 2), from Hart (1968).
_UPPER_TAIL_COEFFS = (
    (
        220.206867912376,
        221.213596169931,
        112.079291497871,
        33.912866078383,
        6.37396220353165,
        0.700383064443688,
        3.52624965998911e-2,
    ),
    (
        440.413735824752,
        793.826512519948,
        637.333633378831,
        296.564248779674,
        86.7807322029461,
        16.064177579207,
        1.75566716318264,
        8.83883476483184e-2,
    ),
)

_QUANTILE_ARGUMENT_SQL = """if(
    abs(_p - 0.5D) <= 0.425D,
    0.180625D - (_p - 0.5D) * (_p - 0.5D),
    sqrt(-ln(least(_p, 1 - _p))))"""


def normal_quantile(probability: str) -> str:
    """Build SQL for the normal quantile (inverse CDF) of `probability`; null outside (0, 1)."""
    return let({"_p": probability, "_r": _QUANTILE_ARGUMENT_SQL}, _quantile_expr())


def with_normal_quantile(df: DataFrame, output_col: str, probability: str) -> DataFrame:
    """Add `normal_quantile` as a column. Unlike the lambda version, this supports Spark codegen."""
    return (
        df.withColumn("_p", expr(probability))
        .withColumn("_r", expr(_QUANTILE_ARGUMENT_SQL))
        .withColumn(output_col, expr(_quantile_expr()))
        .drop("_p", "_r")
    )


def normal_upper_tail(z: str) -> str:
    """Build SQL for P(Z > z), where `z` names a non-negative column or variable."""
    return f"exp(-0.5D * {z} * {z}) * {_rational_expr(_UPPER_TAIL_COEFFS, z)}"


def _quantile_expr() -> str:
    return f"""CASE
        WHEN abs(_p - 0.5D) <= 0.425D THEN (_p - 0.5D) * {_rational_expr(_QUANTILE_CENTRAL_COEFFS, "_r")}
        WHEN _r <= 5 THEN signum(_p - 0.5D) * {_rational_expr(_QUANTILE_TAIL_COEFFS, "(_r - 1.6D)")}
        ELSE signum(_p - 0.5D) * {_rational_expr(_QUANTILE_FAR_TAIL_COEFFS, "(_r - 5D)")} END"""


def _rational_expr(
    coefficients: tuple[Sequence[float], Sequence[float]], x: str
) -> str:
    numerator, denominator = coefficients
    return f"({_polynomial_expr(numerator, x)} / {_polynomial_expr(denominator, x)})"


def _polynomial_expr(coefficients: Sequence[float], x: str) -> str:
    constant, *higher = coefficients
    return (
        f"({constant}D + {x} * {_polynomial_expr(higher, x)})"
        if higher
        else f"{constant}D"
    )
