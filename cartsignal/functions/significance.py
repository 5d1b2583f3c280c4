"""P-values for test statistics. These run on aggregated report rows (one per test), never on raw data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANCE_LEVEL = 0.05

# P-values below this threshold are dominated by approximation error.
_MIN_P_VALUE = 1e-9

# At or above this cutoff the series converges within _KOLMOGOROV_TERMS terms; below it the p-value rounds to 1.
_KOLMOGOROV_FLAT_BELOW = 0.15
_KOLMOGOROV_TERMS = 40


def student_t_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    x = degrees_of_freedom / (degrees_of_freedom + t * t)
    return _clamp_p_value(
        _special_function(
            "Beta", "regularizedBeta", x, degrees_of_freedom / 2, F.lit(0.5)
        )
    )


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail chi-square p-value, or 1 for zero degrees of freedom."""
    p_value = _special_function(
        "Gamma", "regularizedGammaQ", degrees_of_freedom / 2, statistic / 2
    )
    return _clamp_p_value(
        F.when(statistic.isNotNull() & (degrees_of_freedom == 0), 1.0).otherwise(
            p_value
        )
    )


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return _clamp_p_value(_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2)))


def kolmogorov_p_value(x: Column) -> Column:
    """Return the asymptotic upper-tail p-value of the scaled Kolmogorov-Smirnov statistic."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_KOLMOGOROV_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc - 2 * F.pow(-1.0, k) * F.exp(-2 * F.pow(k * x, 2)),
    )
    return _clamp_p_value(F.when(x < _KOLMOGOROV_FLAT_BELOW, 1.0).otherwise(series))


def _special_function(class_name: str, method_name: str, *args: Column) -> Column:
    """Call a special function from Apache Commons Math (bundled with Spark). Return null if any argument is null."""
    double_args = [arg.cast("double") for arg in args]
    result = F.reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method_name),
        *double_args,
    )
    return F.when(sum(double_args).isNotNull(), result.cast("double"))


def _clamp_p_value(p_value: Column) -> Column:
    return F.when(p_value < _MIN_P_VALUE, 0.0).when(p_value > 1, 1.0).otherwise(p_value)
