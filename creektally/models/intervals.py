"""Confidence intervals for fish abundance estimates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creektally.functions.numbers import ratio_or_zero

_Z_95 = 1.959964


def confidence_interval_columns(
    name: str, estimate: Column, variance: Column, at_least: Column
) -> list[Column]:
    """Return the estimate, ``std_error``, and 95% confidence bounds ``low`` and ``high``.

    The interval is log-normal, as is usual for abundance. The estimate and bounds are floored at
    ``at_least``, the confirmed fish count, preserving the relative error. If the estimate is null,
    only ``low`` is populated.
    """
    relative_variance = ratio_or_zero(variance, estimate**2)
    interval_factor = F.exp(_Z_95 * F.sqrt(F.log1p(relative_variance)))
    clamped_estimate = F.when(estimate.isNotNull(), F.greatest(estimate, at_least))
    columns = {
        name: clamped_estimate,
        "std_error": clamped_estimate * F.sqrt(relative_variance),
        "low": F.greatest(clamped_estimate / interval_factor, at_least),
        "high": clamped_estimate * interval_factor,
    }
    return [
        F.round(value, 2).alias(column_name) for column_name, value in columns.items()
    ]
