"""Row-level validation with failure reasons."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

REASON_COLUMN = "reason"


def first_failure_reason(checks: Mapping[str, Column]) -> Column:
    """Return the reason for the first check that evaluates to false or null, or null if all checks pass."""
    return coalesce(
        *(
            when(condition, None).otherwise(reason)
            for reason, condition in checks.items()
        )
    )
