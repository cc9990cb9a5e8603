"""Data quality checks that a write must pass before it is published (write-audit-publish).

A job can succeed and still produce bad data: a blocked collector just yields an empty report.
An audit rejects such a write, so the table keeps its last valid data.

Each condition is a SQL aggregate over the `written` rows and may also query the `replaced` rows:

    count(*) >= 0.5 * (SELECT count(*) FROM replaced)
    count_if(price IS NULL) <= 0.01 * count(*)
    count(DISTINCT url) = count(url)
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


class AuditError(ValueError):
    """Raised when a write fails the conditions listed in `unmet`. The table is left unchanged."""

    def __init__(self, table: object, failed_conditions: Sequence[str]):
        super().__init__(
            f"the rows for {table} do not meet: {'; '.join(failed_conditions)}"
        )
        self.unmet = list(failed_conditions)


def audit(
    table: object,
    conditions: Sequence[str],
    written_df: DataFrame,
    replaced_df: DataFrame,
) -> None:
    """Raise `AuditError` unless the rows for `table` satisfy all conditions.

    Conditions are evaluated in a single aggregation that reads only the columns they reference.
    As in a CHECK constraint, a null result passes, so `min(price) > 0` passes on empty input.
    A non-aggregate condition raises an error.
    """
    if isinstance(conditions, str):
        raise TypeError(f"the audit of {table} must be a list of conditions")
    if not conditions:
        return
    violation_exprs = ", ".join(f"NOT ({condition})" for condition in conditions)
    query = (
        "WITH written AS (SELECT * FROM {written}), replaced AS (SELECT * FROM {replaced}) "
        f"SELECT count(*), {violation_exprs.replace('{', '{{').replace('}', '}}')} FROM written"
    )
    _, *violation_flags = written_df.sparkSession.sql(
        query, written=written_df, replaced=replaced_df
    ).first()
    if failed_conditions := [
        condition
        for condition, is_violated in zip(conditions, violation_flags)
        if is_violated
    ]:
        raise AuditError(table, failed_conditions)
