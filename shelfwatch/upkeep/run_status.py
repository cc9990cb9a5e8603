"""Derive each run's finished, failed and open steps from the run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A step is a stage of the price check, or one shop in one collection run of the price book.
_STEP_KEY = ["run_id", "stage", "run_at", "shop_id"]


def get_step_states(events: DataFrame) -> DataFrame:
    """Return one row per run and step, with a `state` derived from its latest event.

    The state is `finished`, `failed`, or `open` (started but still running or killed). Timestamp
    ties are broken by status priority: finish, then error, then start. `row_count` and `detail`
    come from the latest event, while `attempts` and `errors` are counted across all events.
    """
    status = F.col("status")
    priority = F.when(status == "finish", 2).when(status == "error", 1).otherwise(0)
    state = F.array(*map(F.lit, ("open", "failed", "finished")))[priority]
    event = F.struct(
        "logged_at", priority.alias("rank"), state.alias("state"), "row_count", "detail"
    )
    steps = events.groupBy(*_STEP_KEY).agg(
        F.max(event).alias("last"),
        F.count_distinct("attempt").alias("attempts"),
        F.count_if(status == "error").alias("errors"),
        F.min("logged_at").alias("started_at"),
    )
    latest_event_cols = [
        "last.state",
        "last.row_count",
        "last.detail",
        "last.logged_at AS updated_at",
    ]
    return steps.selectExpr(
        *_STEP_KEY, *latest_event_cols, "started_at", "attempts", "errors"
    )


def get_run_states(events: DataFrame) -> DataFrame:
    """Return one row per run, with step counts by state and the total rows written.

    Steps that have not started are absent from the log and are not counted. `last_error` is the
    most recent error among steps currently in the `failed` state.
    """

    def has_state(state: str) -> Column:
        return F.col("state") == state

    failure = F.when(has_state("failed"), F.struct("updated_at", "detail"))
    return (
        get_step_states(events)
        .groupBy("run_id")
        .agg(
            *(
                F.count_if(has_state(state)).alias(state)
                for state in ("finished", "failed", "open")
            ),
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
            F.min("started_at").alias("started_at"),
            F.max("updated_at").alias("updated_at"),
            F.max(failure)["detail"].alias("last_error"),
        )
    )
