"""Tests for deriving step and run states from a handwritten run log."""

from shelfwatch.sources.schemas import RUN_LOG, to_ddl
from shelfwatch.upkeep.run_status import get_run_states, get_step_states
from tests.builders import at, make_df
from tests.compare import assert_rows

# Fields: run ID, attempt, stage, status, row count, detail, event hour.
EVENTS = [
    ("daily", "a", "listings", "start", None, "", 1),
    ("daily", "a", "listings", "error", None, "disk full", 2),
    ("daily", "b", "listings", "start", None, "", 3),
    ("daily", "b", "listings", "finish", 5, "5", 3),
    ("daily", "b", "candidates", "error", None, "lost", 4),
    ("daily", "c", "candidates", "start", None, "", 5),
    ("book", "d", "Toko", "finish", 9, "9", 1),
    ("book", "e", "Toko", "finish", 7, "7", 2),
    ("book", "e", None, "start", None, "", 2),
    ("book", "e", None, "error", None, "missing", 2),
]


def test_step_state_uses_latest_event_and_run_state_aggregates_steps(spark):
    rows = [(*event, None, None, at(15, hour)) for *event, hour in EVENTS]
    events = make_df(spark, to_ddl(RUN_LOG), rows[::-1])
    assert_rows(
        get_step_states(events).select(
            "stage", "state", "row_count", "attempts", "errors"
        ),
        [
            ("listings", "finished", 5, 2, 1),
            ("candidates", "open", None, 2, 1),
            ("Toko", "finished", 7, 2, 0),
            (None, "failed", None, 1, 1),
        ],
    )
    assert_rows(
        get_run_states(events),
        [
            ("daily", 1, 0, 1, 5, at(15, 1), at(15, 5), None),
            ("book", 1, 1, 0, 7, at(15, 1), at(15, 2), "missing"),
        ],
    )
    assert get_run_states(events.limit(0)).isEmpty()
