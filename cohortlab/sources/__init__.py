"""Sources and sinks: stored tables, CSV and SVMLight text, model tables,
delivered landing files."""

from cohortlab.sources.tables import (
    EVENTS_SCHEMA,
    OUTCOMES_SCHEMA,
    read_events,
    read_outcomes,
    read_table,
    register_views,
    write_stage,
)
from cohortlab.sources.workspace import checkpoint_root, run_folder

__all__ = [
    "EVENTS_SCHEMA",
    "OUTCOMES_SCHEMA",
    "checkpoint_root",
    "read_events",
    "read_outcomes",
    "read_table",
    "register_views",
    "run_folder",
    "write_stage",
]
