"""Readers, validation, de-duplication and table writers."""

from pathflow.sources.tables import read_table, read_events, read_jdbc_events
from pathflow.sources.clean import (REQUIRED_COLUMNS, clean_events, split_events,
                                    dedup_events, time_form_profile)
from pathflow.sources.devices import current_devices
from pathflow.sources.sinks import write_table, checkpoint_dir

__all__ = ["read_table", "read_events", "read_jdbc_events", "REQUIRED_COLUMNS", "clean_events",
           "split_events", "dedup_events", "time_form_profile", "current_devices", "write_table",
           "checkpoint_dir"]
