"""Column expressions shared by the operators."""

from pathflow.functions.labels import label, label_name, label_step
from pathflow.functions.periods import Period
from pathflow.functions.times import parse_event_time, time_form
from pathflow.functions.hours import hour_index

__all__ = ["label", "label_name", "label_step", "Period", "parse_event_time", "time_form",
           "hour_index"]
