"""Column expressions shared by the jobs: time parsing, JSON shape tests and rule tags."""

from souk.functions.times import month_label, month_start, parse_ts
from souk.functions.json import json_kind, json_object_has_string, json_events_have_string
from souk.functions.rules import reasons

__all__ = [
    "parse_ts",
    "month_start",
    "month_label",
    "json_kind",
    "json_object_has_string",
    "json_events_have_string",
    "reasons",
]
