"""Column expressions shared by the jobs (JVM-side, codegen friendly)."""
from strata.functions.json_fields import PROFILE_SCHEMA, parse_profile, profile_columns
from strata.functions.time import (
    change_instant,
    epoch_to_instant,
    epoch_utc_midnight,
    file_window_start,
    instant_utc_midnight,
)

__all__ = [
    "PROFILE_SCHEMA",
    "change_instant",
    "epoch_to_instant",
    "epoch_utc_midnight",
    "file_window_start",
    "instant_utc_midnight",
    "parse_profile",
    "profile_columns",
]
