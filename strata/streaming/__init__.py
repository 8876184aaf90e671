"""Structured Streaming writers, trigger modes and the CDC flow."""
from strata.streaming.sinks import (
    AVAILABLE_NOW,
    PROCESSING_TIME,
    checked_append,
    finish,
    run_append,
    run_complete,
    run_foreach_batch,
    run_rule_totals,
    start_append,
    start_foreach_batch,
)

__all__ = [
    "AVAILABLE_NOW",
    "PROCESSING_TIME",
    "checked_append",
    "finish",
    "run_append",
    "run_complete",
    "run_foreach_batch",
    "run_rule_totals",
    "start_append",
    "start_foreach_batch",
]
