"""Relational building blocks: quality rules, change-data capture, lookups."""
from strata.operators.cdc import ChangeFeed, as_of, deleted_keys, latest_state, scd1, scd2, versions
from strata.operators.histogram import histogram, histograms
from strata.operators.lookup import enrich, latest_per_key
from strata.operators.quality import Rule, expect_or_drop, rule_counts
from strata.operators.sequence import with_next_sequence, with_running_sums

__all__ = [
    "ChangeFeed",
    "Rule",
    "as_of",
    "deleted_keys",
    "enrich",
    "expect_or_drop",
    "histogram",
    "histograms",
    "latest_per_key",
    "latest_state",
    "rule_counts",
    "scd1",
    "scd2",
    "versions",
    "with_next_sequence",
    "with_running_sums",
]
