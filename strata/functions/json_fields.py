"""Fields of the customer profile, stored as JSON text.

The profile is parsed once per row with ``from_json`` into a struct.  A null,
truncated or otherwise invalid document gives null fields, keys are matched
case-sensitively, and field order inside the document does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only the fields the jobs read; other fields in the document are skipped.
PROFILE_SCHEMA = "first_name string, last_name string, address struct<city string, country string>"


def parse_profile(profile: Column | str) -> Column:
    """The profile text parsed into a struct (all fields null when invalid)."""
    c = F.col(profile) if isinstance(profile, str) else profile
    return F.from_json(c, PROFILE_SCHEMA)


def profile_columns(profile: Column | str, **names: str) -> list[Column]:
    """Named profile fields as columns.

    ``names`` maps an output column to a dotted path inside the profile, for
    example ``f_name="first_name", country="address.country"``.
    """
    parsed = parse_profile(profile)
    out = []
    for alias, path in names.items():
        c = parsed
        for part in path.split("."):
            c = c.getField(part)
        out.append(c.alias(alias))
    return out
