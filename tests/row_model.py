"""A minimal row-by-row SCD Type 2 reference implementation for validating the Spark code."""

from dataclasses import dataclass
from datetime import datetime

from starloom.functions.times import BEGINNING_OF_TIME, END_OF_TIME


@dataclass
class Version:
    """One row of the SCD Type 2 dimension."""

    surrogate_key: int
    key: int
    version_no: int
    value: object
    starts: datetime
    ends: datetime
    is_active: bool


def apply_changes(versions: list[Version], changes: list[tuple]) -> None:
    """Apply one batch of ``(key, value, last_update, deleted_at, lookup_found)`` changes to ``versions`` in place."""
    existing_keys = {version.key for version in versions}
    for key, value, last_update, deleted_at, lookup_found in sorted(
        changes, key=lambda change: (change[0] in existing_keys, change[0])
    ):
        key_versions = [version for version in versions if version.key == key]
        for version in key_versions:
            if version.is_active:
                version.ends, version.is_active = deleted_at or last_update, False
        if lookup_found and not (key_versions and deleted_at):
            valid_from = last_update if key_versions else BEGINNING_OF_TIME
            valid_to = deleted_at or END_OF_TIME
            versions.append(
                Version(
                    len(versions) + 1,
                    key,
                    len(key_versions) + 1,
                    value,
                    valid_from,
                    valid_to,
                    not deleted_at,
                )
            )
