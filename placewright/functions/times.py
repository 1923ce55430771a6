"""UTC time helpers. The SQL uses only TIMESTAMP_NTZ, so it is independent of the session time zone."""

from datetime import UTC, datetime

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_END_OF_YEAR_9999 = 253_402_300_800


def year_start(year: int) -> int:
    """Return the start of a year in epoch seconds."""
    return int(datetime(year, 1, 1, tzinfo=UTC).timestamp())


def epoch_seconds(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ in UTC to whole epoch seconds."""
    return f"CAST({timestamp} - {_EPOCH} AS bigint)"


def iso_time(seconds: str) -> str:
    """Format epoch seconds as ISO 8601, e.g. 2026-01-31T08:00:00Z; null outside years 1 to 9999."""
    timestamp_str = f"CAST(timestampadd(SECOND, {seconds}, {_EPOCH}) AS string)"
    in_range = f"{seconds} >= {year_start(1)}L AND {seconds} < {_END_OF_YEAR_9999}L"
    return f"IF({in_range}, concat(replace({timestamp_str}, ' ', 'T'), 'Z'), NULL)"
