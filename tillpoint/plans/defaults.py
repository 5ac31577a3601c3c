"""Default report parameters.

Reports are evaluated at an explicit instant rather than the wall clock so a
rerun gives the same answer. The defaults describe the close of the reporting
period the jobs are run for: the last second of 2026-12-31, UTC.
"""

# The reporting instant ("now" of every dashboard panel).
AS_OF = "2026-12-31 23:59:59"
# The live dashboard's default time range: the last hour before AS_OF.
LAST_HOUR = ("2026-12-31 22:59:59", "2026-12-31 23:59:59")
# The per-minute panels' range: the whole reporting day.
REPORT_DAY = ("2026-12-31 00:00:00", "2026-12-31 23:59:59")
# The throughput panel's range: the first hour of the reporting day.
FIRST_HOUR = ("2026-12-31 00:00:00", "2026-12-31 01:00:00")
# A past commit time of the history table for time-travel reads.
HISTORY_AS_OF = "2026-12-01 00:00:00"
# The first week of December, a typical cold-tier range scan.
HISTORY_RANGE = ("2026-12-01 00:00:00", "2026-12-08 00:00:00")
# The moment new columns (the sales channel) joined the history table.
HISTORY_SCHEMA_CHANGE = "2026-11-01 00:00:00"
# Arrival clock used when stamping rows in a replay.
REPLAY_NOW = "2027-01-01 00:00:00.750"
# Cut-offs of a week of nightly history loads.
NIGHTLY_LOADS = tuple(f"2026-12-{day} 00:00:00" for day in range(26, 32)) + ("2027-01-01 00:00:00",)
# Up to here rollups were compacted and the pre-aggregate built; later rows come on top.
LAST_MAINTENANCE = "2026-12-01 00:00:00"
# The first day of a four-week demand forecast.
FORECAST_FROM = "2026-12-04"
