"""Thresholds and constants of the traffic reports.

The values below are the defaults of the keyword parameters of every report.
"""

# Speed limit in mph: a report is fined when its speed is strictly above it.
SPEED_LIMIT = 90
# Average-speed limit in mph for the main control zone, fined when strictly above.
AVG_SPEED_LIMIT = 60
# The main control zone covers these segments, inclusive.
FIRST_SEG = 52
LAST_SEG = 56
# A trip through a zone ends after more than this many seconds without a report there.
GAP_SECONDS = 1000
# Number of successive standstill reports at one spot that make an accident.
STOP_REPORTS = 4
# Factor from metres per second to miles per hour, with exactly these digits.
MPH_FACTOR = 2.2369
# Seeds of the trip extent: the minimum position starts at MAX_POS, the maximum at MIN_POS.
MIN_POS = 0
MAX_POS = 527999
# Report columns in file order, all 32-bit integers.
REPORT_COLUMNS = ("time", "vid", "spd", "xway", "lane", "dir", "seg", "pos")
# Lateness allowance of streaming trips, and of streaming hourly counts, in seconds.
TRIP_LATENESS_SECONDS = 1
HOUR_LATENESS_SECONDS = 60
