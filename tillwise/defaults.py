"""Default job settings."""

from datetime import date
from typing import NamedTuple


class Period(NamedTuple):
    """Date range from the last batch snapshot to the target snapshot of the incremental feeds."""

    start: date
    end: date


SNAPSHOT_DATE = date(2025, 1, 31)
NEXT_SNAPSHOT_DATE = date(2025, 2, 28)
FEED_PERIOD = Period(SNAPSHOT_DATE, NEXT_SNAPSHOT_DATE)

# Run dates of the recurring refresh that ingests the feeds.
REFRESH_DATES = (date(2025, 2, 14), NEXT_SNAPSHOT_DATE, date(2025, 3, 31))

SEED = 42
SEGMENT_COUNT = 4
KMEANS_STARTS = 10

# Number of random subsamples refitted to assess stability, and the percentage of customers in each.
STABILITY_DRAWS = 10
STABILITY_DRAW_PCT = 80

# Segment counts for the elbow and silhouette curves, and the candidates for the full comparison.
SEARCHED_SEGMENT_COUNTS = (2, 3, 4, 5, 6, 7, 8)
CANDIDATE_SEGMENT_COUNTS = (2, 3, 4, 5)

# False-discovery rate at which a difference between segments counts as significant.
ALPHA = 0.05
