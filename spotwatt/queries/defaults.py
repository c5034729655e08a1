"""Default parameters for the predefined queries, chosen for an archive ending in May 2022."""

from datetime import date

AS_OF = date(2022, 4, 30)
SELECTED_AREA = "QA1"

SAMPLE_START = date(2022, 5, 1)
SAMPLE_END = date(2022, 5, 2)
BACKFILL_START = date(2022, 3, 1)
BACKFILL_END = date(2022, 5, 1)

# Train/test split: models are trained on earlier dates and evaluated from this date onwards.
TEST_FROM = date(2022, 4, 24)
