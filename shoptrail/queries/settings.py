"""Default settings for the built-in queries."""

STANDARD_TASK = "task-01"
STANDARD_FLOW = (1, 2, 3, 4, 5, 6, 7)
STANDARD_CONDITION = """{
    "startDate": "2024-01-05", "endDate": "2024-01-25",
    "startAge": 25, "endAge": 50,
    "targetPageFlow": "1,2,3,4,5,6,7"
}"""

# ID of the stored task published by the full report run.
REPORT_TASK = "task-07"

# The action log arrives in weekly batches; these are the start dates of every batch after the first.
DELIVERY_CUTOFFS = ("2024-01-08", "2024-01-15", "2024-01-22")

# Train/test split: models are trained on data before this date and evaluated on the rest.
FIRST_TEST_DAY = "2024-01-22"
FORECAST_DAY = "2024-01-28"
