"""Console sink for reports."""

from __future__ import annotations

import threading
from itertools import islice

from pyspark.sql import DataFrame

_PAGE_ROWS = 500
# Prevents interleaved output when reports are published concurrently.
_CONSOLE_LOCK = threading.Lock()


def print_report(title: str, report_df: DataFrame) -> None:
    """Print all rows of a report in pages, without truncating values. Fetches one partition at a time."""
    rows = report_df.toLocalIterator()
    page = list(islice(rows, _PAGE_ROWS))
    with _CONSOLE_LOCK:
        print(title)
        while True:
            cells = [
                report_df.columns,
                *[
                    ["NULL" if value is None else str(value) for value in row]
                    for row in page
                ],
            ]
            widths = [max(map(len, column)) for column in zip(*cells)]
            print(
                "\n".join(
                    " | ".join(map(str.ljust, row, widths)).rstrip() for row in cells
                ),
                end="\n\n",
            )
            if not (page := list(islice(rows, _PAGE_ROWS))):
                return
