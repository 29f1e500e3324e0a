"""Task sizing based on row counts.

Spark sizes tasks by compressed bytes. Reports take about ten times as much space in a sort as on
disk, so default-sized tasks would spill.
"""

import math

FEWEST_ROWS_PER_TASK = 100_000
MOST_ROWS_PER_TASK = 2_000_000

# By default, a shuffle with more partitions than this must buffer and sort all of its output.
_UNBUFFERED_PARTITIONS = 200


def task_count(num_rows: int) -> int:
    """Return a task count that lets each task sort its partition in memory."""
    preferred_tasks = min(
        math.ceil(num_rows / FEWEST_ROWS_PER_TASK), _UNBUFFERED_PARTITIONS
    )
    return max(1, preferred_tasks, math.ceil(num_rows / MOST_ROWS_PER_TASK))
