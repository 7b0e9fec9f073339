"""Time-range filtering for platform logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

# Optional partition column holding each row's event date, e.g. ``log_date=2024-01-30``.
DATE_PARTITION = "log_date"


def filter_since(
    log: DataFrame, start: Column, timestamp_col: str = "start_time"
) -> DataFrame:
    """Return the rows whose ``timestamp_col`` is at or after ``start``.

    Spark cannot push TIMESTAMP_NTZ predicates down to Parquet row groups, so earlier days are only
    skipped through partition pruning, when the log is partitioned by date.
    """
    if DATE_PARTITION in log.columns:
        log = log.filter(col(DATE_PARTITION) >= to_date(start)).drop(DATE_PARTITION)
    return log.filter(col(timestamp_col) >= start)
