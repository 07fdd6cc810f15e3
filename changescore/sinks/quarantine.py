"""Quarantine tables for records that a job cannot process but must retain."""

import logging

from pyspark.sql import DataFrame

from changescore.sinks.tables import BatchTable, replace_output

_log = logging.getLogger(__name__)


class Quarantine(BatchTable):
    """A quarantine table for streaming jobs that logs a warning whenever rows are appended."""

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        return _warn_if_quarantined(super().append(df, tag), self.path)


def replace_quarantine(
    df: DataFrame, output_dir: str, name: str = "quarantine"
) -> DataFrame:
    """Overwrite a batch job's quarantine output, warn if non-empty, and return the stored rows."""
    return _warn_if_quarantined(
        replace_output(df, output_dir, name), f"{output_dir}/{name}"
    )


def _warn_if_quarantined(quarantined_df: DataFrame, path: str) -> DataFrame:
    if count := quarantined_df.count():
        _log.warning("set aside %d rows in %s", count, path)
    return quarantined_df
