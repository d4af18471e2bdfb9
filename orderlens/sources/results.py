"""Storage for the CSV results written by the report jobs and read by the dashboard."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import RESULT_SCHEMAS, conform_to_schema
from orderlens.session import run_concurrently
from orderlens.sources.csv_files import read_written_csv, write_csv
from orderlens.sources.files import HadoopFileSystem, join
from orderlens.sources.versions import VersionedFolder

# Summaries by score, month, topic or segment are written as one file, sorted by these columns.
_SUMMARY_SORT_KEYS = {
    "delivery_days_by_review_score": ("review_score",),
    "cohort_retention_raw": ("cohort_month", "month_number"),
    "negative_review_topics": ("topic",),
    "segment_profiles": ("segment",),
    "segment_sentiment_crosstab": ("segment",),
    "repeat_purchase_by_theme": ("theme",),
    "complaints_by_funnel_exit": ("exit_stage", "theme"),
    "repeat_loss_by_cause": ("outcome", "theme"),
}
_WITHDRAWN = "withdrawn"


class ResultFolder:
    """Stores each result in a versioned folder of CSV files with headers.

    Jobs read and write the versions directly. ``publish`` exposes the latest versions to external
    readers at stable paths.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def write(self, name: str, df: DataFrame) -> None:
        """Replace the named result by writing a new version."""
        with self._folder(name).add() as version:
            _write_result(name, df, version.path)

    def publish(self) -> None:
        """Publish each current result to the folder ``<name>.csv`` and unpublish withdrawn ones.

        All new copies are staged before any is renamed into place. Rerunning after an interruption
        completes the remaining work. Replaced copies are archived next to the versions as
        ``retired-...``.
        """
        fs = HadoopFileSystem(self.spark, self.location)
        stale_names = [
            name for name in RESULT_SCHEMAS if not self._is_published(name, fs)
        ]
        staging_paths = run_concurrently(
            self.spark, (partial(self._copy, name, fs) for name in stale_names)
        )
        for name, staging_path in zip(stale_names, staging_paths):
            published_path = self.published_path(name)
            if fs.exists(published_path):
                fs.rename(
                    published_path,
                    join(self.location, name, f"retired-{uuid.uuid4().hex}"),
                )
            if staging_path:
                fs.rename(staging_path, published_path)

    def published_path(self, name: str) -> str:
        return join(self.location, f"{name}.csv")

    def withdraw(self, name: str) -> None:
        """Mark an earlier run's result as withdrawn when this run has no replacement for it."""
        if self.path(name):
            self._folder(name).mark(_WITHDRAWN)

    def path(self, name: str) -> str | None:
        """Return the path of the result's latest version, or None if it is missing or withdrawn."""
        version = self._folder(name).latest()
        return version.path if version and version.label != _WITHDRAWN else None

    def read_optional(self, name: str) -> DataFrame | None:
        """Read a result with its schema, or return None if it is missing."""
        path = self.path(name)
        return (
            read_written_csv(self.spark, path, RESULT_SCHEMAS[name]) if path else None
        )

    def read(self, name: str) -> DataFrame:
        """Read a result, raising ``FileNotFoundError`` if it is missing."""
        df = self.read_optional(name)
        if df is None:
            raise FileNotFoundError(f"There is no result {name} in {self.location}.")
        return df

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, join(self.location, name))

    def _is_published(self, name: str, fs: HadoopFileSystem) -> bool:
        path = self.path(name)
        published_path = self.published_path(name)
        return (
            fs.exists(_source_marker_path(published_path, path))
            if path
            else not fs.exists(published_path)
        )

    def _copy(self, name: str, fs: HadoopFileSystem) -> str | None:
        path = self.path(name)
        if path is None:
            return None
        staging_path = join(self.location, name, f"copy-{uuid.uuid4().hex}")
        _write_result(name, self.read(name), staging_path)
        fs.create(_source_marker_path(staging_path, path))
        return staging_path


def _source_marker_path(copy_path: str, version_path: str) -> str:
    """Return the path of the hidden, empty marker file that identifies a copy's source version."""
    return join(copy_path, "." + version_path.rpartition("/")[2])


def _write_result(name: str, df: DataFrame, folder: str) -> None:
    df = conform_to_schema(df, RESULT_SCHEMAS[name])
    if name in _SUMMARY_SORT_KEYS:
        sort_cols = map(F.asc_nulls_last, _SUMMARY_SORT_KEYS[name])
        df = df.repartition(1).sortWithinPartitions(*sort_cols)
    write_csv(df, folder)
