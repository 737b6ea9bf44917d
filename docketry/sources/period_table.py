"""A versioned report table that is partitioned by period and rebuilt incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from docketry.functions.periods import start_of_day, month_start
from docketry.sources.locations import list_partition_values
from docketry.sources.sinks import publish_partitions

PeriodKey = date | int

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"


def _get_period_end(period: PeriodKey) -> datetime:
    """Return the exclusive end of a month (given as its first day) or a year (given as an int)."""
    return (
        start_of_day(month_start(period, 1))
        if isinstance(period, date)
        else datetime(period + 1, 1, 1)
    )


@dataclass(frozen=True)
class PeriodTable:
    """A Parquet table partitioned as ``<column>=<period>/revision=<n>/as_of=<time>``.

    Each version is published with an atomic rename, so the folders also track progress. Reads use the latest
    version of each period, and older versions are retained as an audit trail.
    """

    spark: SparkSession
    folder: str
    column: str = "report_month"
    column_type: str = "date"

    def _period_folder(self, period: PeriodKey | str) -> str:
        return f"{self.folder}/{self.column}={period}"

    def version_of(self, period: PeriodKey | str) -> tuple[int, str]:
        """Return the period's latest revision and as-of timestamp, or ``(0, "")`` if it was never built."""
        folder = self._period_folder(period)
        versions = (
            (int(revision), as_of_ts)
            for revision in list_partition_values(self.spark, folder, "revision")
            for as_of_ts in list_partition_values(
                self.spark, f"{folder}/revision={revision}", "as_of"
            )
        )
        return max(versions, default=(0, ""))

    def rebuild(
        self,
        periods: Sequence[PeriodKey],
        revision: int,
        as_of: datetime,
        late_days: int,
        build: Callable[[list], DataFrame],
    ) -> None:
        """Rebuild any of ``periods`` that are stale for ``revision`` and ``as_of``, leaving all others unchanged.

        A period stays open for ``late_days`` after it ends, and one written while open is rebuilt for a later
        ``as_of``. ``build`` receives all stale periods in one call so that it reads the sources only once, and
        must return at least one row per period. Retrying an interrupted call resumes where it stopped.
        """
        if revision < 1:
            raise ValueError("revisions count from 1")
        as_of_ts = as_of.strftime(_TIMESTAMP_FORMAT)
        stale_periods = []
        version_paths = {}
        for period in sorted(set(periods)):
            stored_revision, stored_ts = self.version_of(period)
            cutoff_ts = (_get_period_end(period) + timedelta(days=late_days)).strftime(
                _TIMESTAMP_FORMAT
            )
            if stored_revision < revision or stored_ts < min(as_of_ts, cutoff_ts):
                stale_periods.append(period)
                version_paths[str(period)] = (
                    f"revision={max(revision, stored_revision)}/as_of={as_of_ts}"
                )
        if stale_periods:
            publish_partitions(
                build(stale_periods),
                self.folder,
                self.column,
                version_paths.__getitem__,
            )

    def read(self, periods: Sequence[PeriodKey] | None = None) -> DataFrame:
        """Read the latest version of the given periods (all by default), with the period column first."""
        requested = (
            list_partition_values(self.spark, self.folder, self.column)
            if periods is None
            else set(periods)
        )
        folders = [
            f"{self._period_folder(period)}/revision={revision}/as_of={as_of_ts}"
            for period, (revision, as_of_ts) in zip(
                requested, map(self.version_of, requested)
            )
            if revision
        ]
        if not folders:
            raise FileNotFoundError(f"{self.folder} holds none of the wanted periods")
        df = (
            self.spark.read.option("basePath", self.folder)
            .parquet(*folders)
            .drop("revision", "as_of")
        )
        return df.select(
            df[self.column].cast(self.column_type), *df.drop(self.column).columns
        )
