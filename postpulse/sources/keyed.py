"""Parquet tables with primary keys: writes append versions, reads deduplicate, and compaction persists the result."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    from_json,
    lit,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import IntegralType, StructType, TimestampType

from postpulse.functions.times import (
    EPOCH,
    as_utc,
    instant,
    to_micros,
    shift_time,
    utc_day,
)
from postpulse.session import cached
from postpulse.sources.files import Location
from postpulse.sources.partitioned import PartitionedTable

# The partition value that Spark uses for rows with a null day.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of upserted or deleted keys to broadcast. Broadcasting avoids shuffling the rest of the table.
BROADCAST_KEYS = 1_000_000

_OPEN_REVISION = "open"
_LEAST, _GREATEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class TableSpec:
    """The schema, primary key, versioning and partitioning of a keyed table.

    Attributes:
        schema: The schema of the stored rows.
        key: The primary key columns.
        version: The columns that order the versions of a key. The highest value is current, or the lowest if the name
            is prefixed with `-`. Nulls always rank last. Without version columns, rows sharing a key must be identical.
        time: The timestamp column whose UTC date partitions the table.
        deleted: A SQL predicate that identifies tombstones, the versions that delete their key.
    """

    schema: StructType
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    time: str | None = None
    deleted: str | None = None

    @property
    def keys_stay_in_day(self) -> bool:
        """Whether all versions of a key are in the same partition."""
        return self.time is None or self.time in self.key or not self.version


class RevisionFolders(NamedTuple):
    """The immutable folder from the last compaction and the folder of subsequent upserts, each keyed by day."""

    compacted: dict[str, Location]
    upserted: dict[str, Location]

    @property
    def settled(self) -> dict[str, Location]:
        """The compacted folders of partitions with no upserts since the last compaction."""
        return {
            day: folder
            for day, folder in self.compacted.items()
            if day not in self.upserted
        }

    @property
    def unsettled(self) -> list[Location]:
        """The upsert and compacted folders of partitions with upserts since the last compaction."""
        return [
            *self.upserted.values(),
            *(self.compacted[day] for day in self.upserted if day in self.compacted),
        ]


class DayStats(NamedTuple):
    """A day partition's row count and its min and max timestamps in epoch microseconds."""

    rows: int = 0
    earliest: int | None = None
    latest: int | None = None


DayStatsCallback = Callable[[dict[str, DayStats]], None]


class _Bounds(NamedTuple):
    """Data-skipping statistics encoded in a compacted folder's name: min id, max id and max version."""

    low: int = _LEAST
    high: int = _GREATEST
    newest: int = _GREATEST

    @classmethod
    def of(cls, folder: Location) -> "_Bounds":
        return cls(*map(int, folder.value.split("_")[1:]))


def format_partition_value(day: Column) -> Column:
    """Format a nullable date as a partition value."""
    return coalesce(day.cast("string"), lit(NULL_PARTITION))


def get_latest_rows(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the current version as defined by `TableSpec`.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per task.
    """
    if not version:
        return rows.distinct()
    sort_order = [
        asc_nulls_last(name[1:]) if name.startswith("-") else desc_nulls_last(name)
        for name in version
    ]
    rank = row_number().over(Window.partitionBy(*key).orderBy(*sort_order))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


class KeyedTable:
    """A merge-on-read table with one current row per key, stored under `day=<day>/revision=<revision>`.

    The cost of an upsert depends on the batch size, not the table size. The current version depends only on the row
    values, so duplicate, partial and out-of-order writes of a batch do not affect the final result.

    If keys can move between partitions, a compacted folder's name records its id range and max version. Ids are
    issued in time order, so other versions of a row can be found without scanning the full history.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spec = spec
        self.day = utc_day(spec.time) if spec.time else lit(None).cast("date")
        self.files = PartitionedTable(spark, path, spec.schema, "day", self.day)

    def upsert(self, rows: DataFrame, gather: bool = True) -> None:
        """Upsert rows, superseding lower-ranked versions. See `PartitionedTable.gathered` for `gather`."""
        self.files.append(
            self.files.gathered(rows) if gather else rows, revision=_OPEN_REVISION
        )

    def stage(
        self,
        rows: DataFrame,
        days: Iterable[str],
        gather: bool = True,
        on_sizes: DayStatsCallback | None = None,
    ) -> str:
        """Stage deduplicated rows to overwrite the given day partitions and return the stage name for `files.commit`.

        `on_sizes` receives each day's statistics. One scan of the new files computes these and the folder name bounds.
        """
        revision = f"r{uuid.uuid4().hex}"
        stats_by_day = dict.fromkeys(days, DayStats())
        stage = self.files.stage(
            self.files.gathered(rows) if gather else rows,
            stats_by_day.keys(),
            revision=revision,
        )
        bound_aggs = self._bound_columns()
        stat_aggs = self.size_columns() if on_sizes else []
        if bound_aggs or stat_aggs:
            stage_folder = self.files.staged / stage
            partition_value = format_partition_value(self.day)
            for day, *metrics in (
                self.files.scan([stage_folder])
                .groupBy(partition_value)
                .agg(*bound_aggs, *stat_aggs)
                .collect()
            ):
                stats_by_day[day] = DayStats(*metrics[len(bound_aggs) :])
                if bound_aggs:
                    folder = stage_folder / f"day={day}" / f"revision={revision}"
                    folder.move_to(
                        folder.parent
                        / "_".join([folder.name, *map(str, metrics[: len(bound_aggs)])])
                    )
        if on_sizes:
            on_sizes(stats_by_day)
        return stage

    def load(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the table with `rows`, whose keys must be unique. Missing columns are filled with nulls."""
        missing_columns = {
            f.name: lit(None).cast(f.dataType)
            for f in self.spec.schema
            if f.name not in rows.columns
        }
        self.files.commit(
            self.stage(
                rows.withColumns(missing_columns), self.files.partitions(), gather
            )
        )

    def folders(self, first_day: date | None = None) -> RevisionFolders:
        """List the revision folders of all partitions, or only those on or after `first_day`."""
        revisions = RevisionFolders({}, {})
        for folder in self.files.subfolders("revision"):
            day = folder.parent.value
            if first_day is None or _is_day_in_range(day, first_day, date.max):
                (
                    revisions.upserted
                    if folder.value == _OPEN_REVISION
                    else revisions.compacted
                )[day] = folder
        return revisions

    def versions(self, days: Iterable[date | str] | None = None) -> DataFrame:
        """Return all stored rows, including superseded versions and duplicates, optionally limited to `days`."""
        if days is None:
            return self.files.scan()
        selected_days = set(map(str, days))
        return self.files.scan(
            folder
            for day, folder in self.files.partitions().items()
            if day in selected_days
        )

    def versions_since(self, first: datetime) -> DataFrame:
        """Return all stored rows with a timestamp at or after `first`, without listing files in earlier partitions."""
        return self.versions(self.days_between(as_utc(first).date())).filter(
            col(self.spec.time) >= instant(first)
        )

    def versions_around(
        self,
        timestamps: DataFrame,
        before: timedelta = timedelta(0),
        after: timedelta = timedelta(0),
    ) -> DataFrame:
        """Return a superset of the stored rows whose time is null or in `[t - before, t + after]` for any given `t`.

        `timestamps` must have one column. Only partitions overlapping these ranges are read, however far apart.
        """
        start = shift_time(timestamps.columns[0], -before)
        end = shift_time(timestamps.columns[0], after)
        by_day_range = timestamps.dropna().groupBy(
            sequence(utc_day(start), utc_day(end)).cast("array<string>")
        )
        ranges = by_day_range.agg(
            F.min(unix_micros(start)), F.max(unix_micros(end))
        ).collect()
        days, starts, ends = zip(*ranges) if ranges else ((), [0], [0])
        time_col = col(self.spec.time)
        bounds = (timestamp_micros(lit(micros)) for micros in (min(starts), max(ends)))
        return self.versions({NULL_PARTITION}.union(*days)).filter(
            time_col.isNull() | time_col.between(*bounds)
        )

    def versions_of(self, rows: DataFrame, newer_only: bool = False) -> DataFrame:
        """Return the stored rows that match `rows` on the first key column, pruning partitions that cannot match.

        With `newer_only`, partitions that can contain only older versions may also be pruned.
        """
        folders = self.folders()
        candidates = [
            *folders.upserted.values(),
            *self._holding(rows, folders.compacted.values(), newer_only),
        ]
        return (
            self._rivals(rows, self.files.scan(candidates))
            if candidates
            else self.files.scan([])
        )

    def resolve(self, versions: DataFrame) -> DataFrame:
        """Deduplicate `versions` to the current row per key and drop tombstones."""
        current = get_latest_rows(versions, self.spec.key, self.spec.version)
        return (
            current.filter(~expr(self.spec.deleted)) if self.spec.deleted else current
        )

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return the current rows, optionally only those with a timestamp at or after `since`.

        Partitions without upserts are not shuffled, unless there are too many upserted keys to broadcast.
        """
        folders = self.folders(as_utc(since).date() if since else None)
        scan = self.files.scan
        in_period = col(self.spec.time) >= instant(since) if since else lit(True)
        if self.spec.keys_stay_in_day:
            merged = self.resolve(scan(folders.unsettled).filter(in_period))
            return merged.unionByName(scan(folders.settled.values()).filter(in_period))

        compacted, upserted = (
            scan(by_day.values()).filter(in_period) for by_day in folders
        )
        all_folders = self.folders() if since else folders
        if not all_folders.upserted:
            return compacted
        if since:
            # Compacted rows are already deduplicated, so only upserts need comparing with other compacted partitions.
            older = [
                folder
                for day, folder in all_folders.compacted.items()
                if day not in folders.compacted
            ]
            candidates = [
                *folders.compacted.values(),
                *all_folders.upserted.values(),
                *self._holding(upserted, older, True),
            ]
            return self.resolve(
                self._rivals(compacted.unionByName(upserted), scan(candidates), since)
            ).filter(in_period)
        if not folders.compacted or upserted.count() > BROADCAST_KEYS:
            return self.resolve(compacted.unionByName(upserted))
        keys = broadcast(self._keys(upserted))
        rows_to_merge = self._join(compacted, keys, "left_semi").unionByName(upserted)
        return self._join(compacted, keys, "left_anti").unionByName(
            self.resolve(rows_to_merge)
        )

    def compact(
        self, keep: Column | None = None, on_sizes: DayStatsCallback | None = None
    ) -> None:
        """Compact the partitions affected by upserts, merging small files and dropping superseded rows.

        Versions in those partitions are filtered by `keep` before deduplication. See `stage` for `on_sizes`.
        """
        self.files.recover()
        days = self._days_to_compact()
        if days:
            versions = self.versions(days)
            current = self.resolve(versions if keep is None else versions.filter(keep))
            self.files.commit(self.stage(current, days, on_sizes=on_sizes))

    def delete_keys(self, rows: DataFrame) -> None:
        """Delete all versions of the keys in `rows`, rewriting only the partitions that contain them."""
        self.compact()
        with cached(self._keys(rows).distinct()) as keys_to_delete:
            can_broadcast = keys_to_delete.count() <= BROADCAST_KEYS
            keys = broadcast(keys_to_delete) if can_broadcast else keys_to_delete
            days = self.days_of(self._join(self.versions(), keys, "left_semi"))
            if days:
                self.files.commit(
                    self.stage(
                        self._join(self.versions(days), keys, "left_anti"),
                        days,
                        gather=not can_broadcast,
                    )
                )

    def days_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`."""
        return {
            day or NULL_PARTITION
            for (day,) in rows.select(self.day.cast("string")).distinct().collect()
        }

    def days_between(self, first: date = date.min, last: date = date.max) -> set[str]:
        """Return the existing partition values from `first` to `last`, inclusive."""
        return {
            day for day in self.files.partitions() if _is_day_in_range(day, first, last)
        }

    def size_columns(self) -> list[Column]:
        """Return the aggregate expressions for `DayStats`."""
        micros = unix_micros(self.spec.time)
        return [
            count("*").alias("rows"),
            F.min(micros).alias("earliest"),
            F.max(micros).alias("latest"),
        ]

    def _bound_columns(self) -> list[Column]:
        """Return the aggregate expressions for `_Bounds`, or an empty list if keys cannot move between partitions."""
        if self.spec.keys_stay_in_day:
            return []
        key = self._ordinal(self.spec.key[0])
        return [F.min(key), F.max(key), F.max(self._ordinal(self.spec.version[0]))]

    def _days_to_compact(self) -> set[str]:
        """Return the partitions that contain upserts or rows that an upsert may supersede."""
        folders, scan = self.folders(), self.files.scan
        days = set(folders.upserted)
        if self.spec.keys_stay_in_day or not days or not folders.settled:
            return days
        upserted = scan(folders.upserted.values())
        return days | self.days_of(
            self._rivals(
                upserted, scan(self._holding(upserted, folders.settled.values()))
            )
        )

    def _ordinal(self, name: str) -> Column:
        """Map a timestamp or integral column to an order-preserving integer, and anything else to a constant."""
        data_type = (
            self.spec.schema[name].dataType if name in self.spec.schema.names else None
        )
        if isinstance(data_type, TimestampType):
            return coalesce(unix_micros(name), lit(_LEAST))
        return (
            coalesce(name, lit(_LEAST))
            if isinstance(data_type, IntegralType)
            else lit(_LEAST)
        )

    def _holding(
        self, rows: DataFrame, compacted: Iterable[Location], newer_only: bool = False
    ) -> list[Location]:
        """Return the compacted folders that may hold an id in `rows`; with `newer_only`, at that version or newer."""
        bounds = {folder: _Bounds.of(folder) for folder in compacted}
        if not bounds:
            return []
        key = self._ordinal(self.spec.key[0])
        version = self._ordinal(self.spec.version[0]) if newer_only else lit(_LEAST)
        bounds_array = from_json(
            lit(json.dumps(list(bounds.values()))), "array<array<bigint>>"
        )
        matching_bounds = F.filter(
            bounds_array,
            lambda entry: key.between(entry[0], entry[1]) & (version <= entry[2]),
        )
        # Most rows are newer than all compacted data, so filter them out before checking each partition's bounds.
        _, max_id, max_version = map(max, zip(*bounds.values()))
        matches = (
            rows.filter((key <= max_id) & (version <= max_version))
            .select(explode(matching_bounds))
            .distinct()
            .collect()
        )
        return [folder for folder in bounds if (list(bounds[folder]),) in matches]

    def _rivals(
        self, rows: DataFrame, history: DataFrame, since: datetime | None = None
    ) -> DataFrame:
        """Return the versions in `history` that share an id with `rows`. An id range filter skips row groups.

        If versions are write timestamps and none in `rows` is older than `since`, only writes from that short period
        can supersede them. Those are returned instead, which avoids rereading `rows` and skips earlier history.
        """
        id_col = self.spec.key[0]
        version_col = self.spec.version[0] if since else None
        has_timestamp_version = (version_col, "timestamp") in rows.dtypes
        write_micros = (
            self._ordinal(version_col) if has_timestamp_version else lit(_LEAST)
        )
        aggs = (
            count("*"),
            count(id_col),
            F.min(id_col),
            F.max(id_col),
            F.min(write_micros),
        )
        row_count, non_null_count, min_id, max_id, min_write_micros = rows.select(
            *aggs
        ).first()
        in_range = (
            history.filter(col(id_col).between(min_id, max_id))
            if non_null_count == row_count
            else history
        )
        if (
            has_timestamp_version
            and row_count
            and min_write_micros >= to_micros(as_utc(since) - EPOCH)
        ):
            return in_range.filter(
                col(version_col) >= timestamp_micros(lit(min_write_micros))
            )
        ids = rows.select(col(id_col).alias("_id"))
        join_keys = broadcast(ids) if row_count <= BROADCAST_KEYS else ids.distinct()
        return in_range.join(join_keys, col(id_col).eqNullSafe(col("_id")), "left_semi")

    def _keys(self, rows: DataFrame) -> DataFrame:
        return rows.select(*(col(name).alias(f"_{name}") for name in self.spec.key))

    def _join(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return rows.join(
            keys, [col(name).eqNullSafe(col(f"_{name}")) for name in self.spec.key], how
        )


def _is_day_in_range(day: str, first: date, last: date) -> bool:
    return day != NULL_PARTITION and str(first) <= day <= str(last)
