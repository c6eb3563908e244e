"""Tables with atomic, idempotent appends and upserts for restartable jobs.

Spark's append mode duplicates rows when a job is rerun, and its overwrite mode loses data when a
job fails partway. Here each write is a named batch, committed to a subdirectory by an atomic
rename, and writing the same batch name again is a no-op::

    analytics/batch=000001.append.monday/part-....parquet
    store/batch=000002.append.tuesday/day_start=1296432000000/part-....parquet

Tables support one writer at a time: a write fails if another commits first. Committed files are
never modified or deleted.
"""

import logging
import re
import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.clock import floor_to_interval
from fleetgauge.operators.joins import null_safe_join
from fleetgauge.operators.keys import (
    free_keys,
    get_remaining_keys,
    generate_surrogate_key,
)
from fleetgauge.operators.rows import with_columns, max_row_per_key, empty_dataframe
from fleetgauge.periods import DAY
from fleetgauge.schema import BIGINT, BOOLEAN, INT, STRING, build_schema
from fleetgauge.session import splits_of_at_most
from fleetgauge.sinks.folders import Folder
from fleetgauge.sinks.formats import FORMAT_OPTIONS, PARQUET, validate_format

log = logging.getLogger(__name__)

# Batch kinds: new rows, a full snapshot, changes by key, compacted changes, or rows retained from trimmed days.
APPEND = "append"
REPLACE = "replace"
UPSERT = "upsert"
FOLD = "fold"
TRIM = "trim"
# Upserts are merged on read, so compact them into one batch once this many are pending.
MAX_PENDING_UPSERTS = 32
# Rows take about 30x their on-disk size during a sort, so cap the input size of tasks that sort.
SORTED_SPLIT_BYTES = 24 * 2**20

_PREFIX = "batch="


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the table first. Nothing was committed, so the job is safe to retry."""


@dataclass(frozen=True, order=True)
class Batch:
    """A committed write."""

    number: int
    kind: str
    name: str
    path: str


def resolve_batch_name(name: str | None = None) -> str:
    """Return ``name`` after validating it for use in a directory name, or generate one if it is None."""
    if name is None:
        return uuid.uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9_-]{1,150}", name):
        raise ValueError(
            f"a run name may hold only letters, digits, '_' and '-', got {name!r}"
        )
    return name


class Table:
    """A table stored in a directory. ``key`` lists the columns that upserts match on.

    Files are sorted by ``order`` to enable data skipping on those columns. With ``by_day``, each batch
    is partitioned by the day of ``date.epoch``. The first write records the format, key and layout in a
    marker file, so readers need not specify them. Pre-existing plain files are part of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
        by_day: bool = False,
        file_format: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.order = tuple(order)
        if markers := self.folder.names("_table.*"):
            _, self.file_format, layout, *stored_key = markers[0].split(".")
            self.key = tuple(key or stored_key)
            self.by_day = layout == "days"
        else:
            self.file_format = validate_format(file_format or PARQUET)
            self.key = tuple(key)
            self.by_day = by_day and not self.batches()
        if file_format and validate_format(file_format) != self.file_format:
            raise ValueError(
                f"{self.folder.path} is kept as {self.file_format}, not as {file_format}"
            )

    def exists(self) -> bool:
        return self.folder.exists()

    def batches(self, name: str = "*") -> list[Batch]:
        """List committed batches, oldest first, optionally filtered by name."""
        batches = []
        for entry in self.folder.names(f"{_PREFIX}*.*.{name}"):
            number, kind, name = entry.removeprefix(_PREFIX).split(".")
            batches.append(
                Batch(int(number), kind, name, f"{self.folder.path}/{entry}")
            )
        return sorted(batches)

    def version(self) -> int:
        """Return the latest committed batch number, or 0 if there is none."""
        return max((batch.number for batch in self.batches()), default=0)

    def has(self, name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return bool(self.batches(resolve_batch_name(name)))

    def plain_paths(self) -> list[str]:
        """List the data paths in the table directory that are not batches."""
        entries = self.folder.names("[!_.]*")
        return [
            f"{self.folder.path}/{entry}"
            for entry in entries
            if not entry.startswith(_PREFIX)
        ]

    def superseded(self) -> list[str]:
        """List paths that later writes made obsolete and that can eventually be cleaned up."""
        active_batches = current(batches := self.batches())
        paths = (
            self.plain_paths()
            if active_batches and active_batches[0].kind == REPLACE
            else []
        )
        paths += [batch.path for batch in sorted(set(batches) - set(active_batches))]
        trims = _effective_trims(active_batches)
        for batch in active_batches:
            if cutoff_days := [
                cutoff_day for number, cutoff_day in trims if number > batch.number
            ]:
                days = (
                    name.partition("=")[2]
                    for name in Folder(self.spark, batch.path).names("day_start=[!_]*")
                )
                paths += [
                    f"{batch.path}/day_start={day}"
                    for day in days
                    if int(day) <= max(cutoff_days)
                ]
        return paths

    def read(self, days: str = "true") -> DataFrame:
        """Read the current snapshot of the table. Later writes don't affect the DataFrame.

        ``days`` is a predicate on ``day_start`` for partition pruning; non-matching rows may still be returned.
        """
        if not (batches := current(self.batches())):
            return self._load([self.folder.path] if self.exists() else [], self.schema)
        rows = self.scan(
            [b for b in batches if b.kind not in (UPSERT, FOLD)],
            f"({days}) AND {retention_predicate(batches)}",
        )
        if batches[0].kind != REPLACE and (plain_paths := self.plain_paths()):
            rows = rows.unionByName(
                self._load(plain_paths, self.schema, basePath=self.folder.path)
            )
        if (changes := self.changes(batches)) is None:
            return rows
        unchanged_rows = null_safe_join(
            rows, changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged_rows.unionByName(
            changes.filter("NOT _deleted").select(*self.schema.names)
        )

    def read_batch(self, name: str) -> DataFrame:
        """Read a committed batch by name."""
        return self.scan(self.batches(resolve_batch_name(name)))

    def scan(
        self, batches: Sequence[Batch], partition_filter: str = "true"
    ) -> DataFrame:
        """Read the given batches. ``partition_filter`` prunes day partitions by ``day_start`` and batch ``number``."""
        paths = [batch.path for batch in batches]
        if not self.by_day or any(batch.kind in (UPSERT, FOLD) for batch in batches):
            return self._load(paths, self.schema)
        df = self._load(
            paths,
            build_schema(self.schema, batch=STRING, day_start=BIGINT),
            basePath=self.folder.path,
        )
        return (
            with_columns(df, number="int(substring_index(batch, '.', 1))")
            .filter(partition_filter)
            .select(*self.schema.names)
        )

    def changes(self, batches: Sequence[Batch]) -> DataFrame | None:
        """Return the latest change per key, with ``_batch`` and ``_deleted``, or None if the batches have no upserts."""
        if not (
            paths := [batch.path for batch in batches if batch.kind in (UPSERT, FOLD)]
        ):
            return None
        if not self.key:
            raise ValueError(
                f"{self.folder.path} has upserts, so it can be read only with its key"
            )
        changes = self._load(
            paths, build_schema(self.schema, _batch=INT, _deleted=BOOLEAN)
        )
        return (
            max_row_per_key(changes, self.key, ["_batch"])
            if len(paths) > 1
            else changes
        )

    def append(self, rows: DataFrame, name: str | None = None) -> None:
        """Append rows as a new batch."""
        self._publish(rows, APPEND, name)

    def append_with_keys(
        self, rows: DataFrame, column: str, name: str | None = None
    ) -> None:
        """Append rows, assigning each an unused surrogate key in ``column``."""
        if not self._is_done(name := resolve_batch_name(name)):
            version = self.version()
            keys = self.note_unused_keys(column)
            self._publish(
                rows.withColumn(column, generate_surrogate_key(keys)),
                APPEND,
                name,
                version,
            )

    def note_unused_keys(self, column: str) -> range:
        """Find an unused key range and record it in a marker file with the table version.

        The next search resumes from the marker, so it scans only newer batches and does not reuse
        the keys of rows that have since been deleted.
        """
        marker_dir = self.folder.child("_unused_keys")
        batches = self.batches()
        keys = None
        if batches and (markers := marker_dir.names("[0-9]*")):
            marker_version, start, stop = max(
                tuple(map(int, marker.split("."))) for marker in markers
            )
            new_paths = [
                batch.path for batch in batches if batch.number > marker_version
            ]
            keys = get_remaining_keys(
                range(start, stop),
                self._load(new_paths, self.schema, recursiveFileLookup="true"),
                column,
            )
        keys = keys or free_keys(self.read(), column)
        marker_dir.mark(
            f"{batches[-1].number if batches else 0}.{keys.start}.{keys.stop}"
        )
        return keys

    def replace(self, rows: DataFrame, based_on: int) -> None:
        """Overwrite the table with ``rows`` derived from version ``based_on``, which must still be current."""
        self._publish(rows, REPLACE, None, based_on)

    def drop_through(self, last_epoch: int, based_on: int) -> None:
        """Delete rows at or before ``last_epoch``. If all rows are partitioned by day, only the cutoff day is rewritten."""
        kinds = {batch.kind for batch in current(self.batches())}
        cutoff_day = last_epoch - last_epoch % DAY
        fully_partitioned = (
            self.by_day
            and not kinds & {UPSERT, FOLD}
            and (REPLACE in kinds or not self.plain_paths())
        )
        # day_start overflows 64 bits for the lowest epochs, so they share the null partition with undated rows.
        if (
            fully_partitioned
            and self.read("day_start IS NULL")
            .filter("date.epoch IS NOT NULL")
            .isEmpty()
        ):
            retained_rows = self.read(f"day_start = {cutoff_day}L").filter(
                f"date.epoch > {last_epoch}L"
            )
            self._publish(
                retained_rows, TRIM, f"{cutoff_day}_{resolve_batch_name()}", based_on
            )
        else:
            self.replace(
                self.read().filter(f"(date.epoch <= {last_epoch}L) IS NOT TRUE"),
                based_on,
            )

    def upsert(
        self, rows: DataFrame, name: str | None = None, delete_where: str = "false"
    ) -> None:
        """Upsert rows using null-safe key matching. Keys must be unique within ``rows``.

        Rows matching ``delete_where`` delete their key from the table. Only changes are written;
        a full rewrite is deferred until they reach half the table's size.
        """
        if not self.key:
            raise ValueError("only a table with a key takes upserts")
        batches = current(self.batches())
        if not batches and not self.plain_paths():
            self.append(rows.filter(f"NOT ({delete_where})"), name)
            return
        if sum(batch.kind == UPSERT for batch in batches) >= MAX_PENDING_UPSERTS:
            changes = self.changes(batches)
            base_batches = [b for b in batches if b.kind not in (UPSERT, FOLD)]
            if 2 * changes.count() < self.scan(base_batches).count():
                self._publish(changes, FOLD, None, batches[-1].number)
            else:
                self.compact()
        self._publish(with_columns(rows, _deleted=delete_where), UPSERT, name)

    def compact(self) -> None:
        """Rewrite the table as one batch of well-sized files."""
        version, rows = self.version(), self.read()
        order = (
            [floor_to_interval("date.epoch", DAY), *self.order]
            if self.by_day
            else self.order
        )
        self.replace(
            rows.repartitionByRange(*order) if order else rows.hint("rebalance"),
            based_on=version,
        )

    def _load(self, paths: list[str], schema: StructType, **options: str) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.options(**FORMAT_OPTIONS[self.file_format], **options)
        return reader.load(paths, self.file_format, schema).select(*schema.names)

    def _is_done(self, name: str) -> bool:
        if is_committed := self.has(name):
            log.warning(
                "%s already holds %s, which stays as it is", self.folder.path, name
            )
        return is_committed

    def _publish(
        self, rows: DataFrame, kind: str, name: str | None, based_on: int | None = None
    ) -> None:
        if self._is_done(name := resolve_batch_name(name)):
            return
        version = self.version() if based_on is None else based_on
        columns, partition_cols = self.schema.names, []
        if kind in (UPSERT, FOLD):
            columns = [*columns, F.lit(version + 1).alias("_batch"), "_deleted"]
        elif self.by_day:
            columns = [
                *columns,
                floor_to_interval("date.epoch", DAY).alias("day_start"),
            ]
            partition_cols = ["day_start"]
        rows = rows.select(*columns)
        df = (
            rows.sortWithinPartitions(*partition_cols, *self.order)
            if self.order
            else rows
        )
        target = self.folder.child(f"{_PREFIX}{version + 1:06d}.{kind}.{name}")
        split_limit = (
            splits_of_at_most(rows.sparkSession, SORTED_SPLIT_BYTES)
            if self.order
            else nullcontext()
        )
        with split_limit, target.staging() as staging:
            df.write.options(**FORMAT_OPTIONS[self.file_format]).save(
                staging.path, self.file_format, partitionBy=partition_cols
            )
            if self.version() != version:
                raise ConcurrentWriteError(
                    f"{self.folder.path} has changed since version {version}"
                )
            self.folder.mark(
                ".".join(
                    [
                        "_table",
                        self.file_format,
                        "days" if self.by_day else "flat",
                        *self.key,
                    ]
                )
            )
            staging.move_to(target)
        log.info("wrote %s", target.path)


def current(batches: Sequence[Batch]) -> list[Batch]:
    """Return the batches from the latest REPLACE onward, excluding changes compacted into a later FOLD."""
    start, last_fold = (
        max((b.number for b in batches if b.kind == kind), default=0)
        for kind in (REPLACE, FOLD)
    )
    return [
        b
        for b in batches
        if b.number >= (max(start, last_fold) if b.kind in (UPSERT, FOLD) else start)
    ]


def batch_columns(path: str) -> dict[str, str]:
    """Build SQL expressions that parse the batch ``number`` and ``kind`` from ``path`` (0 and '' for a plain file)."""
    # Streams evaluate this for every row, so anchor the regex to a single position.
    regexp_args = (
        rf"substring_index({path}, '/{_PREFIX}', -1), r'\A([0-9]+)\.([a-z]+)\.'"
    )
    return {
        "number": f"try_cast('0' || regexp_extract({regexp_args}, 1) AS INT)",
        "kind": f"regexp_extract({regexp_args}, 2)",
    }


def retention_predicate(batches: Sequence[Batch]) -> str:
    """Build a SQL predicate on ``day_start`` and batch ``number`` that excludes partitions dropped by later trims."""
    expired = " OR ".join(
        f"number < {number} AND day_start <= {cutoff_day}L"
        for number, cutoff_day in _effective_trims(batches)
    )
    return f"({expired or 'false'}) IS NOT TRUE"


def _effective_trims(batches: Sequence[Batch]) -> list[tuple[int, int]]:
    """Return the batch number and cutoff day of each trim whose cutoff exceeds that of every later trim."""
    trims = []
    for batch in reversed(batches):
        if batch.kind == TRIM:
            cutoff_day = int(batch.name.partition("_")[0])
            if not trims or cutoff_day > trims[-1][1]:
                trims.append((batch.number, cutoff_day))
    return trims
