"""A versioned set of Parquet tables with atomic multi-table commits.

Jobs write each table to a new folder and then commit one small file, ``versions/<number>.json``,
that lists the folders of each table. Until that file exists, readers see the previous version, so
a job that fails midway has no visible effect and can be rerun. Nothing is overwritten or deleted.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.operators.threads import run_concurrently
from snapledger.sources.buckets import Bucketed, read_bucketed
from snapledger.sources.files import HadoopPath
from snapledger.sources.schemas import (
    BUCKET_KEYS,
    DERIVED_FROM,
    ID_COLUMNS,
    SCHEMAS,
    WRITE_OPTIONS,
)
from snapledger.sources.scratch import new_scratch_path


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job committed a version after this job read its inputs."""


def _compute_table_stats(rows: DataFrame, name: str) -> dict[str, int]:
    max_id_exprs = (
        f"greatest(max({column}), 0L) AS {column}" for column in ID_COLUMNS[name]
    )
    return rows.selectExpr("count(*) AS rows", *max_id_exprs).first().asDict()


class Tables:
    """A consistent view of all tables."""

    def __init__(
        self,
        spark: SparkSession,
        folders: dict[str, list[str]],
        batches: dict[str, int],
        schemas: dict[str, str] = SCHEMAS,
    ):
        self.spark = spark
        self.schemas = schemas
        self.folders = dict(folders)
        self.batches = dict(batches)
        self.known_totals: dict[str, dict[str, int]] = {}

    def has(self, name: str) -> bool:
        """Return whether the table has been written to."""
        return bool(self.folders.get(name))

    def is_current(self, name: str) -> bool:
        """Return whether a derived table has been refreshed since its source table last changed."""
        return self.has(name) and self.folders.get(
            f"{name}:origin"
        ) == self._origin_folders(name)

    def added_since(self, name: str) -> DataFrame | None:
        """Return the rows appended to a derived table's source since the last refresh.

        Returns None if the table was never refreshed or if source rows were replaced.
        """
        processed_folders = self.folders.get(f"{name}:origin")
        current_folders = self._origin_folders(name)
        if (
            processed_folders is None
            or current_folders[: len(processed_folders)] != processed_folders
        ):
            return None
        return self._read_folders(
            DERIVED_FROM[name], current_folders[len(processed_folders) :]
        )

    def _origin_folders(self, name: str) -> list[str]:
        source = DERIVED_FROM[name]
        is_computed_on_the_fly = source in DERIVED_FROM and not self.has(source)
        return (
            self._origin_folders(source)
            if is_computed_on_the_fly
            else self.folders.get(source, [])
        )

    def totals(self, name: str) -> dict[str, int]:
        """Return a table's row count (``rows``) and the maximum of each of its `ID_COLUMNS`, defaulting to 0.

        These statistics are recorded at write time. Only an externally written table is scanned, and only once.
        """
        if not self.has(name):
            return dict.fromkeys(["rows", *ID_COLUMNS[name]], 0)
        if name not in self.known_totals:
            self.known_totals[name] = _compute_table_stats(self.read(name), name)
        return self.known_totals[name]

    def bucketed(self, name: str) -> Bucketed:
        """Read a table listed in `BUCKET_KEYS` along with its bucket layout, if it has one."""
        return read_bucketed(
            self.read(name), self.folders.get(name, []), BUCKET_KEYS[name]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. The result is empty if the table was never written to."""
        return self._read_folders(name, self.folders.get(name, []))

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.sql(
                f"SELECT inline(array(CAST(NULL AS struct<{self.schemas[name]}>))) LIMIT 0"
            )
        return self.spark.read.schema(self.schemas[name]).parquet(*folders)


class Draft(Tables):
    """The uncommitted next version. Its writes are visible only to the job that makes them."""

    def __init__(self, ledger: "Ledger"):
        super().__init__(ledger.spark, ledger.folders, ledger.batches, ledger.schemas)
        self.location = ledger.location
        self.known_totals = dict(ledger.known_totals)

    def write(
        self,
        append: dict[str, DataFrame | Bucketed] | None = None,
        replace: dict[str, DataFrame | Bucketed] | None = None,
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the newly written rows of each.

        Rows are conformed to the declared schema: extra columns are dropped, and missing ones are null.
        """
        append, replace = append or {}, replace or {}
        tables = append | replace
        written = run_concurrently(
            self.spark,
            (partial(self._write_folder, *table) for table in tables.items()),
        )
        self.clear(*replace)
        for name, (folder, stats) in zip(tables, written):
            if stats and (name in self.known_totals or not self.has(name)):
                previous_stats = self.totals(name)
                max_ids = {
                    column: max(previous_stats[column], stats[column])
                    for column in ID_COLUMNS[name]
                }
                self.known_totals[name] = {
                    "rows": previous_stats["rows"] + stats["rows"]
                } | max_ids
            self.folders[name] = [*self.folders.get(name, []), folder]
            self.folders.pop(f"{name}:origin", None)
        return {
            name: self._read_folders(name, [folder])
            for name, (folder, _) in zip(tables, written)
        }

    def _write_folder(
        self, name: str, table: DataFrame | Bucketed
    ) -> tuple[str, dict[str, int]]:
        """Write rows to a new folder and return its path, plus their `totals` if the table has ID columns."""
        folder = f"{self.location}/tables/{name}/{uuid4().hex}"
        options = WRITE_OPTIONS.get(name, {})
        rows = (table.rows if isinstance(table, Bucketed) else table).to(
            StructType.fromDDL(self.schemas[name])
        )
        if isinstance(table, Bucketed):
            folder = Bucketed(rows, table.keys, table.buckets).write(folder, options)
        else:
            rows.write.options(**options).parquet(folder)
        # Read the new IDs back. An `Observation` would avoid this scan, but in Spark 4.1 it leaves its session
        # unable to apply a newly fitted MLlib model.
        return folder, (
            _compute_table_stats(self._read_folders(name, [folder]), name)
            if name in ID_COLUMNS
            else {}
        )

    def mark_current(self, *names: str) -> None:
        """Mark derived tables as up to date with their sources. Any later write to one clears its marker."""
        self.folders |= {f"{name}:origin": self._origin_folders(name) for name in names}

    @contextmanager
    def same_content(self) -> Iterator[None]:
        """Keep up-to-date derived tables marked as current across a block that only changes the physical layout."""
        current_tables = [name for name in DERIVED_FROM if self.is_current(name)]
        yield
        self.mark_current(*current_tables)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to one table and return them as written."""
        return self.write(append={name: rows})[name]

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table's contents and return the rows as written."""
        return self.write(replace={name: rows})[name]

    def clear(self, *names: str) -> None:
        """Truncate the given tables in this version."""
        for name in names:
            self.folders.pop(name, None)
            self.folders.pop(f"{name}:origin", None)
            self.known_totals.pop(name, None)


def _rebase_paths(
    folders: dict[str, list[str]], old_root: str, new_root: str
) -> dict[str, list[str]]:
    return {
        name: [
            (
                new_root + path.removeprefix(old_root)
                if path.startswith(f"{old_root}/")
                else path
            )
            for path in paths
        ]
        for name, paths in folders.items()
    }


class Ledger(Tables):
    """The latest committed version at ``location``.

    Before its first commit, a ledger consists of the ``<table>.parquet`` tables at ``location``,
    falling back to the tables of ``seed``. Both are read in place and never modified.
    ``schemas`` declares its tables and defaults to those of the voter roll.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seed: Tables | None = None,
        schemas: dict[str, str] = SCHEMAS,
    ):
        self._root = HadoopPath(spark, location)
        self.location = str(self._root)
        super().__init__(spark, seed.folders if seed else {}, {}, schemas)
        plain_tables = self._plain_tables()
        self.folders = {
            k: v
            for k, v in self.folders.items()
            if k.partition(":")[0] not in plain_tables
        } | plain_tables
        self.known_totals = {
            k: v
            for k, v in (seed.known_totals if seed else {}).items()
            if k not in plain_tables
        }
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version, which another job may have committed."""
        names = (self._root / "versions").names()
        self.version = max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )
        if self.version:
            state = json.loads(self._version_file(self.version).read_text())
            self.folders, self.batches = (
                _rebase_paths(state["folders"], ".", self.location),
                state["batches"],
            )
            self.known_totals = state.get("totals", {})

    def is_new(self) -> bool:
        """Return whether this location has no versions or tables yet, so that truncating a table loses no data."""
        return not self.version and not self._plain_tables()

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Commit all of the block's writes as one version, or none of them if the block fails."""
        draft = Draft(self)
        yield draft
        if (draft.folders, draft.batches) != (self.folders, self.batches):
            self._publish(draft)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table's contents in a new transaction and return the rows as written."""
        with self.transaction() as draft:
            return draft.replace(name, rows)

    def _publish(self, draft: Draft) -> None:
        pending_file = self._root / f"versions/{uuid4().hex}.pending"
        # Store the ledger's own folders as relative paths, so that it can be moved or copied.
        state = {
            "folders": _rebase_paths(draft.folders, self.location, "."),
            "batches": draft.batches,
        }
        pending_file.write_text(
            json.dumps(state | {"totals": draft.known_totals}, indent=2)
        )
        try:
            pending_file.rename(self._version_file(self.version + 1))
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{self.location} changed during this job; run it again"
            ) from error
        self.version += 1
        self.folders, self.batches, self.known_totals = (
            draft.folders,
            draft.batches,
            draft.known_totals,
        )

    def _version_file(self, version: int) -> HadoopPath:
        return self._root / f"versions/{version:08d}.json"

    def _plain_tables(self) -> dict[str, list[str]]:
        entries = self._root.names()
        return {
            name: [f"{self.location}/{name}.parquet"]
            for name in self.schemas
            if f"{name}.parquet" in entries
        }


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables of an existing ledger or plain Parquet folder for reading."""
    tables = Ledger(spark, data_dir)
    if not tables.folders:
        raise FileNotFoundError(
            f"{tables.location} holds neither a ledger nor <table>.parquet tables"
        )
    return tables


def open_for_update(
    spark: SparkSession, data_dir: str, ledger_dir: str | None
) -> Ledger:
    """Open the ledger at ``ledger_dir``, seeding it with the tables of ``data_dir`` if it is new.

    Without ``ledger_dir``, a scratch ledger is used, which makes the job a dry run.
    """
    return Ledger(
        spark,
        ledger_dir or new_scratch_path(spark, "ledger"),
        seed=open_tables(spark, data_dir),
    )
