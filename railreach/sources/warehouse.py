"""Versioned, file-based tables that are fully replaced only after passing data quality checks.

Overwriting a Parquet directory deletes the old table before the new one exists. Instead, each write
is staged in its own directory and published by writing a numbered manifest that references it:

    <root>/<table>/data-<id>/part-*.parquet
    <root>/<table>/_versions/00000007.json

A failed or interrupted job therefore leaves the previous version readable. Nothing is ever deleted;
`unused_folders` lists the directories that a retention job can remove.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railreach.operators.scratch import new_scratch_path
from railreach.operators.screening import REJECTED_COLUMN, ValidatedRows
from railreach.sources import folders
from railreach.sources.layouts import TableLayout
from railreach.sources.schemas import FixedSchema

log = logging.getLogger(__name__)

INGESTED_AT = "_ingested_at"
LOADED_AT = "_loaded_at"
BUILT_AT = "_built_at"


class CheckFailedError(RuntimeError):
    """Raised when a failed data quality check prevents a table from being published."""


class TableNotFoundError(LookupError):
    """Raised when a table has no published version."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table version. `batch` is the last merged batch of an incremental table."""

    table: str
    folders: list[str]
    schema: dict
    rows: int
    run_id: str
    batch: int | None = None
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    layout: TableLayout | None = None
    is_lopsided: bool = False

    @property
    def catalog_name(self) -> str:
        """The Spark catalog table name for a bucketed version."""
        return f"{self.table}_{self.folders[0].removeprefix('data-')}"


def with_load_timestamp(frame: DataFrame, column: str = LOADED_AT) -> DataFrame:
    """Add a load timestamp column set to the current time."""
    return frame.withColumn(column, F.current_timestamp())


def drop_load_timestamps(frame: DataFrame) -> DataFrame:
    """Drop the ingestion, load and build timestamp columns."""
    return frame.drop(INGESTED_AT, LOADED_AT, BUILT_AT)


class Warehouse:
    """Reads and writes the tables under `root` for a single job run.

    Pass the `run_id` of an interrupted run to resume it. A table that fails a check is not
    published and is recorded in `findings`; with `strict`, `CheckFailedError` is also raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: str | None = None,
        strict: bool = False,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex
        self.strict = strict
        self.findings: dict[str, list[str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, for jobs that only return a result."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        manifests = folders.glob_paths(
            self.spark, f"{self.root}/*/_versions/{_version_file_name(1)}"
        )
        return [path.split("/")[-3] for path in manifests]

    def version(self, table: str) -> TableVersion | None:
        """Return the table's current version, or None if it has never been published."""
        manifests = self._notes(table)
        if not manifests:
            return None
        metadata = json.loads(folders.read_text_file(self.spark, manifests[-1]))
        layout = metadata.pop("layout", None)
        return TableVersion(**metadata, layout=layout and TableLayout(**layout))

    def rows(self, table: str) -> int:
        """Return the row count from metadata without a scan, or 0 if the table does not exist."""
        version = self.version(table)
        return version.rows if version else 0

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """Return one row per table with its `table_name` and `row_count`."""
        counts = F.map_from_arrays(
            F.lit(list(tables)).cast("array<string>"),
            F.lit([self.rows(table) for table in tables]).cast("array<bigint>"),
        )
        single_row_df = self.spark.range(1, numPartitions=1)
        return single_row_df.select(F.explode(counts).alias("table_name", "row_count"))

    def read(self, table: str | TableVersion) -> DataFrame:
        """Read a published table by name, or read a specific version."""
        version = self.version(table) if isinstance(table, str) else table
        if version is None:
            raise TableNotFoundError(f"{table} in {self.root}")
        paths = self.paths(version)
        schema = StructType.fromJson(version.schema)
        if version.layout:
            return version.layout.read(
                self.spark, paths[0], version.catalog_name, schema
            )
        return self.spark.read.load(
            paths, version.file_format, schema, **version.options
        )

    def read_evenly(self, table: str) -> DataFrame:
        """Read a table for a full scan, ignoring bucketing if a hot key skews the buckets."""
        version = self.version(table)
        is_skewed = version and version.is_lopsided
        return self.read(replace(version, layout=None) if is_skewed else table)

    def paths(self, version: TableVersion) -> list[str]:
        """Return a version's data directories, for use by external readers."""
        return [f"{self.root}/{version.table}/{folder}" for folder in version.folders]

    def unused_folders(self, table: str) -> list[str]:
        """Return the data directories of superseded versions and unpublished writes."""
        version = self.version(table)
        active_folders = (
            [folder.split("/")[0] for folder in version.folders] if version else []
        )
        data_paths = folders.glob_paths(self.spark, f"{self.root}/{table}/data-*")
        return [
            path for path in data_paths if path.rsplit("/", 1)[-1] not in active_folders
        ]

    def stage(
        self,
        table: str,
        frame: DataFrame,
        file_format: str = "parquet",
        *,
        schema: FixedSchema | None = None,
        layout: TableLayout | None = None,
        **options: str,
    ) -> TableVersion:
        """Write a new version that is not visible to the table's readers until `commit`.

        Raises `SchemaDriftError` if `schema` is given and the data does not conform to it.
        """
        frame = schema.fit(table, frame) if schema else frame
        frame = layout.gathered(frame) if layout else frame
        version = self._new_version(table, frame.schema)
        version = replace(
            version, file_format=file_format, options=options, layout=layout
        )
        [path], observation = self.paths(version), Observation()
        count_exprs = [
            F.count("*").alias("rows"),
            *(schema.gap_counts() if schema else ()),
        ]
        if layout:
            layout.write(
                frame.observe(observation, *count_exprs), path, version.catalog_name
            )
        else:
            frame.observe(observation, *count_exprs).write.save(
                path, file_format, **options
            )
        if schema:
            schema.require_values(table, observation.get)
        if layout and layout.buckets:
            unbucketed_df = self.read(replace(version, layout=None))
            version = replace(version, is_lopsided=layout.is_lopsided(unbucketed_df))
        return replace(version, rows=observation.get["rows"])

    def stage_screened(
        self, table: str, validated: ValidatedRows, schema: FixedSchema
    ) -> tuple[TableVersion, TableVersion]:
        """Stage valid and rejected rows as separate versions, computing the input only once.

        If both are present, the staged output is split afterwards. Writing to two directories at
        once would force every task to sort all its rows.
        """
        validated = ValidatedRows(
            schema.fit(table, validated.outcomes, REJECTED_COLUMN)
        )
        is_valid = f"{REJECTED_COLUMN} IS NULL"
        observation = Observation()
        flagged_df = validated.outcomes.withColumn("kept", F.expr(is_valid))
        count_exprs = F.count_if("kept").alias("kept"), *schema.gap_counts("kept")
        combined = self.stage(
            table, flagged_df.observe(observation, *count_exprs).drop("kept")
        )
        metrics = observation.get
        schema.require_values(table, metrics)

        def stage_subset(condition: str, row_count: int) -> TableVersion:
            if 0 < row_count < combined.rows:
                return self.stage(table, self.read(combined).filter(condition))
            return combined if row_count else replace(combined, folders=[], rows=0)

        valid = replace(
            stage_subset(is_valid, metrics["kept"]),
            schema=validated.kept.schema.jsonValue(),
        )
        return valid, stage_subset(f"NOT {is_valid}", combined.rows - valid.rows)

    def commit(self, version: TableVersion, failures: Sequence[str] = ()) -> DataFrame:
        """Publish a staged version unless checks failed, and return the staged data.

        In strict mode, failed checks raise `CheckFailedError`.
        """
        if failures:
            self.findings[version.table] = list(failures)
            message = f"{version.table} was left as it is: {'; '.join(failures)}"
            if self.strict:
                raise CheckFailedError(message)
            log.warning(message)
        else:
            self.publish(version)
        return self.read(version)

    def publish(self, version: TableVersion) -> None:
        """Atomically write the manifest that makes a validated version current."""
        file_name = _version_file_name(len(self._notes(version.table)) + 1)
        manifest_path = f"{self.root}/{version.table}/_versions/{file_name}"
        folders.write_text_file_atomic(
            self.spark, manifest_path, json.dumps(asdict(version))
        )
        log.info("%s: %d rows", version.table, version.rows)

    def replace(
        self, table: str, frame: DataFrame, failures: Sequence[str] = ()
    ) -> DataFrame:
        """Stage and commit in one step, replacing both the table's data and its schema."""
        return self.commit(self.stage(table, frame), failures)

    def reload(
        self,
        table: str,
        frame: DataFrame,
        schema: FixedSchema,
        failures: Sequence[str] = (),
    ) -> DataFrame:
        """Replace a table's data while enforcing a fixed schema."""
        return self.commit(self.stage(table, frame, schema=schema), failures)

    def is_done(self, table: str) -> bool:
        """Return True if this run has already published the table."""
        version = self.version(table)
        return version is not None and version.run_id == self.run_id

    def resume(self, table: str, load_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if this run already published it; otherwise load it with `load_fn`."""
        return self.read(table) if self.is_done(table) else load_fn()

    def build(
        self,
        table: str,
        build_fn: Callable[[], DataFrame],
        schema: FixedSchema | None = None,
    ) -> DataFrame:
        """Like `resume`, but stage and commit the result of `build_fn` with no extra checks."""
        return self.resume(
            table, lambda: self.commit(self.stage(table, build_fn(), schema=schema))
        )

    def _new_version(self, table: str, schema: StructType) -> TableVersion:
        return TableVersion(
            table, [f"data-{uuid.uuid4().hex}"], schema.jsonValue(), 0, self.run_id
        )

    def _notes(self, table: str) -> list[str]:
        return folders.glob_paths(self.spark, f"{self.root}/{table}/_versions/*.json")


def _version_file_name(version_number: int) -> str:
    return f"{version_number:08d}.json"
