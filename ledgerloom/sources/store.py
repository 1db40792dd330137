"""The fact store: versioned Parquet tables under one location. See ``versions`` for the layout."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from ledgerloom import schemas
from ledgerloom.functions.arithmetic import exact_sum
from ledgerloom.operators.joins import (
    prevent_broadcast,
    bloom_filter_by_keys,
    filter_by_batch_keys,
)
from ledgerloom.sources import versions
from ledgerloom.sources.extent import Extent
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.scratch import materialize, scratch_location, scratch_scope
from ledgerloom.sources.tables import create_small_dataframe, table_location
from ledgerloom.sources.versions import Version

# ``source_id`` traces a fact to the response or staged row that it came from.
STORED_FACTS_SCHEMA = f"{schemas.FACTS_SCHEMA}, source_id BIGINT"
STAGING_SCHEMA = f"{schemas.FACT_KEY_SCHEMA}, metric_value BIGINT, source_id BIGINT"

# Immutable fact columns that compaction uses to partition and sort the data.
FACT_LAYOUT_COLUMNS = ("statement_type", "fiscal_date_ending", "company_id")
# Unknown statement types share one partition, since their values may not be safe in a path.
OTHER_STATEMENTS = "OTHER"

_EXTENT_FILE = "_EXTENT"
_UNBOUNDED_EXTENT = Extent({})


class CompactionError(RuntimeError):
    """The compacted data does not match the original. The table is left unchanged."""


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation whose ``rows`` metric counts the rows written."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def get_max_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if the DataFrame is empty."""
    return df.agg(F.max("id")).first()[0] or 0


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table with atomic writes.

    ``key`` identifies a row for ``upsert`` and ``insert_absent``. ``base`` points to the table's
    initial Parquet data, which is read in place and never modified. Writes match columns to
    ``schema`` by name and fill missing ones with null.
    ``place`` lists columns that upserts never change. Each upsert records its extent (value ranges)
    over these columns, so reads only need to merge it with that part of the table.
    """

    spark: SparkSession
    location: str
    schema: str
    key: Sequence[str] = ()
    base: str | None = None
    place: Sequence[str] = ()

    def versions(self) -> list[Version]:
        """Return the versions that make up the current snapshot, oldest first."""
        return versions.list_live_versions(self.spark, self.location)

    def version(self) -> int:
        """Return the current version number, which increases with every write and starts at 0."""
        return max((version.number for version in self.versions()), default=0)

    def label(self) -> str | None:
        """Return the label of the latest version, or None if there are no versions."""
        live_versions = self.versions()
        return live_versions[-1].label if live_versions else None

    def exists(self) -> bool:
        """Return whether the table exists. A missing table reads as empty."""
        return self.base is not None or bool(self.versions())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(create_small_dataframe(self.spark, [], self.schema))

    def read(self, extent: Extent = _UNBOUNDED_EXTENT) -> DataFrame:
        """Read the current snapshot, filtered to ``extent``. Later writes are not visible."""
        live_versions = self.versions()
        df = self._unmerged(
            [v for v in live_versions if v.kind != versions.CHANGED], extent
        )
        if upsert_paths := [
            v.location for v in live_versions if v.kind == versions.CHANGED
        ]:
            needs_merge = reduce(or_, map(self._noted_extent, upsert_paths)).contains(
                self._struct
            )
            unchanged_df = df.where(needs_merge).join(
                self.scan(upsert_paths), list(self.key), "left_anti"
            )
            df = (
                self._newest_per_key(upsert_paths)
                .unionByName(unchanged_df)
                .union(df.where(~needs_merge))
            )
        return df.where(extent.contains(self._struct)) if extent.ends else df

    def read_touched_by(self, batch_df: DataFrame, column: str) -> DataFrame:
        """Read the rows whose ``column`` value appears in a materialized batch."""
        return filter_by_batch_keys(
            self.read(Extent.of(batch_df, [column])), batch_df, column
        )

    def scan(self, locations: Sequence[str]) -> DataFrame:
        """Read the given table directories as written, without merging upserts."""
        if not locations:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *locations, recursiveFileLookup=True
        )

    def written_since(self, version_number: int) -> DataFrame:
        """Read the rows written after the given version, excluding compaction rewrites."""
        return self.scan([v.location for v in self._changes_since(version_number)])

    def replaced_since(self, version_number: int) -> bool:
        """Return whether an overwrite or a deleted version makes ``written_since`` incomplete."""
        retained_numbers = {
            v.number for v in versions.list_all_versions(self.spark, self.location)
        }
        has_gap = not retained_numbers.issuperset(
            range(version_number + 1, self.version())
        )
        return has_gap or any(
            v.kind == versions.FULL for v in self._changes_since(version_number)
        )

    def read_flagging_changes(self, flag_column: str, since: int = 0) -> DataFrame:
        """Read the table with a boolean column flagging rows written after version ``since``."""
        changed_keys_df = (
            self.written_since(since)
            .select(*self.key, F.lit(True).alias(flag_column))
            .distinct()
        )
        return (
            self.read()
            .join(changed_keys_df, list(self.key), "left")
            .fillna({flag_column: False})
        )

    def replace(self, df: DataFrame, label: str = "") -> int:
        """Overwrite the table and return the number of rows written."""
        return self._write(df, versions.FULL, label)

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append rows whose keys are known to be new and return the number written."""
        return self._write(df, versions.ADDED, label)

    @scratch_scope()
    def insert_absent(self, df: DataFrame) -> int:
        """Insert rows with new keys, using null-safe equality, and return the number inserted.

        Existing rows are pruned on the first key column, which must not be null.
        """
        if not self.exists():
            return self.append(df)
        incoming_df = materialize(df, self.spark).alias("offered")
        existing_df = self.read_touched_by(incoming_df, self.key[0]).alias("held")
        join_condition = [
            F.col(f"offered.{name}").eqNullSafe(F.col(f"held.{name}"))
            for name in self.key
        ]
        new_df = materialize(incoming_df.join(existing_df, join_condition, "left_anti"))
        return 0 if new_df.isEmpty() else self.append(new_df)

    def upsert(self, df: DataFrame, label: str = "") -> int:
        """Upsert by non-null key, writing only the given rows, and return the number written."""
        return self._write(df, versions.CHANGED, label)

    def compact(self) -> str:
        """Compact the table into one directory and return its path. No rows are marked as changed.

        The output is read back and verified by checksum before it supersedes earlier versions.
        """
        df, label = self.read(), self.label() or ""
        with versions.new_version(
            self.spark, self.location, versions.COMPACTED, label
        ) as location:
            self._arranged(df).parquet(location)
            before = _checksum(df)
            after = _checksum(self.scan([location]))
            if before != after:
                raise CompactionError(
                    f"Rows and digest were {before}, but {location} has {after}"
                )
        return location

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _arranged(self, df: DataFrame) -> DataFrameWriter:
        return (df.orderBy(*self.key) if self.key else df.hint("rebalance")).write

    def _unmerged(self, table_versions: Sequence[Version], extent: Extent) -> DataFrame:
        """Read the base data and non-upsert versions. May include rows outside ``extent``."""
        has_base = self.base and not any(
            v.kind in versions.SNAPSHOT_KINDS for v in table_versions
        )
        return self.scan(
            [v.location for v in table_versions] + ([self.base] if has_base else [])
        )

    def _changes_since(self, version_number: int) -> list[Version]:
        committed = versions.list_committed_versions(self.spark, self.location)
        return [
            v
            for v in committed
            if v.number > version_number and v.kind != versions.COMPACTED
        ]

    def _noted_extent(self, location: str) -> Extent:
        extent_json = self.place and Folder(self.spark, location).read_text(
            _EXTENT_FILE
        )
        return Extent(json.loads(extent_json)) if extent_json else _UNBOUNDED_EXTENT

    def _write(self, df: DataFrame, kind: str, label: str = "") -> int:
        df, observation = observe_row_count(df.to(self._struct))
        with versions.new_version(self.spark, self.location, kind, label) as location:
            df.write.parquet(location)
            if kind == versions.CHANGED and self.place:
                extent = Extent.of(self.scan([location]), self.place)
                Folder(self.spark, location).write_text(
                    _EXTENT_FILE, json.dumps(extent.ends)
                )
        return observation.get["rows"]

    def _newest_per_key(self, locations: Sequence[str]) -> DataFrame:
        """Return the latest row per key across upserts. Keys must be unique within each upsert."""
        if len(locations) == 1:
            return self.scan(locations)
        version_number = F.regexp_extract(
            "_metadata.file_path", r"/([0-9]+)-[^/]+/[^/]+$", 1
        )
        latest_first_window = Window.partitionBy(*self.key).orderBy(F.desc("version"))
        return (
            self.scan(locations)
            .withColumn("version", version_number.cast("bigint"))
            .withColumn("age", F.row_number().over(latest_first_window))
            .where(F.col("age") == 1)
            .drop("version", "age")
        )


class FactTable(Table):
    """A fact table that compaction partitions by ``statement`` and ``fiscal_year`` for pruning."""

    def _arranged(self, df: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer, sorted by company for even file sizes and data skipping."""
        statement_type = F.col("statement_type")
        is_known_type = statement_type.isin(*schemas.STATEMENT_TYPES)
        partition_columns = {
            "statement": F.when(is_known_type, statement_type).otherwise(
                OTHER_STATEMENTS
            ),
            "fiscal_year": F.year("fiscal_date_ending"),
        }
        sorted_df = df.withColumns(partition_columns).orderBy(
            *partition_columns, "company_id", "id"
        )
        return sorted_df.write.partitionBy(*partition_columns)

    def _unmerged(self, table_versions: Sequence[Version], extent: Extent) -> DataFrame:
        if not table_versions or table_versions[0].kind != versions.COMPACTED:
            return super()._unmerged(table_versions, extent)
        compacted_path, *append_paths = [v.location for v in table_versions]
        partitioned_schema = f"{self.schema}, statement STRING, fiscal_year INT"
        df = self.spark.read.schema(partitioned_schema).parquet(compacted_path)
        if "fiscal_date_ending" in extent.ends:
            year_bounds = map(F.year, extent.bounds("fiscal_date_ending", DateType()))
            df = df.where(
                F.isnull("fiscal_year") | F.col("fiscal_year").between(*year_bounds)
            )
        # Derive statement_type from the partition column so that filters on it prune partitions.
        is_other = F.col("statement") == OTHER_STATEMENTS
        known_types_df = df.where(~is_other).withColumn(
            "statement_type", F.col("statement")
        )
        return (
            known_types_df.union(df.where(is_other))
            .select(self._struct.names)
            .union(self.scan(append_paths))
        )


def _checksum(df: DataFrame) -> tuple:
    """Return the row count and an order-independent hash of all columns."""
    hash_inputs = [
        expr for name in df.columns for expr in (F.isnull(name), F.col(name))
    ]
    return tuple(df.agg(F.count("*"), exact_sum(F.xxhash64(*hash_inputs))).first())


@dataclass(frozen=True)
class Store:
    """The company, fact and job-specific tables under one location.

    ``base_dir`` is a directory of input tables that provides the initial companies and facts.
    """

    spark: SparkSession
    location: str
    base_dir: str | None = None

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> Table:
        """Return a job-specific table in the store."""
        return Table(self.spark, f"{self.location}/{name}", schema, key)

    def input_table(self, name: str, schema: str, key: Sequence[str]) -> Table:
        """Return a table seeded from the input table of the same name in ``base_dir``."""
        return Table(
            self.spark, f"{self.location}/{name}", schema, key, self._base(name)
        )

    @property
    def companies(self) -> Table:
        return self.input_table("companies", schemas.COMPANIES_SCHEMA, ["id"])

    @property
    def facts(self) -> FactTable:
        return self._fact_table(
            "financial_statements", self._base("financial_statements")
        )

    @property
    def archived_facts(self) -> FactTable:
        return self._fact_table("archived_statements", None)

    @property
    def staging(self) -> Table:
        """The staging table, which holds the facts from the latest load."""
        return self.table("staging", STAGING_SCHEMA)

    def create_tables(self) -> None:
        """Create the company and fact tables if they do not exist, preserving existing rows."""
        self.companies.create()
        self.facts.create()

    def all_facts(self, extent: Extent = _UNBOUNDED_EXTENT) -> DataFrame:
        """Return the union of live and archived facts with an ``is_archived`` flag."""
        live_df = self.facts.read(extent).withColumn("is_archived", F.lit(False))
        if not self.archived_facts.exists():
            return live_df
        return live_df.union(
            self.archived_facts.read(extent).withColumn("is_archived", F.lit(True))
        )

    def counterparts(self, batch_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return the live and archived facts that match a materialized batch on the fact key.

        The scan is pruned to the batch's range of statement types, dates and companies, and a Bloom
        filter drops facts of unrelated statements before any shuffle. If ``carry`` is given, the
        result includes those batch columns and repeats each fact once per matching batch row.
        """
        candidates_df = bloom_filter_by_keys(
            self.all_facts(Extent.of(batch_df, FACT_LAYOUT_COLUMNS)),
            batch_df,
            FACT_LAYOUT_COLUMNS,
        )
        lookup_df = batch_df.select(*schemas.FACT_KEY, *carry)
        if carry:
            return candidates_df.join(prevent_broadcast(lookup_df), schemas.FACT_KEY)
        return candidates_df.join(lookup_df, schemas.FACT_KEY, "left_semi")

    def update_facts(self, facts_df: DataFrame, label: str = "") -> None:
        """Upsert materialized facts into the live or archive table according to ``is_archived``."""
        for table, is_archived in ((self.archived_facts, True), (self.facts, False)):
            updates_df = facts_df.where(F.col("is_archived") == is_archived)
            if not updates_df.isEmpty():
                table.upsert(updates_df, label or table.label() or "")

    def highest_company_id(self) -> int:
        """Return the maximum company id, including ids referenced only by orphaned facts."""
        max_registered_id = get_max_id(self.companies.read())
        orphans_df = self.all_facts().where(F.col("company_id") > max_registered_id)
        return orphans_df.agg(
            F.coalesce(F.max("company_id"), F.lit(max_registered_id))
        ).first()[0]

    def highest_fact_id(self) -> int:
        """Return the maximum id assigned to any live or archived fact.

        Loads record it in their version label so that the next load can avoid a full id scan.
        """
        recorded_max_id = self.facts.label()
        return int(recorded_max_id) if recorded_max_id else get_max_id(self.all_facts())

    def _base(self, name: str) -> str | None:
        return table_location(self.base_dir, name) if self.base_dir else None

    def _fact_table(self, name: str, base: str | None) -> FactTable:
        location = f"{self.location}/{name}"
        return FactTable(
            self.spark, location, STORED_FACTS_SCHEMA, ["id"], base, FACT_LAYOUT_COLUMNS
        )


def create_scratch_store(spark: SparkSession, tables_dir: str | None = None) -> Store:
    """Create a store in scratch space, optionally seeded from ``tables_dir`` without copying."""
    return Store(spark, scratch_location(spark, "store"), tables_dir)
