"""The star schema as Parquet tables in Spark's catalog."""

import hashlib
import json
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.expressions import quoted
from orderlens.schemas import (
    FUNNEL_VIEW,
    FUNNEL_VIEW_COLUMNS,
    TABLE_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    conform_to_schema,
    to_ddl,
)
from orderlens.session import run_concurrently
from orderlens.sources.files import HadoopFileSystem, join
from orderlens.sources.versions import VersionedFolder

# Maps each table name to its data subfolders.
Manifest = Mapping[str, list[str]]


def run_sql_on_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register the tables as temporary views and run a SQL statement against them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


class Warehouse:
    """Manages the tables under ``location``. ``create`` registers them in ``database``.

    Data is always written to new folders. A single manifest listing every table's folders is then
    committed, so a crash leaves either the old state or the new one. The catalog is updated after
    the commit, and ``create`` resyncs it if it is stale.

    Parquet has no key constraints, so the jobs in ``orderlens.plans`` validate keys before writing.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self._files = HadoopFileSystem(spark, location)
        # The catalog would resolve a relative path against its own directory.
        self.location = self._files.absolute(str(location))
        self._commits = VersionedFolder(spark, join(self.location, "commits"))
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"orderlens_{digest[:12]}"

    def create(self) -> None:
        """Initialize any missing tables as empty and create the funnel view."""
        run_sql = self.spark.sql
        run_sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {quoted(self.location)}"
        )
        manifest = self._contents()
        self._update_catalog(manifest)
        if missing_tables := WAREHOUSE_SCHEMAS.keys() - manifest.keys():
            for name in missing_tables:
                self._files.make_folder(join(self.location, name, "empty"))
            self._commit(dict.fromkeys(missing_tables, ["empty"]))
        run_sql(
            f"CREATE OR REPLACE VIEW {self._qualified(FUNNEL_VIEW)} AS"
            f" SELECT {', '.join(FUNNEL_VIEW_COLUMNS)} FROM {self._qualified('fact_orders')}"
        )

    def table(self, name: str) -> DataFrame:
        """Read a stored table, with support for predicate pushdown and column pruning."""
        return self._read(name, self._folders(name))

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement that references the tables and funnel view by unqualified name."""
        tables = {
            name: self._read(name, folders)
            for name, folders in self._contents().items()
        }
        tables[FUNNEL_VIEW] = self.table("fact_orders").selectExpr(*FUNNEL_VIEW_COLUMNS)
        return run_sql_on_tables(self.spark, tables, statement)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in a single atomic commit."""
        writes = (partial(self._write, *pair) for pair in tables.items())
        self._commit(
            {
                name: [folder]
                for name, folder in zip(tables, run_concurrently(self.spark, writes))
            }
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a stored table, matching columns by name and casting to its schema."""
        self._commit({name: [*self._folders(name), self._write(name, df)]})

    def superseded(self) -> list[str]:
        """List superseded and uncommitted data folders. Call only when no write is in progress."""
        manifest = self._contents()
        return [
            join(self.location, name, folder)
            for name in TABLE_SCHEMAS
            for folder in self._files.names(join(self.location, name))
            if folder not in manifest.get(name, ())
        ]

    def _write(self, name: str, df: DataFrame) -> str:
        folder = uuid.uuid4().hex[:16]
        conform_to_schema(df, TABLE_SCHEMAS[name]).write.parquet(
            join(self.location, name, folder)
        )
        return folder

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        paths = (join(self.location, name, folder) for folder in folders)
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(*paths)

    def _commit(self, updates: Manifest) -> None:
        with self._commits.add("tables") as commit:
            self._files.create(commit.path, json.dumps({**self._contents(), **updates}))
        self._update_catalog(updates)

    def _contents(self) -> Manifest:
        commit = self._commits.latest()
        return json.loads(self._files.read(commit.path)) if commit else {}

    def _folders(self, name: str) -> list[str]:
        folders = self._contents().get(name)
        if folders is None:
            raise FileNotFoundError(f"There is no table {name} in {self.location}.")
        return folders

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.{name}"

    def _update_catalog(self, manifest: Manifest) -> None:
        """Sync catalog table locations with the manifest, if the database exists."""
        if not self.spark.catalog.databaseExists(f"`{self.database}`"):
            return
        for name, folders in manifest.items():
            pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
            table = self._qualified(name)
            location = quoted(join(self.location, name, pattern))
            if self.spark.catalog.tableExists(table):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            else:
                table_ddl = f"({to_ddl(TABLE_SCHEMAS[name])}) USING parquet"
                self.spark.sql(f"CREATE TABLE {table} {table_ddl} LOCATION {location}")
