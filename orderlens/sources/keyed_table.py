"""A Parquet table with one row per key, designed for small incremental upserts and deletes."""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.schemas import Columns, conform_to_schema, to_ddl, create_summary_df
from orderlens.sources.files import HadoopFileSystem, join
from orderlens.sources.versions import Version, VersionedFolder


class KeyedTable:
    """A merge-on-read table stored as a full snapshot plus one delta folder per merge.

    A merge writes only changed rows, so its cost does not grow with the table. Reads return the
    latest row for each key. After ``max_merges`` merges the table is compacted into a new snapshot.
    Each snapshot starts a numbered generation; reads and merges list only the latest generation.

    A write may include a tag, which is committed atomically with its rows. A restarted job can
    check ``last_tag`` or ``tags`` to see which of its steps were committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        columns: Columns,
        max_merges: int = 64,
    ):
        self.spark = spark
        self.key = key
        self.columns = columns
        self._max_merges = max_merges
        self._location = str(location)
        self._files = HadoopFileSystem(spark, location)

    def exists(self) -> bool:
        return any(self._current_versions())

    def last_tag(self) -> str | None:
        """Return the tag of the latest committed write."""
        latest = self._generation(self._current_generation()).latest()
        return latest and _get_version_tag(latest)

    def tags(self) -> set[str]:
        """Return the tags of all committed writes."""
        generations = map(self._generation, range(self._current_generation() + 1))
        return {
            _get_version_tag(version)
            for gen in generations
            for version in gen.versions()
        } - {""}

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not change the returned DataFrame."""
        snapshot, deltas = self._current_versions()
        if snapshot:
            base = self.spark.read.schema(to_ddl(self.columns)).parquet(snapshot.path)
        else:
            base = create_summary_df(self.spark, [], self.columns)
        if not deltas:
            return base
        schema = to_ddl({**self.columns, "_deleted": "boolean", "_version": "int"})
        changes = self.spark.read.schema(schema).parquet(
            *(delta.path for delta in deltas)
        )
        rank_expr = (
            f"row_number() OVER (PARTITION BY `{self.key}` ORDER BY _version DESC)"
        )
        upserts = changes.select("*", *aliased_exprs(_age=rank_expr)).filter(
            "_age = 1 AND NOT _deleted"
        )
        unchanged = base.join(
            changes, base[self.key].eqNullSafe(changes[self.key]), "left_anti"
        )
        return unchanged.union(upserts.selectExpr(*self.columns))

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Replace all rows by writing ``df`` as a new snapshot."""
        next_generation = self._generation(self._current_generation() + 1)
        with next_generation.add(f"full-{tag}" if tag else "full") as version:
            conform_to_schema(df, self.columns).write.parquet(version.path)

    def merge(
        self, df: DataFrame, deleted_keys: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Upsert ``df`` and delete ``deleted_keys``. Keys must be unique across both inputs."""
        changes = conform_to_schema(df, self.columns).selectExpr(
            "*", "false AS _deleted"
        )
        if deleted_keys is not None:
            tombstones = deleted_keys.selectExpr(self.key, "true AS _deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        generation = self._generation(self._current_generation())
        with generation.add(f"merge-{tag}" if tag else "merge") as version:
            changes.withColumn("_version", F.lit(version.number)).write.parquet(
                version.path
            )
        if len(self._current_versions()[1]) >= self._max_merges:
            self.replace(self.read(), tag)

    def superseded(self) -> list[str]:
        """List the folders that predate the latest snapshot and are no longer needed for reads."""
        generations = map(self._generation, range(self._current_generation()))
        return [version.path for gen in generations for version in gen.versions()]

    def _current_versions(self) -> tuple[Version | None, list[Version]]:
        """Return the latest snapshot, if any, and the deltas written after it."""
        generation_id = self._current_generation()
        versions = self._generation(generation_id).versions()
        return (versions[0], versions[1:]) if generation_id else (None, versions)

    def _current_generation(self) -> int:
        """Binary search for the latest generation with a committed snapshot; return 0 if none."""

        def is_missing(generation_id: int) -> bool:
            return not self._files.exists(self._generation_path(generation_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            latest if latest == 0 or self._generation(latest).latest() else latest - 1
        )

    def _generation(self, generation_id: int) -> VersionedFolder:
        return VersionedFolder(self.spark, self._generation_path(generation_id))

    def _generation_path(self, generation_id: int) -> str:
        return join(self._location, f"g{generation_id:06d}")


def _get_version_tag(version: Version) -> str:
    return version.label.partition("-")[2]
