"""Read the marketplace's raw exports as Parquet tables, CSV downloads or file streams."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import EXPORT_SCHEMAS, to_ddl
from orderlens.sources.csv_files import read_csv
from orderlens.sources.files import HadoopFileSystem, join


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with the export's fixed schema."""
    return spark.read.schema(to_ddl(EXPORT_SCHEMAS[name])).parquet(
        join(data_dir, f"{name}.parquet")
    )


def stream_export(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an export's Parquet files as they arrive in ``folder``."""
    reader = spark.readStream.schema(to_ddl(EXPORT_SCHEMAS[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(folder))


@dataclass(frozen=True)
class CsvExports:
    """Reader for a folder of CSV exports.

    Each export is the file or folder ``<name>.csv`` unless overridden in ``file_names``. Exports
    listed in ``single_line`` must have no embedded line breaks, so their files can be split.
    ``time_format`` specifies the format of order timestamps that are not in ISO format.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    single_line: Collection[str] = ()
    time_format: str | None = None

    def path(self, name: str) -> str:
        return join(self.folder, self.file_names.get(name, f"{name}.csv"))

    def missing(self, names: Sequence[str]) -> list[str]:
        """Return the paths of any named exports that do not exist."""
        fs = HadoopFileSystem(self.spark, self.folder)
        return [self.path(name) for name in names if not fs.exists(self.path(name))]

    def read(self, name: str, columns: Collection[str] | None = None) -> DataFrame:
        """Read the given columns of an export, or all columns by default."""
        schema = {
            column: EXPORT_SCHEMAS[name][column]
            for column in columns or EXPORT_SCHEMAS[name]
        }
        return read_csv(
            self.spark, self.path(name), schema, multi_line=name not in self.single_line
        )
