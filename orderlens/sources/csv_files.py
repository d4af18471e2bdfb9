"""Read and write CSV files with headers and arbitrary text, including quotes and line breaks."""

import csv
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from orderlens.functions.expressions import aliased_exprs, to_sql_literals
from orderlens.schemas import Columns, conform_to_schema, to_ddl, create_summary_df
from orderlens.sources.files import HadoopFileSystem

# Strings that represent a missing value in the exports.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

# Spark cannot split a file with multi-line fields, so this bounds the work per read task.
_ROWS_PER_FILE = 2_000_000
# The parser's column limit must cover the header plus any extra fields in a malformed row.
_SPARE_COLUMNS = 20_480
_FIRST_LINE = re.compile(r"[\r\n]*([^\r\n]*)(\r\n|\r|\n)?")
# Quotes are escaped by doubling. By default the parser would also treat \ and NUL as escapes.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


class _CsvLayout(NamedTuple):
    header: tuple[str, ...]
    line_end: str


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV to a new folder, preserving strings and serializing arrays as JSON."""
    exprs = {
        name: f"to_json(`{name}`)" if dtype.startswith("array") else f"`{name}`"
        for name, dtype in df.dtypes
    }
    df.select(*aliased_exprs(**exprs)).write.option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    ).csv(
        folder,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(spark: SparkSession, folder: str, columns: Columns) -> DataFrame:
    """Read the output of ``write_csv``, keeping ``NA`` and empty strings distinct from null."""
    array_columns = {
        name: dtype for name, dtype in columns.items() if dtype.startswith("array")
    }
    df = spark.read.csv(
        folder,
        schema=to_ddl({**columns, **dict.fromkeys(array_columns, "string")}),
        header=True,
        multiLine=True,
        lineSep="\n",
        # Use a null marker that matches no value, so only unquoted empty fields are read as null.
        nullValue=uuid.uuid4().hex,
        **_QUOTE_OPTIONS,
    )
    exprs = {
        name: (
            f"from_json(`{name}`, '{dtype}')" if name in array_columns else f"`{name}`"
        )
        for name, dtype in columns.items()
    }
    return df.select(*aliased_exprs(**exprs))


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Columns,
    missing_markers: Sequence[str] = NULL_MARKERS,
    multi_line: bool = True,
) -> DataFrame:
    """Read the given columns by name from a CSV file or a folder of CSV files.

    Files may have extra columns and different column orders. A file whose fields may contain line
    breaks can only be read by one task. Disable ``multi_line`` for exports known to have no
    embedded line breaks so that Spark can split the files.
    """
    dfs = [
        _read_string_columns(spark, paths, layout, list(columns), multi_line)
        for layout, paths in _group_files_by_layout(spark, str(path)).items()
    ]
    if not dfs:
        return create_summary_df(spark, [], columns)
    markers = f"array({to_sql_literals(missing_markers)})"
    exprs = {
        name: f"if(array_contains({markers}, `{name}`), NULL, `{name}`)"
        for name in columns
    }
    return conform_to_schema(
        reduce(DataFrame.union, dfs).select(*aliased_exprs(**exprs)), columns
    )


def _read_string_columns(
    spark: SparkSession,
    paths: list[str],
    layout: _CsvLayout,
    names: list[str],
    multi_line: bool,
) -> DataFrame:
    if missing_columns := [name for name in names if name not in layout.header]:
        raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing_columns)}")
    schema = StructType()
    for position, name in enumerate(layout.header):
        is_valid_name = name and name not in layout.header[:position]
        schema.add(name if is_valid_name else f"unnamed_{position}", StringType())
    df = spark.read.csv(
        paths,
        schema=schema,
        header=True,
        multiLine=multi_line,
        maxColumns=len(layout.header) + _SPARE_COLUMNS,
        # With auto-detection, the parser would also normalize line endings inside quoted fields.
        lineSep=layout.line_end,
        **_QUOTE_OPTIONS,
    )
    return df.selectExpr(*(f"`{name}`" for name in names))


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> dict[_CsvLayout, list[str]]:
    """Group files by header and line ending, since a single Spark read maps columns by position."""
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"The export {path} does not exist.")

    def detect_layout(file_path: str) -> _CsvLayout:
        n_bytes = 4096
        while True:
            prefix = fs.read(file_path, n_bytes)
            match = _FIRST_LINE.match(prefix.decode("utf-8-sig", errors="replace"))
            if match.end() < len(match.string) or len(prefix) < n_bytes:
                return _CsvLayout(tuple(next(csv.reader([match[1]]))), match[2] or "\n")
            n_bytes *= 4

    paths = sorted(
        map(unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles())
    )
    paths_by_layout = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for file_path, layout in zip(paths, pool.map(detect_layout, paths)):
            if layout.header:
                paths_by_layout[layout].append(file_path)
    return paths_by_layout
