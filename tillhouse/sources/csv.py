"""Read and write the core system's CSV format: UTF-8, a header row, and quotes escaped by doubling."""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import map_concurrently
from tillhouse.sources.files import make_head_reader
from tillhouse.sources.frames import union_all
from tillhouse.sources.schemas import (
    TEXT,
    MissingColumnsError,
    require_columns,
    build_schema,
)
from tillhouse.workspace import materialize

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be stripped from values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Source headers are PascalCase (`BranchID`, `DateOfBirth`). These need more than a conversion to snake_case.
HEADER_ALIASES = {"Role": "job_role"}

MAX_HEADER_BYTES = 1 << 14

# Metadata columns added by `read_csv_records`: file URI, malformed-record struct (wrong field count) and position.
SOURCE_FILE, RAGGED = "_source_file", "_ragged"
POSITION_COLUMNS = ("_split_start", "_row_id")


def read_csv_text(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read CSV values as strings using `read_csv_records`, dropping the metadata columns."""
    return read_csv_records(spark, path, required_columns).drop(
        SOURCE_FILE, RAGGED, *POSITION_COLUMNS
    )


def read_csv_records(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = (),
    *,
    single_line: bool = False,
) -> DataFrame:
    """Read a CSV file or folder as string columns plus metadata columns. Empty strings become null.

    Headers may use the core system's naming, and column order and line separator may vary between files.
    `RAGGED` is null if a record's field count matches the header; otherwise it holds the record's `raw_text` and
    `surplus_fields`. Values may contain line breaks, so files are not splittable by default. Set `single_line` if
    there are no multiline values, to let Spark split large files.
    """
    files = spark.read.text(path).inputFiles()
    read_head = make_head_reader(spark, MAX_HEADER_BYTES)
    paths_by_layout = defaultdict(list)
    layouts = map_concurrently(
        spark, lambda uri: _parse_header_line(read_head(uri)), files
    )
    for uri, layout in zip(files, layouts, strict=True):
        if layout[0]:
            paths_by_layout[layout].append(
                re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
            )
    if not paths_by_layout:
        raise MissingColumnsError(f"{path} has no header")

    def read_file_group(header: str, line_sep: str, paths: list[str]) -> DataFrame:
        names = [column_name(field) for field in next(csv.reader([header]))]
        require_columns(path, names, required_columns)
        # An explicit line separator stops Spark from normalizing line breaks inside values.
        options = {
            "multiLine": not single_line,
            "lineSep": line_sep,
            "columnNameOfCorruptRecord": RAGGED,
        }
        reader = spark.read.options(**CSV_OPTIONS, **options).schema(
            build_schema(**dict.fromkeys([*names, RAGGED], TEXT))
        )
        return reader.csv(path if len(paths_by_layout) == 1 else paths).select(
            *names,
            _ragged(F.col(RAGGED), len(names)).alias(RAGGED),
            F.col("_metadata.file_path").alias(SOURCE_FILE),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias("_row_id"),
        )

    return union_all(
        read_file_group(*layout, paths) for layout, paths in paths_by_layout.items()
    )


def column_name(header: str) -> str:
    return (
        HEADER_ALIASES.get(header)
        or re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", header).lower()
    )


def with_record_numbers(
    records: DataFrame, per_file_column: str, global_column: str
) -> DataFrame:
    """Add 1-based row numbers to `read_csv_records` output, both per file and globally in file name order.

    Row IDs are consecutive within a split, so only one row per split is sorted and broadcast. That is comparable to
    the split metadata Spark already holds to plan the scan.
    """
    records = materialize(records)
    split_keys = [SOURCE_FILE, "_split_start"]
    windows = {
        per_file_column: Window.partitionBy(SOURCE_FILE).orderBy(*split_keys),
        global_column: Window.orderBy(*split_keys),
    }
    splits = records.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.max("_row_id").alias("last")
    )
    offsets = splits.select(
        *split_keys,
        *((F.sum("size").over(w) - F.col("last")).alias(n) for n, w in windows.items()),
    )
    row_numbers = {name: F.col(name) + F.col("_row_id") for name in windows}
    return records.join(F.broadcast(offsets), split_keys).withColumns(row_numbers)


def _parse_header_line(head_bytes: bytes) -> tuple[str, str]:
    """Return a file's first non-empty line and its line separator."""
    head_text = head_bytes.decode("utf-8-sig", errors="replace")
    header, line_sep = re.match(r"[\r\n]*([^\r\n]*)(\r?\n?)", head_text).groups()
    return header, line_sep or "\n"


def _ragged(raw_text: Column, column_count: int) -> Column:
    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.nullif(
            F.when(field.startswith('"'), unquoted).otherwise(field), F.lit("")
        )

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), raw_text), F.lit(r',("(?:[^"]++|"")*+"|[^,\r\n]*+)'), 1
    )
    surplus = F.transform(
        F.slice(fields, column_count + 1, F.size(fields)), parse_field
    )
    return F.when(
        raw_text.isNotNull(),
        F.struct(raw_text.alias("raw_text"), surplus.alias("surplus_fields")),
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types declared in `schema`. Values that cannot be cast become null."""
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    columns_to_cast = [
        name for name, dtype in df.dtypes if target_types.get(name, dtype) != dtype
    ]
    return df.withColumns(
        {name: F.col(name).try_cast(target_types[name]) for name in columns_to_cast}
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of CSV files that `read_csv_text` can read back losslessly."""
    df.write.options(
        **CSV_OPTIONS, quoteAll="true", timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)
