"""The ratings export: an 11-column CSV with a header line.

Two readers are offered. ``read_export_csv`` applies the fixed schema by
position, as the export's layout is fixed; ``read_csv_by_header`` finds the
columns by their header names, for files whose column order may differ. Both
keep every cell as text - typing is the cleaning step's job - and both honour
quoted commas, doubled quotes and line breaks inside a quoted cell.

Each row gets ``line_order``, the position of its record in the export: the
file path, then the start of the file's split and the record's index. A file
read with ``multi_line`` is never split; an export without line breaks in its
cells can be read without it, in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.schemas import EXPORT_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
}


def _line_order(file_path):
    return F.struct(file_path.alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("pos"))


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = True, schema=EXPORT_SCHEMA) -> DataFrame:
    """Read export file(s) at ``path`` with the fixed schema by position, header skipped."""
    df = spark.read.options(**_CSV_OPTIONS).option("multiLine", multi_line).schema(schema).csv(path)
    return df.select("*", _line_order(F.col("_metadata.file_path")).alias("line_order"))


def read_csv_by_header(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV file(s) and select ``columns`` by header name, all as text.

    The column order comes from the header, so it may differ from the fixed
    layout. All files of one read must share one header: Spark checks every
    file's header against it and fails on a file that differs, rather than
    mapping its columns by position. Adds ``file_path`` and ``line_order`` so
    callers can tell files apart and recover record order.
    """
    df = spark.read.options(**_CSV_OPTIONS).option("enforceSchema", "false").csv(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"header lacks columns {missing}")
    file_path = F.col("_metadata.file_path")
    return df.select(*columns, file_path.alias("file_path"),
                     _line_order(file_path).alias("line_order"))
