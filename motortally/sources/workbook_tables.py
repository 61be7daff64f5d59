"""Read a table stored as workbooks into a typed DataFrame."""

from __future__ import annotations

import json
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from motortally.formats.cells import infer_column_type
from motortally.formats.registry import register_formats
from motortally.formats.xlsx import (
    XlsxFormat,
    get_latest_version_uri,
    infer_sheet_columns,
)
from motortally.sources.drop_folder import require_existing_location, read_drop_folder
from motortally.sources.workbooks import FIRST_SHEET

_COLUMN_METADATA_SCHEMA = "file_path STRING, key STRING, nth INT, position INT, header STRING, kinds ARRAY<STRING>"


def read_workbook_table(
    spark: SparkSession,
    location: str,
    sheet: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the named or first sheet of a workbook, or of all workbooks in a folder, as one table.

    Empty strings and null markers such as ``N/A`` become null; all other strings are preserved
    as written. If ``schema`` is omitted, ``infer_schema`` makes an extra pass over the workbooks.
    """
    schema = schema or infer_schema(spark, location, sheet)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    positional_schema = StructType(
        [StructField(f"column_{i}", f.dataType) for i, f in enumerate(schema)]
    )
    reader = register_formats(spark).read.options(
        header=json.dumps(schema.names),
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    if sheet:
        reader = reader.option("sheet", sheet)
    path = require_existing_location(spark, location).qualified()
    return reader.load(path, XlsxFormat.name(), positional_schema).toDF(*schema.names)


def infer_schema(
    spark: SparkSession, location: str, sheet: str | None = None
) -> StructType:
    """Infer the merged schema of all workbooks, using the narrowest type that fits each column.

    Headers that differ only in case or surrounding whitespace map to one column, which takes its
    name and position from the first file that contains it. Cells are read on the executors, and
    only one row per column is collected to the driver.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(_COLUMN_METADATA_SCHEMA))

    def extract_column_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                columns = infer_sheet_columns(
                    path, content.as_py(), sheet or FIRST_SHEET
                )
                metadata = pa.array([(path, *column) for column in columns], arrow_type)
                yield pa.RecordBatch.from_struct_array(metadata)

    files_df = read_drop_folder(
        spark,
        unquote(
            get_latest_version_uri(require_existing_location(spark, location).uri())
        ),
    )
    columns = (
        files_df.select("file_path", "file_bytes")
        .mapInArrow(extract_column_metadata, _COLUMN_METADATA_SCHEMA)
        .withColumn("kind", F.explode_outer("kinds"))
        .groupBy("key", "nth")
        .agg(
            F.min(F.struct("file_path", "position", "header")).alias("first"),
            F.collect_set("kind").alias("kinds"),
        )
        .select("first", "kinds")
        .collect()
    )
    if not columns:
        raise FileNotFoundError(f"{location} holds no workbook with a column")
    return StructType(
        [
            StructField(first_seen.header, infer_column_type(cell_types))
            for first_seen, cell_types in sorted(columns)
        ]
    )
