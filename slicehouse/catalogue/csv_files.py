"""Read and write catalogue CSV files, preserving every record and its record number.

Supplier files have the four `HEADER` columns, and their records are numbered in file order.
Exported files add two columns: the record number and, for rejected records, the raw text, which
is quoted so that it cannot corrupt adjacent records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicehouse.catalogue.records import (
    DOWNLOADED,
    REJECTED,
    VALID_RECORD_PATTERN,
    unquote_field,
)
from slicehouse.operators.ordered import number_rows
from slicehouse.scratch import materialize_with_metrics
from slicehouse.sources.schemas import PRODUCT_ATTRIBUTES

# Header columns of a supplier's catalogue file.
HEADER = ("Product Name", "Category", "Sub-Category", "downloaded")
NUMBERED_HEADER = (*HEADER, "record_no", "rejected_text")
NUMBERED_RECORD_PATTERN = (
    rf'({VALID_RECORD_PATTERN}|,,,),(-?[0-9]++),("(?:[^"]++|"")*+"|[^",\r\n]*+)'
)
RECORDS_PER_FILE = 500_000


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one or more CSV files with headers into `record_no` and `csv_text` columns.

    Only valid records may span lines, so an unclosed quote invalidates only its own line. Each file
    is read whole by a single task, so split large catalogues into many files, as `write_csv` does.
    """
    files_df = spark.read.text(path, wholetext=True)
    is_numbered = F.col("value").startswith(",".join(NUMBERED_HEADER))
    pattern = F.when(is_numbered, _record_or_line_pattern(NUMBERED_RECORD_PATTERN))
    records = F.regexp_extract_all(
        "value", pattern.otherwise(_record_or_line_pattern(VALID_RECORD_PATTERN)), 1
    )
    records_df = files_df.select(
        "_metadata.file_path", is_numbered.alias("numbered"), records.alias("records")
    ).selectExpr(
        "file_path", "numbered", "posexplode_outer(records) AS (place, csv_text)"
    )
    records_df, metrics = materialize_with_metrics(
        records_df.filter(F.col("place") > 0), kinds=F.collect_set("numbered")
    )

    if len(metrics["kinds"]) > 1:
        raise ValueError(
            f"{path} mixes files that have record numbers with files that don't"
        )
    if metrics["kinds"] != [True]:
        numbered = number_rows(records_df, ["file_path", "place"], "record_no")
        return numbered.rows.select("record_no", "csv_text")
    anchored_pattern = rf"\A{NUMBERED_RECORD_PATTERN}\z"
    fields, record_no, rejected_text = (
        F.regexp_extract("csv_text", anchored_pattern, group) for group in (1, 2, 3)
    )
    missing_number_error = F.raise_error(
        F.concat(F.lit("A damaged record has no number: "), "csv_text")
    )
    return records_df.select(
        F.when(record_no == "", missing_number_error)
        .otherwise(record_no)
        .cast("bigint")
        .alias("record_no"),
        F.when(fields == ",,,", unquote_field(rejected_text))
        .otherwise(fields)
        .alias("csv_text"),
    )


def write_csv(catalogue_df: DataFrame, output_dir: str) -> None:
    """Write all parsed records as CSV files to a new `output_dir`, ordered by `record_no`."""
    is_rejected = F.col("status") == REJECTED
    output_df = catalogue_df.orderBy("record_no").select(
        *PRODUCT_ATTRIBUTES.names,
        F.when(~is_rejected, (F.col("status") == DOWNLOADED).cast("int")),
        "record_no",
        F.when(is_rejected, F.col("csv_text")),
    )
    output_df.toDF(*NUMBERED_HEADER).write.option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _record_or_line_pattern(record_pattern: str) -> str:
    """Build a regex whose first group captures the next full record, or else the next line."""
    return rf"(?!\z)({record_pattern}|[^\n]*?)(?:\r?\n|\z)"
