"""Parse catalogue CSV records and store them in typed and quarantine tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.sources.schemas import PRODUCT_ATTRIBUTES
from slicehouse.sources.warehouse import Warehouse

AVAILABLE = "available"
DOWNLOADED = "downloaded"
REJECTED = "rejected"

# Matches a non-empty RFC 4180 field. Possessive quantifiers keep matching linear and prevent
# stack overflows, regardless of field length.
FIELD_PATTERN = r'"(?:[^"]++|"")++"|[^",\r\n]++'
VALID_RECORD_PATTERN = rf'(?:(?:{FIELD_PATTERN}),){{3}}(?:[01]|"[01]")'


def record_status() -> Column:
    """Classify the record in `csv_text` as available, downloaded or rejected.

    Spark's CSV parser silently repairs stray quotes, so records are validated with a regex instead.
    """
    csv_text = F.col("csv_text")
    is_available = csv_text.endswith("0") | csv_text.endswith('0"')
    status_from_flag = F.when(is_available, AVAILABLE).otherwise(DOWNLOADED)
    return F.when(
        csv_text.rlike(rf"\A{VALID_RECORD_PATTERN}\z"), status_from_flag
    ).otherwise(REJECTED)


def parse(records_df: DataFrame) -> DataFrame:
    """Add `status` and the three product attribute columns, which are null for rejected records."""
    fields = F.regexp_extract_all("csv_text", F.lit(FIELD_PATTERN), 0)
    attribute_names = PRODUCT_ATTRIBUTES.names
    return (
        records_df.withColumn("status", record_status())
        .withColumn("fields", F.when(F.col("status") != REJECTED, fields))
        .withColumns(
            {
                name: unquote_field(F.col("fields")[i])
                for i, name in enumerate(attribute_names)
            }
        )
        .drop("fields")
    )


def unquote_field(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes, if any, and unescape the doubled quotes inside."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def ingest(records_df: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Write valid records to a typed table, quarantine the rest as raw text, and return both."""
    parsed_df = parse(records_df)
    is_rejected = F.col("status") == REJECTED
    valid_df = parsed_df.filter(~is_rejected).drop("csv_text")
    rejected_df = parsed_df.filter(is_rejected).select(
        "record_no", "status", "csv_text"
    )
    return (
        warehouse.publish("clean.catalogue", valid_df),
        warehouse.publish("quarantine.catalogue", rejected_df),
    )
