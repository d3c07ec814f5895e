"""Explicit schemas for the input tables. No job relies on schema inference."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
FRACTION = DecimalType(3, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select columns by name, then order and cast them to match `target_schema`."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in target_schema
        )
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], target_schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow to avoid Python workers on executors."""
    records = [dict(zip(target_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(target_schema)), target_schema
    )


PRODUCT_ATTRIBUTES = schema(name=STRING, category=STRING, sub_category=STRING)
ORDER_ATTRIBUTES = schema(
    customer_id=BIGINT, order_date=DATE, ship_date=DATE, ship_mode=STRING
)
LINEAGE = schema(source_db=STRING, processed_dttm=TIMESTAMP, execution_date=DATE)

SOURCE = {
    "customers": schema(id=BIGINT, name=STRING, last_update=TIMESTAMP),
    "products": schema(
        schema(id=BIGINT),
        PRODUCT_ATTRIBUTES,
        created_dt=TIMESTAMP,
        last_update=TIMESTAMP,
    ),
    "currencies": schema(
        id=BIGINT, code=STRING, name=STRING, created=TIMESTAMP, last_update=TIMESTAMP
    ),
    "orders": schema(schema(id=BIGINT), ORDER_ATTRIBUTES, last_update=TIMESTAMP),
    "order_items": schema(
        order_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        price=PRICE,
        currency_id=BIGINT,
        discount=FRACTION,
        created=TIMESTAMP,
        last_update=TIMESTAMP,
    ),
    "payments": schema(
        id=STRING, customer_id=BIGINT, pay_date=DATE, order_id=BIGINT, amount=PRICE
    ),
    # Catalogue records imported as products, tracked separately to avoid rewriting the catalogue.
    "catalogue_downloads": schema(record_no=BIGINT, product_id=BIGINT),
}

STAGED = {
    "customers": schema(schema(source_id=BIGINT, name=STRING), LINEAGE),
    "products": schema(SOURCE["products"], LINEAGE),
    "currencies": schema(SOURCE["currencies"], LINEAGE),
    "orders": schema(schema(source_id=BIGINT), ORDER_ATTRIBUTES, LINEAGE),
    "order_items": schema(SOURCE["order_items"], LINEAGE),
}

# Public schema of the product dimension. processed_dttm is the load time of each version.
PRODUCT_VERSION = schema(
    schema(sk=BIGINT, id=BIGINT),
    PRODUCT_ATTRIBUTES,
    valid_from=DATE,
    valid_to=DATE,
    processed_dttm=TIMESTAMP,
    execution_date=DATE,
)

CATALOGUE_RECORDS = schema(record_no=BIGINT, csv_text=STRING)
MODEL_SCORES = schema(run_id=BIGINT, model=STRING, score=INT)
