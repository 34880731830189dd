"""Explicit input schemas. Nothing is inferred, so column types never depend on file contents."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


ORDER = _struct(
    order_id=LongType(),
    customer_id=LongType(),
    sku=StringType(),
    quantity=LongType(),
    price=StringType(),
    status=StringType(),
    order_date=StringType(),
    updated_at=TimestampNTZType(),
)

ADDRESS = _struct(city=StringType(), state=StringType(), zip=StringType())

CUSTOMER = _struct(
    customer_id=LongType(),
    name=StringType(),
    email=StringType(),
    signup_date=DateType(),
    record_version=LongType(),
    address=ADDRESS,
    tags=ArrayType(StringType()),
)

ARRIVAL = _struct(batch_no=IntegerType(), received_at=TimestampNTZType())

DELIVERY = _struct(
    file_id=LongType(),
    object_key=StringType(),
    delivered_at=TimestampNTZType(),
    body=StringType(),
)

TABLES = {
    "raw_orders": ORDER,
    "raw_customers": CUSTOMER,
    "order_batches": StructType(ORDER.fields + ARRIVAL.fields),
    "customer_batches": StructType(CUSTOMER.fields + ARRIVAL.fields),
    "order_files": DELIVERY,
    "customer_files": DELIVERY,
    "sku_prices": _struct(
        sku=StringType(), product_line=StringType(), list_price=DoubleType()
    ),
}
