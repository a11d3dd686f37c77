"""Source database definitions of the eight sales tables: columns, constraints and keys.

These definitions drive the rest of the package. Schemas are never inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class ColumnType:
    """A column's data type in the source and in the curated zone.

    ``bounds`` are the minimum and maximum integer part that the source accepts for a numeric type.
    """

    source_type: DataType
    curated_type: DataType
    bounds: tuple[int, int] | None = None


BIGINT = ColumnType(LongType(), LongType(), (-(2**63), 2**63 - 1))
INT = ColumnType(IntegerType(), IntegerType(), (-(2**31), 2**31 - 1))
SMALLINT = ColumnType(IntegerType(), IntegerType(), (-(2**15), 2**15 - 1))
MONEY = ColumnType(DecimalType(10, 2), DoubleType(), (-99_999_999, 99_999_999))
DATE = ColumnType(DateType(), DateType())
TEXT = ColumnType(StringType(), StringType())


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` names the referenced table."""

    name: str
    kind: ColumnType
    max_length: int | None = None
    nullable: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition."""

    name: str
    primary_key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def source_schema(self) -> StructType:
        return StructType(
            [StructField(f.name, f.kind.source_type) for f in self.fields]
        )

    @property
    def curated_schema(self) -> StructType:
        return StructType(
            [StructField(f.name, f.kind.curated_type) for f in self.fields]
        )


CUSTOMERS = Table(
    "customers",
    primary_key=("customernumber",),
    fields=(
        Field("customernumber", BIGINT),
        Field("customername", TEXT, 50),
        Field("contactlastname", TEXT, 50),
        Field("contactfirstname", TEXT, 50),
        Field("phone", TEXT, 50),
        Field("addressline1", TEXT, 50),
        Field("addressline2", TEXT, 50, nullable=True),
        Field("city", TEXT, 50),
        Field("state", TEXT, 50, nullable=True),
        Field("postalcode", TEXT, 15, nullable=True),
        Field("country", TEXT, 50),
        Field("salesrepemployeenumber", BIGINT, nullable=True, parent="employees"),
        Field("creditlimit", MONEY, nullable=True),
    ),
)

EMPLOYEES = Table(
    "employees",
    primary_key=("employeenumber",),
    fields=(
        Field("employeenumber", BIGINT),
        Field("lastname", TEXT, 50),
        Field("firstname", TEXT, 50),
        Field("extension", TEXT, 10),
        Field("email", TEXT, 100),
        Field("officecode", TEXT, 10, parent="offices"),
        Field("reportsto", BIGINT, nullable=True, parent="employees"),
        Field("jobtitle", TEXT, 50),
    ),
)

OFFICES = Table(
    "offices",
    primary_key=("officecode",),
    fields=(
        Field("officecode", TEXT, 10),
        Field("city", TEXT, 50),
        Field("phone", TEXT, 50),
        Field("addressline1", TEXT, 50),
        Field("addressline2", TEXT, 50, nullable=True),
        Field("state", TEXT, 50, nullable=True),
        Field("country", TEXT, 50),
        Field("postalcode", TEXT, 15),
        Field("territory", TEXT, 10),
    ),
)

ORDER_DETAILS = Table(
    "orderdetails",
    primary_key=("ordernumber", "productcode"),
    fields=(
        Field("ordernumber", BIGINT, parent="orders"),
        Field("productcode", TEXT, 15, parent="products"),
        Field("quantityordered", INT),
        Field("priceeach", MONEY),
        Field("orderlinenumber", SMALLINT),
    ),
)

ORDERS = Table(
    "orders",
    primary_key=("ordernumber",),
    fields=(
        Field("ordernumber", BIGINT),
        Field("orderdate", DATE),
        Field("requireddate", DATE),
        Field("shippeddate", DATE, nullable=True),
        Field("status", TEXT, 15),
        Field("comments", TEXT, nullable=True),
        Field("customernumber", BIGINT, parent="customers"),
    ),
)

PAYMENTS = Table(
    "payments",
    primary_key=("customernumber", "checknumber"),
    fields=(
        Field("customernumber", BIGINT, parent="customers"),
        Field("checknumber", TEXT, 50),
        Field("paymentdate", DATE),
        Field("amount", MONEY),
    ),
)

PRODUCT_LINES = Table(
    "productlines",
    primary_key=("productline",),
    fields=(
        Field("productline", TEXT, 50),
        Field("textdescription", TEXT, 4000, nullable=True),
        Field("htmldescription", TEXT, nullable=True),
        Field("image", TEXT, nullable=True),
    ),
)

PRODUCTS = Table(
    "products",
    primary_key=("productcode",),
    fields=(
        Field("productcode", TEXT, 15),
        Field("productname", TEXT, 70),
        Field("productline", TEXT, 50, parent="productlines"),
        Field("productscale", TEXT, 10),
        Field("productvendor", TEXT, 50),
        Field("productdescription", TEXT),
        Field("quantityinstock", SMALLINT),
        Field("buyprice", MONEY),
        Field("msrp", MONEY),
    ),
)

TABLES = (
    CUSTOMERS,
    EMPLOYEES,
    OFFICES,
    ORDER_DETAILS,
    ORDERS,
    PAYMENTS,
    PRODUCT_LINES,
    PRODUCTS,
)
TABLES_BY_NAME = {table.name: table for table in TABLES}

# Order statuses used by the reports, spelled as they are stored in the source.
SHIPPED = "Shipped"
CANCELLED = "Cancelled"
OPEN_STATUSES = ("In Process", "On Hold")
