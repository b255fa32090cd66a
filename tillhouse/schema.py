"""Table definitions for the four warehouse layers. Schemas are always explicit, never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass

# Surrogate and natural key of the unknown member, used when a dimension lookup has no match.
UNKNOWN = -1

# Fields of a source sales record, in the order in which they are stored and hashed.
DELIVERED_FIELDS = (
    "transaction_id",
    "invoice_number",
    "transaction_date",
    "transaction_time",
    "transaction_status",
    "store_id",
    "store_name",
    "store_location",
    "store_type",
    "store_size_sqm",
    "district_id",
    "district_name",
    "postal_code",
    "customer_id",
    "customer_name",
    "customer_email",
    "customer_loyalty_status",
    "product_id",
    "product_name",
    "product_category",
    "product_subcategory",
    "product_brand",
    "product_department",
    "supplier_id",
    "supplier_name",
    "quantity",
    "unit_price",
    "base_price",
    "discount_rate",
    "discount_applied",
    "total_amount",
    "tax_rate",
    "tax_amount",
    "payment_method",
    "sales_staff_id",
    "sales_staff_name",
    "promotion_id",
    "promotion_name",
)

# Record lineage. File names sort in delivery order, so sorting by these fields gives arrival order.
LINEAGE_FIELDS = ("source_file", "source_line_no")

PRICE = "decimal(12,2)"
MONEY = "decimal(14,2)"
MONEY_TOTAL = "decimal(24,2)"
DISCOUNT = "decimal(6,4)"
TAX_RATE = "decimal(5,4)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints. Parquet cannot enforce the constraints, so data quality checks test them."""

    name: str
    layer: str
    columns: Mapping[str, str]
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def columns_except(self, *excluded: str) -> list[str]:
        return [name for name in self.columns if name not in excluded]


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


_LINEAGE_COLUMNS = {"source_file": "string", "source_line_no": "bigint"}
_CHARGE_COLUMNS = {
    "discount_rate": DISCOUNT,
    "tax_rate": TAX_RATE,
    "tax_amount": MONEY,
    "total_amount": MONEY,
    "total_amount_raw": MONEY,
}

FEED_LINES = Table(
    "feed_lines",
    "input",
    {"source_file": "string", "line_no": "bigint", "line_text": "string"},
)

HOLIDAYS = Table(
    "holidays", "input", {"holiday_date": "date", "holiday_name": "string"}
)

SALES_RAW = Table(
    "sales_raw",
    "raw",
    {
        "row_hash": "string",
        **_LINEAGE_COLUMNS,
        "ingested_at": "timestamp",
        **_string_columns(*DELIVERED_FIELDS),
    },
    unique=("row_hash",),
    required=("row_hash", *LINEAGE_FIELDS, "ingested_at"),
)

# Tracks raw records released from quarantine by a replay until the next transform stages them.
RAW_RECOVERED = Table("raw_recovered", "raw", {"row_hash": "string"})

RAW_REJECTS = Table(
    "raw_rejects",
    "raw",
    {
        **_bigint_columns("reject_id", "batch_id"),
        **_LINEAGE_COLUMNS,
        **_string_columns(
            "row_hash", "transaction_id", "reason_code", "reason_detail", "payload"
        ),
        "rejected_at": "timestamp",
    },
    unique=("reject_id",),
    required=("reject_id", "reason_code", "rejected_at"),
)

SALES_CLEAN = Table(
    "sales_clean",
    "staging",
    {
        "transaction_id": "string",
        "batch_id": "bigint",
        "invoice_number": "string",
        "transaction_date": "date",
        **_string_columns("transaction_time", "transaction_status"),
        "store_id": "bigint",
        **_string_columns(
            "store_name", "store_type", "store_location", "district_name", "postal_code"
        ),
        "store_size_sqm": "int",
        "customer_id": "bigint",
        **_string_columns("customer_name", "email_domain", "loyalty_status"),
        "product_id": "bigint",
        **_string_columns(
            "product_name", "category", "subcategory", "brand", "department"
        ),
        "base_price": PRICE,
        "supplier_id": "bigint",
        "supplier_name": "string",
        "quantity": "int",
        "unit_price": PRICE,
        **_CHARGE_COLUMNS,
        **_string_columns("payment_method", "sales_staff_name", "promotion_name"),
        "dq_flags": "int",
        **_LINEAGE_COLUMNS,
    },
    unique=("transaction_id",),
    required=(
        "transaction_id",
        "transaction_date",
        "transaction_status",
        "store_id",
        "product_id",
        "dq_flags",
    ),
)

DIM_DATE = Table(
    "dim_date",
    "mart",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day_of_month": "int",
        "day_of_week": "int",
        "day_name": "string",
        "iso_week": "int",
        "is_weekend": "boolean",
        "is_holiday": "boolean",
        "holiday_name": "string",
    },
    unique=("date_key", "full_date"),
    required=("date_key", "full_date", "is_weekend", "is_holiday"),
)

DIM_SUPPLIER = Table(
    "dim_supplier",
    "mart",
    {**_bigint_columns("supplier_key", "supplier_id"), "supplier_name": "string"},
    unique=("supplier_key", "supplier_id"),
    required=("supplier_key", "supplier_id", "supplier_name"),
)

DIM_PRODUCT = Table(
    "dim_product",
    "mart",
    {
        **_bigint_columns("product_key", "product_id"),
        **_string_columns(
            "product_name", "category", "subcategory", "brand", "department"
        ),
        "base_price": PRICE,
        "supplier_key": "bigint",
    },
    unique=("product_key", "product_id"),
    required=(
        "product_key",
        "product_id",
        "product_name",
        "department",
        "supplier_key",
    ),
)

DIM_STORE = Table(
    "dim_store",
    "mart",
    {
        **_bigint_columns("store_key", "store_id"),
        **_string_columns(
            "store_name", "store_type", "store_location", "district_name", "postal_code"
        ),
        "store_size_sqm": "int",
        "is_placeholder": "boolean",
    },
    unique=("store_key", "store_id"),
    required=("store_key", "store_id", "store_name", "is_placeholder"),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    "mart",
    {
        **_bigint_columns("customer_key", "customer_id"),
        **_string_columns("customer_name", "email_domain", "loyalty_status"),
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    },
    unique=("customer_key", "customer_id"),
    required=(
        "customer_key",
        "customer_id",
        "customer_name",
        "loyalty_status",
        "valid_from",
        "valid_to",
        "is_current",
    ),
)

FACT_SALES = Table(
    "fact_sales",
    "mart",
    {
        "sale_key": "bigint",
        **_string_columns("transaction_id", "invoice_number"),
        "date_key": "int",
        **_bigint_columns("store_key", "product_key", "customer_key"),
        **_string_columns(
            "transaction_time",
            "transaction_status",
            "payment_method",
            "sales_staff_name",
            "promotion_name",
        ),
        "quantity": "int",
        "unit_price": PRICE,
        "base_price": PRICE,
        **_CHARGE_COLUMNS,
        "dq_flags": "int",
        "batch_id": "bigint",
        "loaded_at": "timestamp",
        "awaits_member": "boolean",
    },
    unique=("sale_key", "transaction_id"),
    required=(
        "sale_key",
        "transaction_id",
        "date_key",
        "store_key",
        "product_key",
        "customer_key",
        "transaction_status",
        "dq_flags",
        "loaded_at",
    ),
)

LOAD_BATCH = Table(
    "load_batch",
    "meta",
    {
        "batch_id": "bigint",
        "source_file": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        **_bigint_columns("rows_extracted", "rows_staged", "rows_rejected"),
        "status": "string",
    },
    unique=("batch_id",),
    required=("batch_id", "source_file", "started_at", "status"),
)

DQ_RESULT = Table(
    "dq_result",
    "meta",
    {
        **_bigint_columns("dq_result_id", "batch_id"),
        **_string_columns("check_name", "severity"),
        "observed": "decimal(38,6)",
        "expected": "decimal(38,6)",
        "passed": "boolean",
        "detail": "string",
        "checked_at": "timestamp",
    },
    unique=("dq_result_id",),
    required=("dq_result_id", "check_name", "severity", "passed", "checked_at"),
)

DIMENSIONS = (DIM_SUPPLIER, DIM_PRODUCT, DIM_STORE, DIM_CUSTOMER)
MART_TABLES = (*DIMENSIONS, FACT_SALES, DIM_DATE)
WAREHOUSE_TABLES = (
    SALES_RAW,
    RAW_REJECTS,
    SALES_CLEAN,
    *MART_TABLES,
    LOAD_BATCH,
    DQ_RESULT,
)
