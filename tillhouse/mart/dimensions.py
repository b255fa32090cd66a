"""The four SCD type 1 dimensions loaded from staged sales. Attributes are overwritten; surrogate keys never change."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.fields import DEFAULT_DEPARTMENT
from tillhouse.functions.rules import QualityFlag, has_flag
from tillhouse.operators.keys import (
    filter_new_rows,
    generate_surrogate_key,
    prefilter_by_keys,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.reshape import union_by_name
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    SALES_CLEAN,
    UNKNOWN,
    Table,
)
from tillhouse.sources.warehouse import Warehouse

UNKNOWN_NAME = "Unknown"
UNKNOWN_TIER = "Unknown"
MIN_VALID_DATE = date(1900, 1, 1)
MAX_VALID_DATE = date(9999, 12, 31)


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension's table, surrogate key (`key`), natural key (`id`) and the table that references it."""

    table: Table
    key: str
    id: str
    referrer: Table
    unknown_attributes: Mapping[str, Any]
    set_on_insert: Mapping[str, Any] = field(default_factory=dict)

    @property
    def unknown_member(self) -> dict[str, Any]:
        """The fallback row that prevents inner joins from dropping sales with no matching member."""
        return {
            self.key: UNKNOWN,
            self.id: UNKNOWN,
            **self.unknown_attributes,
            **self.set_on_insert,
        }

    @property
    def attributes(self) -> list[str]:
        """The columns that a load overwrites."""
        return self.table.columns_except(self.key, self.id, *self.set_on_insert)

    def keys_by_id(self, members: DataFrame) -> DataFrame:
        """Return one surrogate key per natural key, so duplicate dimension rows cannot cause join fan-out."""
        return members.groupBy(self.id).agg(F.min(self.key).alias(self.key))


SUPPLIER = Dimension(
    DIM_SUPPLIER,
    "supplier_key",
    "supplier_id",
    DIM_PRODUCT,
    {"supplier_name": UNKNOWN_NAME},
)
PRODUCT = Dimension(
    DIM_PRODUCT,
    "product_key",
    "product_id",
    FACT_SALES,
    {
        "product_name": UNKNOWN_NAME,
        "department": DEFAULT_DEPARTMENT,
        "supplier_key": UNKNOWN,
    },
)
STORE = Dimension(
    DIM_STORE,
    "store_key",
    "store_id",
    FACT_SALES,
    {"store_name": UNKNOWN_NAME, "is_placeholder": True},
)
CUSTOMER = Dimension(
    DIM_CUSTOMER,
    "customer_key",
    "customer_id",
    FACT_SALES,
    {"customer_name": "Walk-in", "loyalty_status": UNKNOWN_TIER},
    set_on_insert={
        "valid_from": MIN_VALID_DATE,
        "valid_to": MAX_VALID_DATE,
        "is_current": True,
    },
)
FACT_DIMENSIONS = (STORE, PRODUCT, CUSTOMER)
ALL_DIMENSIONS = (SUPPLIER, *FACT_DIMENSIONS)


def get_staged_members(
    warehouse: Warehouse, dimension: Dimension, ids: DataFrame | None = None
) -> DataFrame:
    """Extract one row (natural key and attributes) per dimension member in staging, optionally filtered to `ids`."""
    extractors = {
        SUPPLIER: _extract_suppliers,
        PRODUCT: lambda staged: _extract_products(staged, warehouse.read(DIM_SUPPLIER)),
        STORE: _extract_stores,
        CUSTOMER: _extract_customers,
    }
    staged_sales = warehouse.read(SALES_CLEAN)
    if ids is None:
        return extractors[dimension](staged_sales)
    return extractors[dimension](prefilter_by_keys(staged_sales, ids)).join(
        ids, dimension.id, "left_semi"
    )


def _deduplicate_by_id(staged: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Keep the first staged row per id by `order_cols`. The transaction id breaks ties for a deterministic result."""
    return first_per_key(
        staged, [id_col], [*map(F.asc_nulls_last, order_cols), "transaction_id"]
    )


def _extract_suppliers(staged: DataFrame) -> DataFrame:
    names = (
        staged.dropna(subset="supplier_id")
        .select("supplier_id", "supplier_name")
        .distinct()
    )
    return names.groupBy("supplier_id").agg(
        F.coalesce(F.min("supplier_name"), F.lit(UNKNOWN_NAME)).alias("supplier_name")
    )


def _extract_products(staged: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Extract staged products and look up their supplier keys. The supplier dimension must already be loaded."""
    products = _deduplicate_by_id(staged, "product_id", "product_name")
    joined = lookup_join(
        products,
        {"supplier_id": SUPPLIER.keys_by_id(suppliers)},
        spread_by="product_id",
    )
    return joined.select(PRODUCT.id, *PRODUCT.attributes).fillna(
        dict(PRODUCT.unknown_attributes)
    )


def _extract_stores(staged: DataFrame) -> DataFrame:
    """Extract staged stores. Non-positive floor areas become null, since imputed values would distort averages."""
    attribute_cols = [name for name in STORE.attributes if name != "is_placeholder"]
    sort_key = F.struct(F.isnull("store_name"), "store_name", "transaction_id")
    area = F.col("store_size_sqm")
    return (
        staged.groupBy("store_id")
        .agg(
            F.min_by(F.struct(*attribute_cols), sort_key).alias("best"),
            F.bool_or(has_flag(QualityFlag.PLACEHOLDER_STORE)).alias("is_placeholder"),
        )
        .select("store_id", "best.*", "is_placeholder")
        .withColumn("store_size_sqm", F.when(area > 0, area))
        .fillna({"store_name": UNKNOWN_NAME})
    )


def _extract_customers(staged: DataFrame) -> DataFrame:
    """Extract staged customers, preferring rows with a non-null loyalty tier and email domain."""
    customers = _deduplicate_by_id(
        staged.dropna(subset="customer_id"),
        "customer_id",
        "loyalty_status",
        "email_domain",
    )
    defaults = {"customer_name": "Unnamed", "loyalty_status": UNKNOWN_TIER}
    return customers.select(CUSTOMER.id, *CUSTOMER.attributes).fillna(defaults)


def merge_members(
    dimension: Dimension, existing: DataFrame, incoming: DataFrame, highest_key: int
) -> DataFrame:
    """Upsert incoming members into the existing ones, flagging inserts with `is_new` and updates with `is_updated`.

    Only new members are sorted, so that their surrogate keys follow natural key order. The Unknown member represents
    all walk-in customers and missing suppliers, so an incoming id of -1 does not overwrite it. Only the product
    dimension treats -1 as a real id.
    """
    is_staged = F.col("staged").isNotNull()
    should_update = (
        is_staged
        if dimension is PRODUCT
        else is_staged & (F.col(dimension.id) != UNKNOWN)
    )
    updates = incoming.select(
        dimension.id, F.struct(*dimension.attributes).alias("staged")
    )
    update_exprs = {
        name: F.when(should_update, F.col("staged")[name]).otherwise(F.col(name))
        for name in dimension.attributes
    }
    merged = existing.join(updates, dimension.id, "left").withColumns(
        update_exprs | {"is_updated": is_staged}
    )
    insert_exprs = {
        name: F.lit(value)
        for name, value in {**dimension.set_on_insert, "is_new": True}.items()
    }
    inserts = filter_new_rows(incoming, existing, [dimension.id]).orderBy(dimension.id)
    return union_by_name(
        [
            merged.drop("staged"),
            inserts.withColumns(
                insert_exprs | {dimension.key: generate_surrogate_key(highest_key)}
            ),
        ]
    )
