"""Map each typed column to its source field and parser."""

from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import labels
from tillhouse.functions.numbers import parse_amount, parse_integer, parse_switch
from tillhouse.functions.privacy import email_domain, email_is_broken
from tillhouse.functions.temporal import parse_date, parse_time
from tillhouse.functions.text import clean, clean_postal_code, clean_product_name

# Default for products without a department, so roll-ups by department stay complete.
DEFAULT_DEPARTMENT = "Unassigned"


class FieldParser(NamedTuple):
    """A source field and the function that parses it."""

    field: str
    read: Callable[[Column], Column]


def _make_label_parser(vocabulary: labels.Vocabulary) -> Callable[[Column], Column]:
    return partial(labels.canonical_label, vocabulary=vocabulary)


def _parse_department(text: Column) -> Column:
    return F.coalesce(clean(text), F.lit(DEFAULT_DEPARTMENT))


FIELD_PARSERS = {
    "transaction_id": FieldParser("transaction_id", clean),
    "invoice_number": FieldParser("invoice_number", clean),
    "transaction_date": FieldParser("transaction_date", parse_date),
    "transaction_time": FieldParser("transaction_time", parse_time),
    "transaction_status": FieldParser(
        "transaction_status", _make_label_parser(labels.STATUSES)
    ),
    "store_id": FieldParser("store_id", parse_integer),
    "store_name": FieldParser("store_name", clean),
    "store_location": FieldParser("store_location", clean),
    "store_type": FieldParser("store_type", _make_label_parser(labels.STORE_TYPES)),
    "store_size_sqm": FieldParser("store_size_sqm", partial(parse_integer, kind="int")),
    "district_id": FieldParser("district_id", parse_integer),
    "district_name": FieldParser("district_name", clean),
    "postal_code": FieldParser("postal_code", clean_postal_code),
    "customer_id": FieldParser("customer_id", parse_integer),
    "customer_name": FieldParser("customer_name", clean),
    "email_domain": FieldParser("customer_email", email_domain),
    "email_is_broken": FieldParser("customer_email", email_is_broken),
    "loyalty_status": FieldParser(
        "customer_loyalty_status", _make_label_parser(labels.LOYALTY_TIERS)
    ),
    "product_id": FieldParser("product_id", parse_integer),
    "product_name": FieldParser("product_name", clean_product_name),
    "category": FieldParser("product_category", clean),
    "subcategory": FieldParser("product_subcategory", clean),
    "brand": FieldParser("product_brand", clean),
    "department": FieldParser("product_department", _parse_department),
    "supplier_id": FieldParser("supplier_id", parse_integer),
    "supplier_name": FieldParser("supplier_name", clean),
    "quantity": FieldParser("quantity", parse_amount),
    "unit_price": FieldParser("unit_price", parse_amount),
    "base_price": FieldParser("base_price", parse_amount),
    "discount_rate": FieldParser("discount_rate", parse_amount),
    "discount_applied": FieldParser("discount_applied", parse_switch),
    "total_amount": FieldParser("total_amount", parse_amount),
    "payment_method": FieldParser(
        "payment_method", _make_label_parser(labels.PAYMENT_METHODS)
    ),
    "sales_staff_name": FieldParser("sales_staff_name", clean),
    "promotion_name": FieldParser("promotion_name", clean),
}


@cache
def typed(name: str) -> Column:
    """Return the expression that parses the typed column `name` from a raw record."""
    source_field, parser = FIELD_PARSERS[name]
    return parser(F.col(source_field))


def typed_columns(*names: str) -> list[Column]:
    return [typed(name).alias(name) for name in names]
