"""DuckDB SQL equivalents of this package's queries, used as reference results in the tests."""

from tillhouse.functions.sql import (
    UUID_PATTERN,
    parse_amount,
    clean,
    day,
    normalize_case,
    half_even_cents,
    parse_integer,
    strip,
    title,
)
from tillhouse.schema import SALES_CLEAN
from tillhouse.settings import DEVELOPMENT_SALT
from tillhouse.sources.sql import deduplicate_records_query

_PAYMENT_EXCEPTIONS = {
    "ec-karte": "EC-Karte",
    "ec karte": "EC-Karte",
    "mobil zahlung": "Mobile Zahlung",
}


def _canonical_label(field: str, exceptions: dict[str, str]) -> str:
    """Build an expression that maps the spellings in `exceptions` to their labels and title-cases other values."""
    cases = "".join(
        f"WHEN lower({clean(field)}) = '{text}' THEN '{label}' "
        for text, label in exceptions.items()
    )
    return f"CASE {cases}WHEN true THEN {title(clean(field))} END"


def select_typed(source_table: str = "sales_raw") -> str:
    """Build a query that selects each record's lineage columns and typed fields."""
    return f"""
    SELECT source_file, source_line_no,
        {clean("r.transaction_id")} AS transaction_id,
        {clean("r.invoice_number")} AS invoice_number,
        {day("date_text")} AS transaction_date,
        CASE WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){{1,2}}')
            THEN strftime(try_strptime(time_text, ['%H:%M:%S', '%H:%M']), '%H:%M:%S') END AS transaction_time,
        {_canonical_label("r.transaction_status", {"cancelled": "Canceled"})} AS transaction_status,
        {parse_integer("r.store_id")} AS store_id,
        {clean("r.store_name")} AS store_name,
        {_canonical_label("r.store_type", {})} AS store_type,
        {clean("r.store_location")} AS store_location,
        {parse_integer("r.district_id")} AS district_id,
        {clean("r.district_name")} AS district_name,
        CASE WHEN length(code) >= 5 THEN code WHEN code[1] IN ('+', '-') THEN code[1] || lpad(code[2:], 4, '0')
            ELSE lpad(code, 5, '0') END AS postal_code,
        {parse_integer("r.store_size_sqm", "INT")} AS store_size_sqm,
        {parse_integer("r.customer_id")} AS customer_id,
        {clean("r.customer_name")} AS customer_name,
        CASE WHEN len(address) = 2 THEN nullif(lower(trim(address[2])), '') END AS email_domain,
        address IS NULL OR email_domain IS NOT NULL AS email_parseable,
        {_canonical_label("customer_loyalty_status", {"silver": "Silber", "platinum": "Platin"})} AS loyalty_status,
        {parse_integer("r.product_id")} AS product_id,
        regexp_replace({clean("r.product_name")}, '(?i)^(copy of )+', '') AS product_name,
        {clean("product_category")} AS category,
        {clean("product_subcategory")} AS subcategory,
        {clean("product_brand")} AS brand,
        coalesce({clean("product_department")}, 'Unassigned') AS department,
        {parse_integer("r.supplier_id")} AS supplier_id,
        {clean("r.supplier_name")} AS supplier_name,
        {parse_amount("quantity")} AS q, {parse_amount("unit_price")} AS p, {parse_amount("base_price")} AS b,
        {parse_amount("discount_rate")} AS rate, {parse_amount("total_amount")} AS t,
        CASE WHEN switch IN ('true', 't', 'yes', 'y', '1', 'ja') THEN true
            WHEN switch IN ('false', 'f', 'no', 'n', '0', 'nein') THEN false END AS discount_applied,
        {_canonical_label("r.payment_method", _PAYMENT_EXCEPTIONS)} AS payment_method,
        {clean("r.sales_staff_name")} AS sales_staff_name,
        {clean("r.promotion_name")} AS promotion_name
    FROM (
        SELECT *, {strip("transaction_date")} AS date_text, {strip("transaction_time")} AS time_text,
            {clean("postal_code")} AS code, string_split({clean("customer_email")}, '@') AS address,
            {normalize_case("discount_applied")} AS switch
        FROM {source_table}
    ) r
    """


def select_cleansed(source_table: str = "sales_raw") -> str:
    """Build a query that parses each record, repairs its amounts and adds data quality flags."""
    to_micros = "({} * 1000000)::HUGEINT".format
    quotient = "abs(micro_t) // abs(micro_p)"
    remainder = "abs(micro_t) % abs(micro_p)"
    divisor = "abs(micro_p)"
    return f"""
    WITH priced AS MATERIALIZED (
        SELECT *, coalesce(p, {half_even_cents("(b::DECIMAL(19,6) * (1 - rate))")})::DECIMAL(19,6) AS p1
        FROM ({select_typed(source_table)})
    ), counted AS (
        SELECT *, {to_micros("t::DECIMAL(28,6)")} AS micro_t, nullif({to_micros("p1")}, 0) AS micro_p,
            coalesce(q::DECIMAL(19,6), (sign(micro_t) * sign(micro_p) * ({quotient}
                + (2 * ({remainder}) + ({quotient}) % 2 > {divisor})::INT))::DECIMAL(19,6)) AS q1,
            coalesce(rate NOT BETWEEN 0 AND 1, false) AS discount_out_of_range
        FROM priced
    ), repaired AS (
        SELECT *, coalesce(t, {half_even_cents("(q1 * p1)")}) AS t1,
            CASE WHEN discount_out_of_range THEN b ELSE p1 END AS p2,
            CASE WHEN NOT discount_out_of_range THEN rate END AS rate2,
            {half_even_cents("(q1 * p2)")} AS total,
            (p IS NULL AND p1 IS NOT NULL) OR (q IS NULL AND q1 IS NOT NULL) OR (t IS NULL AND t1 IS NOT NULL)
                AS repaired
        FROM counted
    )
    SELECT *,
        TRY_CAST(trunc(q1) AS INT) AS quantity,
        TRY_CAST(round(p2, 2) AS DECIMAL(12,2)) AS unit_price,
        TRY_CAST(round(b, 2) AS DECIMAL(12,2)) AS base_price,
        TRY_CAST(round(rate2, 4) AS DECIMAL(6,4)) AS discount_rate,
        0.19::DECIMAL(5,4) AS tax_rate,
        TRY_CAST({half_even_cents("(total * 0.19)")} AS DECIMAL(14,2)) AS tax_amount,
        TRY_CAST(total AS DECIMAL(14,2)) AS total_amount,
        TRY_CAST(round(t1, 2) AS DECIMAL(14,2)) AS total_amount_raw,
        (if(abs(total - t1) > 0.01, 1, 0) + if(q1 > 20, 2, 0) + if(discount_out_of_range, 4, 0)
            + if(q1 < 0 AND transaction_status = 'Completed', 8, 0) + if(store_id = 6 OR district_id = 99, 16, 0)
            + if(repaired.repaired, 32, 0) + if(customer_id IS NULL, 64, 0)
            + if(discount_applied <> coalesce(rate2 > 0, false), 128, 0)
            + if(regexp_full_match(transaction_id, '{UUID_PATTERN}'), 0, 512) + if(email_parseable, 0, 1024))::INT AS dq_flags
    FROM repaired
    """


DEFECT = """CASE WHEN transaction_date IS NULL THEN 'UNPARSEABLE_DATE'
    WHEN transaction_id IS NULL OR product_id IS NULL THEN 'MISSING_MANDATORY_KEY'
    WHEN transaction_status IS NULL OR store_id IS NULL THEN 'MISSING_REQUIRED_ATTRIBUTE' END"""


def build_transform_ctes(source_table: str = "sales_raw") -> str:
    """Build the CTEs `judged` (deduplicated records with reason codes), `elected` (canonical values) and `staged`."""
    return f"""
    distinct_records AS MATERIALIZED ({deduplicate_records_query(source_table)}),
    judged AS MATERIALIZED (
        SELECT *, coalesce(defect, CASE WHEN source_line_no > min(source_line_no)
            OVER (PARTITION BY source_file, transaction_id, defect) THEN 'DUPLICATE_KEY' END) AS reason_code
        FROM (SELECT *, {DEFECT} AS defect FROM ({select_cleansed("distinct_records")}))
    ), ballots AS (
        SELECT source_file, source_line_no,
            unnest(['store_name', 'store_type', 'supplier_name', 'product_name']) AS attribute,
            unnest([store_id, store_id, supplier_id, product_id]) AS entity_id,
            unnest([store_name, store_type, supplier_name, product_name]) AS value
        FROM judged
    ), elected AS MATERIALIZED (
        SELECT attribute, entity_id, value AS canonical_value, count(*) AS votes,
            sum(count(*)) OVER (PARTITION BY attribute, entity_id)::BIGINT AS total_votes,
            count(*) OVER (PARTITION BY attribute, entity_id) AS variants
        FROM ballots WHERE entity_id IS NOT NULL AND value IS NOT NULL GROUP BY attribute, entity_id, value
        QUALIFY row_number() OVER (PARTITION BY attribute, entity_id
            ORDER BY count(*) DESC, length(value) DESC, min((source_file, source_line_no))) = 1
    ), staged AS MATERIALIZED (
        SELECT {", ".join(SALES_CLEAN.columns_except("batch_id"))} FROM (
            SELECT * REPLACE ({_canonical_attribute("store_name", "store_id")}, {_canonical_attribute("store_type", "store_id")},
                {_canonical_attribute("supplier_name", "supplier_id")}, {_canonical_attribute("product_name", "product_id")})
            FROM judged WHERE reason_code IS NULL
            QUALIFY source_file = max(source_file) OVER (PARTITION BY transaction_id)
        )
    )"""


def _canonical_attribute(attribute: str, entity_key: str) -> str:
    lookup_query = f"SELECT canonical_value FROM elected WHERE attribute = '{attribute}' AND entity_id = {entity_key}"
    return f"coalesce(({lookup_query}), {attribute}) AS {attribute}"


def _padded_salt(pad: int) -> str:
    block = DEVELOPMENT_SALT.encode().ljust(64, bytes(1))
    return f"unhex('{bytes(byte ^ pad for byte in block).hex()}')"


MASKED_NAME = f"""'CUST-' || sha256({_padded_salt(0x5C)}
    || unhex(sha256({_padded_salt(0x36)} || encode(lower(customer_name)))))[:16]"""

CLEAN_TEXT_FIELDS = f"""
SELECT source_file, source_line_no, transaction_id, invoice_number, store_name, store_location, district_name,
    postal_code, customer_name, product_name, category, subcategory, brand, department, supplier_name,
    sales_staff_name, promotion_name
FROM ({select_typed()})
"""

STANDARDIZE_LABELS = f"""
SELECT source_file, source_line_no, transaction_status, store_type, payment_method, loyalty_status FROM ({select_typed()})
"""

PARSE_DATES_TIMES = f"SELECT source_file, source_line_no, transaction_date, transaction_time FROM ({select_typed()})"

PARSE_NUMBERS = f"""
SELECT source_file, source_line_no, store_id, district_id, customer_id, product_id, supplier_id, store_size_sqm,
    q AS quantity, p AS unit_price, b AS base_price, rate AS discount_rate, t AS total_amount, discount_applied
FROM ({select_typed()})
"""

RESOLVE_ALIASES = f"WITH {build_transform_ctes()} SELECT * FROM elected"

REPAIR_AMOUNTS = f"""
SELECT source_file, source_line_no, quantity, unit_price, discount_rate, total_amount_raw, total_amount, tax_amount,
    repaired, discount_out_of_range
FROM ({select_cleansed()})
"""

QUALITY_FLAGS = f"""
SELECT source_file, source_line_no, transaction_id, dq_flags FROM ({select_cleansed()})
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND product_id IS NOT NULL
"""

PROTECT_CUSTOMER_DATA = f"""
SELECT source_file, source_line_no,
    {MASKED_NAME} AS customer_pseudonym, email_domain, email_parseable
FROM ({select_typed()})
"""
