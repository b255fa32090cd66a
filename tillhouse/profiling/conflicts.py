"""Cross-field consistency checks that show which fields of a record are reliable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.fields import typed_columns
from tillhouse.functions.measures import safe_ratio
from tillhouse.functions.text import clean
from tillhouse.operators.reshape import explode_measures


def field_conflicts(records: DataFrame) -> DataFrame:
    """Count tested and violating records for each consistency rule. Fields are parsed the same way as in a load."""
    fields = (
        "customer_id",
        "customer_name",
        "loyalty_status",
        "discount_rate",
        "discount_applied",
    )
    sales = records.select(
        *typed_columns(*fields), clean(F.col("promotion_id")).alias("promotion_id")
    )
    has_customer, has_tier, has_promotion = map(
        F.isnotnull, ("customer_id", "loyalty_status", "promotion_id")
    )
    has_discount = F.coalesce(F.col("discount_rate") > 0, F.lit(False))
    discount_applied = F.col("discount_applied")

    def check_rule(condition: Column, expected: Column) -> dict[str, Column]:
        return {
            "tested_rows": F.count_if(condition),
            "conflicting_rows": F.count_if(condition & ~expected),
        }

    rule_metrics = {
        "name_without_customer_id": check_rule(
            F.isnotnull("customer_name"), has_customer
        ),
        "tier_without_customer_id": check_rule(has_tier, has_customer),
        "customer_id_without_tier": check_rule(has_customer, has_tier),
        "promotion_without_discount": check_rule(has_promotion, has_discount),
        "discount_without_promotion": check_rule(has_discount, has_promotion),
        "switch_on_without_discount": check_rule(discount_applied, has_discount),
        "switch_off_despite_discount": check_rule(~discount_applied, ~has_discount),
    }
    counts = sales.agg(explode_measures("conflict", rule_metrics))
    return counts.withColumn(
        "conflict_share", safe_ratio("conflicting_rows", "tested_rows")
    )
