"""Request feeds: de-duplication and decoding of raw order-request JSON.

Feeds are delivered at least once, so every consumer first keeps one row per
``request_id`` (copies are identical rows).  An order body is parsed once, into a
VARIANT value, from which each field is taken as text and converted with ``try_cast``,
so that ``""`` or a stray string in a numeric field becomes NULL instead of spoiling
the whole body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import ORDER_BODY
from tillroll.settings import setting


def distinct_requests(feed: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; repeated deliveries are identical copies."""
    return feed.dropDuplicates([key])


def parse_order_requests(order_requests: DataFrame) -> DataFrame:
    """Decode order bodies into typed rows; malformed bodies are kept and flagged.

    Output: request_id, received_at, malformed and the body's fields.  Absent
    contact fields become '', an absent force_regular false, absent or null
    items an empty list; for malformed bodies every decoded column is NULL.
    """
    reqs = distinct_requests(order_requests)
    # The parser stops after one value.  In a list with its own length behind it, a body that
    # is more or less than one value gives another list, or none.
    with setting(reqs.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), F.length("body").cast("string"), F.lit("]")))
        stage = reqs.select("request_id", "received_at", F.length("body").alias("length"), parsed.alias("v"))

    def sent(name: str, kind: str = "string") -> Column:
        return F.try_variant_get("v", f"$[0].{name}", kind)

    def of_item(item: Column, path: str) -> Column:
        return F.try_variant_get(item, f"$.{path}", "string")

    alone = (F.size(F.try_variant_get("v", "$", "array<variant>")) == 2) & (
        F.try_variant_get("v", "$[1]", "int") == F.col("length")
    )
    is_object = F.try_variant_get("v", "$[0]", "map<string, variant>").isNotNull()
    items, none_sent = sent("items", "array<variant>"), sent("items", "variant")
    items_ok = items.isNotNull() | none_sent.isNull() | F.is_variant_null(none_sent)
    malformed = ~F.coalesce(alone & is_object & items_ok, F.lit(False))
    typed_items = F.transform(
        F.coalesce(items, F.array().cast("array<variant>")),
        lambda e: F.struct(
            of_item(e, "product_id").try_cast("bigint").alias("product_id"),
            of_item(e, "quantity").try_cast("int").alias("quantity"),
            F.struct(
                of_item(e, "coffee_options.milk_type").alias("milk_type"),
                of_item(e, "coffee_options.ice_level").alias("ice_level"),
            ).alias("coffee_options"),
        ),
    )
    fields = {
        "customer_id": sent("customer_id").try_cast("bigint"),
        "customer_name": sent("customer_name"),
        "customer_phone": F.coalesce(sent("customer_phone"), F.lit("")),
        "customer_email": F.coalesce(sent("customer_email"), F.lit("")),
        "customer_address": F.coalesce(sent("customer_address"), F.lit("")),
        "payment_method": sent("payment_method"),
        "force_regular": F.coalesce(sent("force_regular").try_cast("boolean"), F.lit(False)),
        "items": typed_items,
    }
    return stage.select(
        "request_id",
        "received_at",
        malformed.alias("malformed"),
        *[
            F.when(~malformed, expr).cast(ORDER_BODY[name].dataType).alias(name)
            for name, expr in fields.items()
        ],
    )
