"""Schemas, allowed values and validation rules for the orders and fulfillment feeds."""

from tallydock.operators.validation import (
    DATE_FORMAT,
    INTEGER,
    POSITIVE,
    REQUIRED,
    Feed,
    Field,
    domain,
    pattern,
)

# Sales regions, the placeholder for a missing region, carriers, and the shipment id format.
REGIONS = ("SOUTH", "NORTHEAST", "MIDWEST", "WEST", "SOUTHEAST")
UNKNOWN_REGION = "UNKNOWN"
CARRIERS = ("FedEx", "UPS")
FULFILLMENT_ID_PATTERN = "F-[0-9]{4,}"

# Raw tables store dates as strings, exactly as each source system wrote them; staging parses them.
ORDERS = Feed(
    name="orders",
    key="order_id",
    fields=(
        Field("order_id", "bigint", nullable=False, rules=(REQUIRED, INTEGER)),
        Field("customer_code", nullable=False, rules=(REQUIRED,)),
        Field("customer_name", stripped=False),
        Field("product_code", nullable=False, rules=(REQUIRED,)),
        Field("product_description", stripped=False),
        Field("ordered_qty", "bigint", nullable=False, rules=(INTEGER, POSITIVE)),
        Field("order_date", nullable=False, rules=(REQUIRED, DATE_FORMAT)),
        Field("requested_ship_date", rules=(DATE_FORMAT,)),
        Field("region", rules=(domain(*REGIONS),)),
        Field("rep_id", stripped=False),
    ),
)

FULFILLMENT = Feed(
    name="fulfillment",
    key="fulfillment_id",
    warns_of_repeats=True,
    fields=(
        Field(
            "fulfillment_id",
            nullable=False,
            rules=(REQUIRED, pattern(FULFILLMENT_ID_PATTERN)),
        ),
        Field("order_ref", stripped=False),
        Field("account_id", stripped=False),
        Field("sku", nullable=False, rules=(REQUIRED,)),
        Field("shipped_qty", "bigint", nullable=False, rules=(INTEGER, POSITIVE)),
        Field("ship_date", nullable=False, stripped=False, rules=(REQUIRED,)),
        Field("carrier", rules=(domain(*CARRIERS),)),
        Field("delivery_confirmed", "boolean", may_be_absent=True),
        Field("notes", stripped=False),
    ),
)

FEEDS = (ORDERS, FULFILLMENT)
