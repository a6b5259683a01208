"""Small landed documents built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import json

from gyre.sources.schemas import SCHEMAS

GIFT = "gid://shopify/Product/900"
GIFT_MONTHLY = "gid://shopify/Product/901"
MERCH = "gid://shopify/Product/500"


def money(amount, currency="CAD", presentment=None, pcur="CAD"):
    return {"shopMoney": {"amount": amount, "currencyCode": currency},
            "presentmentMoney": {"amount": presentment if presentment is not None else amount,
                                 "currencyCode": pcur}}


def line(line_id, name, product=None, amount="10.00", quantity=1, variant=None, tags=None,
         title=None, currency="CAD"):
    return {"node": {
        "id": line_id, "name": name, "quantity": quantity,
        "product": None if product is None else {"id": product, "title": title or name,
                                                 "tags": tags or []},
        "variant": variant,
        "discountedTotalSet": None if amount is None else money(amount, currency)}}


def order(order_id, lines, status="PAID", processed="2024-03-01T10:00:00Z", landed="2024-03-01 11:00:00",
          test=False, customer_id="gid://shopify/Customer/1", email="donor@example.org", tags=None,
          name=None, first="Ada", last="Lovelace", company=None):
    customer = None if customer_id is None else {
        "id": customer_id, "firstName": first, "lastName": last, "email": email, "phone": None,
        "defaultAddress": {"address1": "1 Main St", "address2": None, "city": "Town", "provinceCode": "ON",
                           "province": "Ontario", "country": "Canada", "zip": "A1A", "phone": None,
                           "company": company}}
    return {"id": order_id, "name": name or f"#{order_id[-4:]}", "processedAt": processed,
            "createdAt": processed or "2024-01-01T00:00:00Z", "displayFinancialStatus": status,
            "test": test, "tags": tags or [], "email": email, "currencyCode": "CAD",
            "presentmentCurrencyCode": "CAD", "customer": customer,
            "totalPriceSet": money("0"), "lineItems": {"edges": lines}, "landed_at": landed}


def frame(spark, name, docs):
    """DataFrame of the given table kind from JSON-able dicts."""
    rdd = spark.sparkContext.parallelize([json.dumps(d) for d in docs], 1)
    return spark.read.schema(SCHEMAS[name]).json(rdd)


def gift_products(spark):
    return spark.createDataFrame(
        [("900", "One Time Gift", False, None), ("901", "Monthly Gift", True, None)],
        "product_id string, title string, recurring boolean, active_from date")
