"""Explicit schemas of the landed documents and ERP snapshots.

Store documents keep the source's nested camelCase shape; money amounts stay
decimal text until an operator parses them leniently.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_MONEY = "struct<amount:string,currencyCode:string>"
_MONEY_SET = f"struct<shopMoney:{_MONEY},presentmentMoney:{_MONEY}>"
_ADDRESS = ("struct<address1:string,address2:string,city:string,provinceCode:string,"
            "province:string,country:string,zip:string,phone:string,company:string>")
_LINE = (f"struct<id:string,name:string,quantity:bigint,"
         f"product:struct<id:string,title:string,tags:array<string>>,"
         f"variant:struct<id:string,title:string>,discountedTotalSet:{_MONEY_SET}>")
_VARIANT = ("struct<id:string,sku:string,title:string,price:string,compareAtPrice:string,"
            "barcode:string,availableForSale:boolean,"
            "inventoryItem:struct<measurement:struct<weight:struct<value:double,unit:string>>>,"
            "selectedOptions:array<struct<name:string,value:string>>>")
_INCLUDED = ("array<struct<id:string,type:string,attributes:struct<email:string,"
             "full_name:string,title:string,amount_cents:bigint>>>")
_MEMBER = ("struct<id:string,type:string,attributes:struct<full_name:string,patron_status:string,"
           "currently_entitled_amount_cents:bigint,last_charge_date:string,"
           "last_charge_status:string,lifetime_support_cents:bigint,"
           "pledge_relationship_start:string>,relationships:struct<user:struct<data:struct<id:string>>,"
           "currently_entitled_tiers:struct<data:array<struct<id:string>>>>>")

DDL = {
    "shop_orders": (
        "id string, name string, processedAt string, createdAt string, "
        "displayFinancialStatus string, test boolean, tags array<string>, email string, "
        "currencyCode string, presentmentCurrencyCode string, "
        f"customer struct<id:string,firstName:string,lastName:string,email:string,phone:string,"
        f"defaultAddress:{_ADDRESS}>, totalPriceSet {_MONEY_SET}, "
        f"lineItems struct<edges:array<struct<node:{_LINE}>>>, landed_at timestamp"),
    "shop_products": (
        "id string, title string, handle string, descriptionHtml string, vendor string, "
        "productType string, tags array<string>, status string, options array<struct<name:string>>, "
        f"variants struct<edges:array<struct<node:{_VARIANT}>>>, "
        "images struct<edges:array<struct<node:struct<url:string,altText:string,width:int,height:int>>>>, "
        "collections struct<edges:array<struct<node:struct<title:string,handle:string>>>>, "
        "sellingPlanGroupCount int, landed_at timestamp"),
    "shop_customers": (
        "id string, firstName string, lastName string, displayName string, email string, "
        f"phone string, tags array<string>, state string, createdAt string, defaultAddress {_ADDRESS}, "
        "landed_at timestamp"),
    "shop_collections": (
        "id string, title string, handle string, descriptionHtml string, sortOrder string, "
        "image struct<url:string,altText:string>, landed_at timestamp"),
    "member_pages": (
        f"page_id bigint, fetched_at timestamp, data array<{_MEMBER}>, included {_INCLUDED}, "
        "next_cursor string"),
    "pledge_pages": f"page_id bigint, fetched_at timestamp, included {_INCLUDED}",
    "gift_products": "product_id string, title string, recurring boolean, active_from date",
    "erp_contacts": (
        "name string, first_name string, last_name string, email_id string, "
        "shopify_customer_id string, donor_type string, creation timestamp"),
    "erp_donations": (
        "name string, shopify_order_id string, shopify_line_item_id string, "
        "shopify_order_name string, contact string, donation_date string, amount double, "
        "currency string, source string, campaign string, includes_tip int, modified timestamp, "
        "donor_name string, donor_email string, amount_presentment double, currency_presentment string, "
        "donation_type string, tier string, financial_status string"),
    "erp_items": (
        "item_code string, item_name string, shopify_product_id string, shopify_variant_id string, "
        "variant_of string, has_variants int, item_group string, disabled int, website_item string, "
        "standard_rate double, modified timestamp"),
    "erp_listings": "item_code string, route string, image string, image_alt string, published boolean",
    "erp_item_attributes": "name string, attribute string, value string, abbr string, position bigint",
    "erp_item_prices": (
        "name string, item_code string, price_list string, price_list_rate double, currency string"),
    "erp_customers": (
        "name string, customer_name string, shopify_customer_id string, customer_type string, "
        "disabled int, customer_group string, territory string"),
    "erp_sync_errors": (
        "name string, run string, seq bigint, shopify_order_id string, error string, logged_at timestamp"),
    "erp_gift_tags": "name string, donation string, tag string, creation timestamp",
    "erp_addresses": (
        "name string, address_title string, customer string, address_type string, address_line1 string, "
        "address_line2 string, city string, state string, country string, pincode string, phone string, "
        "email_id string, modified timestamp"),
    "erp_sales_orders": (
        "name string, shopify_order_id string, customer string, transaction_date string, "
        "grand_total double, currency string, docstatus int"),
}

SCHEMAS = DDL


def schema(name: str) -> StructType:
    """Parsed schema of a table kind (needs an active session)."""
    return StructType.fromDDL(DDL[name])
