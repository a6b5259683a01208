WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY shopify_order_id, shopify_line_item_id ORDER BY name) AS rn FROM erp_donations
), c AS (
  SELECT *, row_number() OVER (PARTITION BY shopify_customer_id ORDER BY name) AS rn FROM erp_contacts
  WHERE shopify_customer_id IS NOT NULL AND shopify_customer_id <> ''
)
SELECT 'required_contact' AS "check", CAST(count(*) FILTER (WHERE contact IS NULL OR nullif(regexp_replace(contact, '^\s+|\s+$', '', 'g'), '') IS NULL) AS BIGINT) AS violations FROM d
UNION ALL SELECT 'required_donation_date', CAST(count(*) FILTER (WHERE nullif(regexp_replace(donation_date, '^\s+|\s+$', '', 'g'), '') IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'required_amount', CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'required_order_id', CAST(count(*) FILTER (WHERE nullif(regexp_replace(shopify_order_id, '^\s+|\s+$', '', 'g'), '') IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'required_line_id', CAST(count(*) FILTER (WHERE nullif(regexp_replace(shopify_line_item_id, '^\s+|\s+$', '', 'g'), '') IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'duplicate_gift_key', CAST(count(*) FILTER (WHERE shopify_order_id IS NOT NULL AND rn > 1) AS BIGINT) FROM d
UNION ALL SELECT 'duplicate_customer_id', CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) FROM c
UNION ALL SELECT 'bad_source', CAST(count(*) FILTER (WHERE source IS NULL OR source NOT IN ('Shopify', 'Patreon')) AS BIGINT) FROM d
UNION ALL SELECT 'bad_currency', CAST(count(*) FILTER (WHERE currency IS NULL OR NOT regexp_full_match(currency, '[A-Z]{3}')) AS BIGINT) FROM d
UNION ALL SELECT 'dangling_contact', CAST(count(*) FILTER (WHERE nullif(regexp_replace(contact, '^\s+|\s+$', '', 'g'), '') IS NOT NULL AND contact NOT IN (SELECT name FROM erp_contacts WHERE name IS NOT NULL)) AS BIGINT) FROM d
