SELECT 'gifts' AS metric, CAST(count(*) AS BIGINT) AS value FROM erp_donations
UNION ALL SELECT 'gifts_store', CAST(count(*) FILTER (WHERE source = 'Shopify') AS BIGINT) FROM erp_donations
UNION ALL SELECT 'gifts_membership', CAST(count(*) FILTER (WHERE source = 'Patreon') AS BIGINT) FROM erp_donations
UNION ALL SELECT 'gifts_with_contact', CAST(count(*) FILTER (WHERE contact IS NOT NULL AND trim(contact) <> '') AS BIGINT) FROM erp_donations
UNION ALL SELECT 'gifts_with_tip', CAST(count(*) FILTER (WHERE includes_tip = 1) AS BIGINT) FROM erp_donations
UNION ALL SELECT 'contacts', CAST(count(*) AS BIGINT) FROM erp_contacts
UNION ALL SELECT 'contacts_with_id', CAST(count(*) FILTER (WHERE trim(shopify_customer_id) <> '') AS BIGINT) FROM erp_contacts
UNION ALL SELECT 'contacts_store', CAST(count(*) FILTER (WHERE trim(shopify_customer_id) <> '' AND starts_with(shopify_customer_id, 'gid://')) AS BIGINT) FROM erp_contacts
UNION ALL SELECT 'contacts_membership', CAST(count(*) FILTER (WHERE trim(shopify_customer_id) <> '' AND starts_with(shopify_customer_id, 'patreon:')) AS BIGINT) FROM erp_contacts
