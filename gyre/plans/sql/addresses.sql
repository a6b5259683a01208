WITH cc AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, state ASC NULLS FIRST) AS rn_
    FROM shop_customers) WHERE rn_ = 1
), cr AS (
  SELECT id AS shopify_customer_id,
         coalesce(nullif(concat_ws(' ', nullif(regexp_replace(firstName, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(lastName, '^\s+|\s+$', '', 'g'), '')), ''), nullif(regexp_replace(displayName, '^\s+|\s+$', '', 'g'), ''),
                  nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), ''), 'Customer ' || coalesce(regexp_extract(id, '([0-9]+)$', 1), '')) AS customer_name,
         CASE WHEN coalesce(nullif(regexp_replace(defaultAddress.company, '^\s+|\s+$', '', 'g'), ''), '') <> '' THEN 'Company' ELSE 'Individual' END AS customer_type,
         coalesce(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) = 'disabled', false) AS disabled,
         'Individual' AS customer_group, 'All Territories' AS territory, 'CAD' AS default_currency,
         coalesce(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS shopify_email,
         defaultAddress AS a
  FROM cc
)
SELECT shopify_customer_id,
       substr(CASE WHEN customer_type = 'Company' THEN regexp_replace(a.company, '^\s+|\s+$', '', 'g')
                   ELSE customer_name END, 1, 140) AS address_title,
       'Shipping' AS address_type,
       coalesce(regexp_replace(a.address1, '^\s+|\s+$', '', 'g'), '') AS line1,
       coalesce(regexp_replace(a.address2, '^\s+|\s+$', '', 'g'), '') AS line2,
       coalesce(regexp_replace(a.city, '^\s+|\s+$', '', 'g'), '') AS city,
       coalesce(nullif(coalesce(regexp_replace(a.provinceCode, '^\s+|\s+$', '', 'g'), ''), ''),
                coalesce(regexp_replace(a.province, '^\s+|\s+$', '', 'g'), '')) AS state,
       CASE WHEN a.country IS NULL OR regexp_replace(a.country, '^\s+|\s+$', '', 'g') = '' THEN ''
            WHEN upper(regexp_replace(a.country, '^\s+|\s+$', '', 'g')) IN ('USA', 'US') THEN 'United States'
            WHEN upper(regexp_replace(a.country, '^\s+|\s+$', '', 'g')) IN ('UK', 'GB') THEN 'United Kingdom'
            ELSE regexp_replace(a.country, '^\s+|\s+$', '', 'g') END AS country,
       coalesce(regexp_replace(a.zip, '^\s+|\s+$', '', 'g'), '') AS pincode,
       coalesce(regexp_replace(a.phone, '^\s+|\s+$', '', 'g'), '') AS phone,
       shopify_email AS email,
       customer_name AS link_name
FROM cr
WHERE shopify_customer_id NOT IN (SELECT shopify_customer_id FROM erp_customers WHERE shopify_customer_id IS NOT NULL)
  AND a IS NOT NULL AND coalesce(regexp_replace(a.address1, '^\s+|\s+$', '', 'g'), '') <> ''
