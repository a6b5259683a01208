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
SELECT shopify_customer_id AS customer_id, customer_name FROM cr
