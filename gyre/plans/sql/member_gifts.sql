WITH m AS (
  SELECT p.page_id, p.fetched_at, p.included, t.x AS d
  FROM member_pages p, unnest(p.data) AS t(x)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY d.id ORDER BY fetched_at DESC, page_id DESC) AS rn FROM m
), mr AS (
  SELECT d.id AS member_id, d.relationships."user".data.id AS user_id, d.attributes.full_name AS full_name,
         d.attributes.patron_status AS patron_status,
         d.attributes.currently_entitled_amount_cents AS entitled_cents,
         d.attributes.last_charge_date AS last_charge_date, d.attributes.last_charge_status AS last_charge_status,
         d.attributes.lifetime_support_cents AS lifetime_cents,
         d.attributes.pledge_relationship_start AS pledge_start,
         (list_filter(included, lambda i: i.type = 'user' AND i.id = d.relationships."user".data.id))[1].attributes.email AS user_email,
         list_transform(coalesce(d.relationships.currently_entitled_tiers.data, []),
             lambda t: coalesce((list_filter(included, lambda i: i.type = 'tier' AND i.id = t.id))[1].attributes.title, '')) AS tier_titles,
         list_transform(coalesce(d.relationships.currently_entitled_tiers.data, []), lambda t: t.id) AS tier_ids
  FROM r WHERE rn = 1
)
, g AS (
  SELECT * FROM mr WHERE patron_status IS NOT NULL AND patron_status <> ''
), mg AS (
  SELECT 'patreon:' || member_id AS shopify_order_id, 'patreon:' || member_id || ':lifetime' AS shopify_line_item_id,
         'Patreon (backfill)' AS shopify_order_name, 'lifetime' AS kind, coalesce(substr(pledge_start, 1, 10), '') AS donation_date,
         CAST(lifetime_cents AS DECIMAL(20,0)) / 100 AS amount, 'USD' AS currency,
         'Patreon - ' || CASE WHEN len(tier_titles) > 0 THEN array_to_string(tier_titles, ', ') ELSE 'General' END AS campaign,
         coalesce(last_charge_status, '') AS financial_status, 'Recurring' AS donation_type,
         coalesce(nullif(full_name, ''), 'Unknown Patron') AS donor_name, member_id
  FROM g WHERE coalesce(lifetime_cents, 0) > 0
  UNION ALL
  SELECT 'patreon:' || member_id, 'patreon:' || member_id || ':' || substr(last_charge_date, 1, 10),
         'Patreon ' || substr(last_charge_date, 1, 7), 'monthly', coalesce(substr(last_charge_date, 1, 10), ''),
         CAST(entitled_cents AS DECIMAL(20,0)) / 100, 'USD',
         'Patreon - ' || CASE WHEN len(tier_titles) > 0 THEN array_to_string(tier_titles, ', ') ELSE 'General' END,
         'Paid', 'Recurring', coalesce(nullif(full_name, ''), 'Unknown Patron'), member_id
  FROM g WHERE patron_status = 'active_patron' AND coalesce(entitled_cents, 0) > 0 AND last_charge_status = 'Paid'
             AND last_charge_date IS NOT NULL AND last_charge_date <> ''
)
SELECT shopify_order_id, shopify_line_item_id, shopify_order_name, kind, donation_date, CAST(amount AS DOUBLE) AS amount,
       currency, campaign, financial_status, donation_type, donor_name FROM mg
