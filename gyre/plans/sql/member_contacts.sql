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
, pe AS (
  SELECT t.x.id AS user_id, arg_max(t.x.attributes.email, (p.page_id, t.i)) AS email
  FROM pledge_pages p, unnest(p.included) WITH ORDINALITY AS t(x, i)
  WHERE t.x.type = 'user' AND t.x.attributes.email IS NOT NULL AND t.x.attributes.email <> ''
  GROUP BY 1
), me AS (
  SELECT mr.member_id, coalesce(pe.email, nullif(mr.user_email, '')) AS email,
         CASE WHEN pe.email IS NOT NULL THEN 'pledge' WHEN nullif(mr.user_email, '') IS NOT NULL THEN 'member' END AS origin
  FROM mr LEFT JOIN pe ON pe.user_id = mr.user_id
)
, ex AS (
  SELECT shopify_customer_id AS k, min(name) AS existing_contact FROM erp_contacts WHERE shopify_customer_id IS NOT NULL GROUP BY 1
)
SELECT 'patreon:' || mr.member_id AS contact_key, coalesce(nullif(full_name, ''), 'Unknown Patron') AS donor_name,
       me.email, '' AS first_name, '' AS last_name, 'Individual' AS donor_type, ex.existing_contact
FROM mr JOIN me USING (member_id) LEFT JOIN ex ON ex.k = 'patreon:' || mr.member_id
WHERE patron_status IS NOT NULL AND patron_status <> ''
