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
SELECT patron_status,
       CASE WHEN patron_status IS NULL OR patron_status = '' THEN 'skipped'
            WHEN coalesce(lifetime_cents, 0) > 0 AND mo THEN 'both'
            WHEN coalesce(lifetime_cents, 0) > 0 THEN 'lifetime_only'
            WHEN mo THEN 'monthly_only' ELSE 'none' END AS outcome,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT *, (patron_status = 'active_patron' AND coalesce(entitled_cents, 0) > 0 AND last_charge_status = 'Paid'
                 AND last_charge_date IS NOT NULL AND last_charge_date <> '') IS TRUE AS mo FROM mr)
GROUP BY 1, 2
