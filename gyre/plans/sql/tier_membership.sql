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
, t AS (
  SELECT x.id AS tier_id, max(x.attributes.title) AS title, max(x.attributes.amount_cents) AS amount_cents
  FROM (SELECT unnest(included) AS x FROM member_pages) WHERE x.type = 'tier' GROUP BY 1
), e AS (
  SELECT tid AS tier_id, count(DISTINCT member_id) AS n_members,
         count(DISTINCT CASE WHEN patron_status = 'active_patron' THEN member_id END) AS n_active
  FROM (SELECT member_id, patron_status, unnest(tier_ids) AS tid FROM mr) GROUP BY 1
)
SELECT e.tier_id, t.title, CAST(e.n_members AS BIGINT) AS n_members, CAST(e.n_active AS BIGINT) AS n_active, t.amount_cents
FROM e LEFT JOIN t USING (tier_id)
