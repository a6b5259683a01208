WITH u AS (
  SELECT p.page_id, t.x, t.i FROM pledge_pages p, unnest(p.included) WITH ORDINALITY AS t(x, i)
  WHERE t.x.type = 'user' AND t.x.attributes.email IS NOT NULL AND t.x.attributes.email <> ''
)
SELECT x.id AS user_id, arg_max(x.attributes.email, (page_id, i)) AS email, CAST(max(page_id) AS BIGINT) AS page_id
FROM u GROUP BY 1
