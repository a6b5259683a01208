WITH cp AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, status ASC NULLS FIRST) AS rn_
    FROM shop_products) WHERE rn_ = 1 AND status = 'ACTIVE'
), p AS (
  SELECT cp.*,
         len(list_filter(coalesce(variants.edges, []), lambda e: e.node IS NOT NULL)) AS n_var,
         list_filter(list_transform(coalesce(options, []), lambda o: coalesce(o.name, '')), lambda n: n <> 'Title') AS real_options
  FROM cp
), uses AS (
  SELECT coalesce(o.name, '') AS attribute, title, id AS product_id, vi, oi,
         regexp_replace(coalesce(o.value, ''), '^\s+|\s+$', '', 'g') AS t
  FROM p, unnest(variants.edges) WITH ORDINALITY AS v(e, vi), unnest(coalesce(e.node.selectedOptions, [])) WITH ORDINALITY AS w(o, oi)
  WHERE n_var > 1 AND len(real_options) > 0 AND e.node IS NOT NULL
    AND list_contains(real_options, coalesce(o.name, ''))
), normed AS (
  SELECT attribute, title, product_id, vi, oi,
         CASE WHEN t = '' THEN ''
              WHEN t = upper(t) THEN t
              ELSE array_to_string(list_transform(regexp_extract_all(lower(t), '\p{L}+|[^\p{L}]+'),
                     lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || r[2:] ELSE r END), '')
         END AS value
  FROM uses
), firsts AS (
  SELECT attribute, value, title, product_id, vi, oi FROM (
    SELECT *, row_number() OVER (PARTITION BY attribute, lower(value) ORDER BY title, product_id, vi, oi) AS rn
    FROM normed WHERE value <> '') WHERE rn = 1
)
SELECT attribute, value,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY title, product_id, vi, oi) - 1 AS BIGINT) AS rank
FROM firsts
