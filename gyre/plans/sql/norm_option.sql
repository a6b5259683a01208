WITH vals AS (
  SELECT DISTINCT o.value AS value
  FROM shop_products, unnest(coalesce(variants.edges, [])) AS t(e), unnest(coalesce(e.node.selectedOptions, [])) AS u(o)
  WHERE e.node IS NOT NULL
), v AS (
  SELECT value, regexp_replace(coalesce(value, ''), '^\s+|\s+$', '', 'g') AS t FROM vals
)
SELECT value,
       CASE WHEN t = '' THEN ''
            WHEN t = upper(t) THEN t
            ELSE array_to_string(list_transform(regexp_extract_all(lower(t), '\p{L}+|[^\p{L}]+'),
                   lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || r[2:] ELSE r END), '')
       END AS normalized
FROM v
