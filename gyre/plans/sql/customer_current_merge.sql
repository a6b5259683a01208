WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, state ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY id) AS n_snap
  FROM shop_customers
), dd AS (SELECT id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM shop_customers) GROUP BY id)
SELECT r.id AS customer_id, CAST(strftime(landed_at, '%Y-%m-%d %H:%M:%S') AS VARCHAR) AS landed_at,
       lower(nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '')) AS email, upper(state) AS state,
       CAST(n_snap AS BIGINT) AS n_snapshots, CAST(dd.n_distinct AS BIGINT) AS n_distinct
FROM r JOIN dd USING (id) WHERE rn = 1
