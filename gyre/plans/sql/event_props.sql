WITH parsed AS (
  SELECT event_type, CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN props::JSON END AS doc FROM events
),
fields AS (
  SELECT event_type, unnest(json_keys(doc)) AS field, doc FROM parsed WHERE doc IS NOT NULL
),
typed AS (
  SELECT event_type, field,
         CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN value::DOUBLE END AS number
  FROM (SELECT event_type, field, json_extract(doc, '$."' || field || '"') AS value FROM fields)
)
SELECT event_type, field, count(*) AS n, count(number) AS n_numbers, sum(number) AS total FROM typed GROUP BY ALL
UNION ALL
SELECT event_type, NULL, count(*), 0, NULL FROM parsed WHERE doc IS NULL GROUP BY ALL
