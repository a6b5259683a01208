SELECT defaultAddress.country AS raw,
       CASE WHEN defaultAddress.country IS NULL OR regexp_replace(defaultAddress.country, '^\s+|\s+$', '', 'g') = '' THEN ''
            WHEN upper(regexp_replace(defaultAddress.country, '^\s+|\s+$', '', 'g')) IN ('USA', 'US') THEN 'United States'
            WHEN upper(regexp_replace(defaultAddress.country, '^\s+|\s+$', '', 'g')) IN ('UK', 'GB') THEN 'United Kingdom'
            ELSE regexp_replace(defaultAddress.country, '^\s+|\s+$', '', 'g') END AS country,
       CAST(count(*) AS BIGINT) AS n
FROM shop_customers GROUP BY 1
