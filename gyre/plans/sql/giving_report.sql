WITH gifts AS (
  SELECT currency, source, campaign, amount,
         CASE WHEN trim(contact) <> '' THEN contact END AS donor,
         CASE WHEN regexp_matches(donation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN year(try_cast(substr(donation_date, 1, 10) AS DATE)) END AS year
  FROM erp_donations
)
SELECT CASE grouping_id(year, source, campaign)
         WHEN 0 THEN 'campaign_in_year' WHEN 1 THEN 'source_in_year' WHEN 3 THEN 'year' WHEN 6 THEN 'campaign' ELSE 'total'
       END AS level,
       currency, year, source, campaign, count(*) AS n_gifts, round(sum(amount), 4) AS amount, count(DISTINCT donor) AS donors
FROM gifts
GROUP BY GROUPING SETS ((currency, year, source, campaign), (currency, year, source), (currency, year), (currency, campaign), (currency))
