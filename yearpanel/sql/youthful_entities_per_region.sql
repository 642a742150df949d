-- Per region: how many entities have a year on record in which children made up
-- two fifths of the people or more, and the last year in which any of them did.
SELECT d.region,
       count(DISTINCT f.country_code) AS entities,
       max(f.year)                    AS last_year
FROM fact_demographics f
JOIN dim_country d USING (country_code)
WHERE f.pct_age_0_14 >= 40
GROUP BY d.region
ORDER BY entities DESC, d.region
