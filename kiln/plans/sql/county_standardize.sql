-- Mean-filled, population-standardised model features of every current row.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY record_id
        ORDER BY received_at DESC, target_death_rate DESC NULLS LAST, incidence_rate DESC NULLS LAST,
                 -- remaining ties: the whole row in column order, a value above NULL
                 record_id DESC NULLS LAST,
                 geography DESC NULLS LAST,
                 binned_inc DESC NULLS LAST,
                 report_year DESC NULLS LAST,
                 received_at DESC NULLS LAST,
                 target_death_rate DESC NULLS LAST,
                 avg_ann_count DESC NULLS LAST,
                 avg_deaths_per_year DESC NULLS LAST,
                 incidence_rate DESC NULLS LAST,
                 med_income DESC NULLS LAST,
                 pop_est2015 DESC NULLS LAST,
                 poverty_percent DESC NULLS LAST,
                 study_per_cap DESC NULLS LAST,
                 median_age DESC NULLS LAST,
                 median_age_male DESC NULLS LAST,
                 median_age_female DESC NULLS LAST,
                 avg_household_size DESC NULLS LAST,
                 percent_married DESC NULLS LAST,
                 pct_no_hs18_24 DESC NULLS LAST,
                 pct_hs18_24 DESC NULLS LAST,
                 pct_some_col18_24 DESC NULLS LAST,
                 pct_bach_deg18_24 DESC NULLS LAST,
                 pct_hs25_over DESC NULLS LAST,
                 pct_bach_deg25_over DESC NULLS LAST,
                 pct_employed16_over DESC NULLS LAST,
                 pct_unemployed16_over DESC NULLS LAST,
                 pct_private_coverage DESC NULLS LAST,
                 pct_private_coverage_alone DESC NULLS LAST,
                 pct_emp_priv_coverage DESC NULLS LAST,
                 pct_public_coverage DESC NULLS LAST,
                 pct_public_coverage_alone DESC NULLS LAST,
                 pct_white DESC NULLS LAST,
                 pct_black DESC NULLS LAST,
                 pct_asian DESC NULLS LAST,
                 pct_other_race DESC NULLS LAST,
                 pct_married_households DESC NULLS LAST,
                 birth_rate DESC NULLS LAST) AS rn
    FROM county_records) WHERE rn = 1),
c AS (SELECT record_id,
    CASE WHEN isnan(pct_bach_deg25_over) THEN NULL ELSE pct_bach_deg25_over END AS pct_bach_deg25_over,
    CASE WHEN isnan(incidence_rate) THEN NULL ELSE incidence_rate END AS incidence_rate,
    CASE WHEN isnan(poverty_percent) THEN NULL ELSE poverty_percent END AS poverty_percent,
    CASE WHEN isnan(pct_public_coverage_alone) THEN NULL ELSE pct_public_coverage_alone END AS pct_public_coverage_alone,
    CASE WHEN isnan(pct_hs25_over) THEN NULL ELSE pct_hs25_over END AS pct_hs25_over,
    CASE WHEN isnan(pct_employed16_over) THEN NULL ELSE pct_employed16_over END AS pct_employed16_over
  FROM cur),
f AS (SELECT record_id,
    coalesce(pct_bach_deg25_over, avg(pct_bach_deg25_over) OVER ()) AS pct_bach_deg25_over,
    coalesce(incidence_rate, avg(incidence_rate) OVER ()) AS incidence_rate,
    coalesce(poverty_percent, avg(poverty_percent) OVER ()) AS poverty_percent,
    coalesce(pct_public_coverage_alone, avg(pct_public_coverage_alone) OVER ()) AS pct_public_coverage_alone,
    coalesce(pct_hs25_over, avg(pct_hs25_over) OVER ()) AS pct_hs25_over,
    coalesce(pct_employed16_over, avg(pct_employed16_over) OVER ()) AS pct_employed16_over
  FROM c),
st AS (SELECT
    avg(pct_bach_deg25_over) AS m_pct_bach_deg25_over, CASE WHEN stddev_pop(pct_bach_deg25_over) = 0 THEN 1.0 ELSE stddev_pop(pct_bach_deg25_over) END AS s_pct_bach_deg25_over,
    avg(incidence_rate) AS m_incidence_rate, CASE WHEN stddev_pop(incidence_rate) = 0 THEN 1.0 ELSE stddev_pop(incidence_rate) END AS s_incidence_rate,
    avg(poverty_percent) AS m_poverty_percent, CASE WHEN stddev_pop(poverty_percent) = 0 THEN 1.0 ELSE stddev_pop(poverty_percent) END AS s_poverty_percent,
    avg(pct_public_coverage_alone) AS m_pct_public_coverage_alone, CASE WHEN stddev_pop(pct_public_coverage_alone) = 0 THEN 1.0 ELSE stddev_pop(pct_public_coverage_alone) END AS s_pct_public_coverage_alone,
    avg(pct_hs25_over) AS m_pct_hs25_over, CASE WHEN stddev_pop(pct_hs25_over) = 0 THEN 1.0 ELSE stddev_pop(pct_hs25_over) END AS s_pct_hs25_over,
    avg(pct_employed16_over) AS m_pct_employed16_over, CASE WHEN stddev_pop(pct_employed16_over) = 0 THEN 1.0 ELSE stddev_pop(pct_employed16_over) END AS s_pct_employed16_over
  FROM f)
SELECT record_id,
    (pct_bach_deg25_over - m_pct_bach_deg25_over) / s_pct_bach_deg25_over AS pct_bach_deg25_over,
    (incidence_rate - m_incidence_rate) / s_incidence_rate AS incidence_rate,
    (poverty_percent - m_poverty_percent) / s_poverty_percent AS poverty_percent,
    (pct_public_coverage_alone - m_pct_public_coverage_alone) / s_pct_public_coverage_alone AS pct_public_coverage_alone,
    (pct_hs25_over - m_pct_hs25_over) / s_pct_hs25_over AS pct_hs25_over,
    (pct_employed16_over - m_pct_employed16_over) / s_pct_employed16_over AS pct_employed16_over
FROM f, st
