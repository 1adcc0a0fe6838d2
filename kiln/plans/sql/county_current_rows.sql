-- Current county rows: per record, the latest delivery; ties by larger target, then larger incidence.
SELECT * EXCLUDE (rn) FROM (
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
    FROM county_records) WHERE rn = 1
