-- Error, R^2, adjusted R^2 and baseline of the newest linear model on labelled current rows.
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
rows_in AS (SELECT * FROM cur WHERE target_death_rate IS NOT NULL AND NOT isnan(target_death_rate)),
model AS (
    SELECT * FROM model_tensors
    WHERE model = 'linear_county' AND version = (SELECT max(version) FROM model_tensors WHERE model = 'linear_county')),
mv AS (
    SELECT max(CASE WHEN tensor = 'features' THEN names END) AS names,
           max(CASE WHEN tensor = 'scaler_mean' THEN vals END) AS mean,
           max(CASE WHEN tensor = 'scaler_scale' THEN vals END) AS scale,
           max(CASE WHEN tensor = 'coef' THEN vals END) AS coef,
           max(CASE WHEN tensor = 'intercept' THEN vals END)[1] AS intercept
    FROM model),
feat AS (
    SELECT lower(names[j]) AS feature, mean[j] AS mu, scale[j] AS sc, coef[j] AS w
    FROM (SELECT *, unnest(range(1, len(names) + 1)) AS j FROM mv)),
long AS (
    UNPIVOT (SELECT record_id, COLUMNS(lambda c: c NOT IN ('record_id', 'geography', 'binned_inc', 'report_year',
                                                        'received_at', 'target_death_rate'))::DOUBLE FROM rows_in)
    ON COLUMNS(* EXCLUDE (record_id)) INTO NAME col VALUE val),
terms AS (
    SELECT l.record_id, f.w * (l.val - f.mu) / f.sc AS term
    FROM long l JOIN feat f ON lower(l.col) = f.feature WHERE NOT isnan(l.val)),
pred AS (
    SELECT r.record_id, r.target_death_rate,
           (SELECT intercept FROM mv) + coalesce(sum(t.term), 0) AS predicted_target_death_rate
    FROM rows_in r LEFT JOIN terms t USING (record_id)
    GROUP BY r.record_id, r.target_death_rate),
m AS (
    SELECT count(*) AS n, avg((target_death_rate - predicted_target_death_rate) ^ 2) AS mse,
           var_pop(target_death_rate) AS baseline_mse, (SELECT len(names) FROM mv) AS p
    FROM pred)
SELECT n, mse,
       CASE WHEN baseline_mse > 0 THEN 1 - mse / baseline_mse END AS r2,
       CASE WHEN baseline_mse > 0 AND n - p - 1 > 0 THEN 1 - (mse / baseline_mse) * (n - 1) / (n - p - 1) END AS adj_r2,
       baseline_mse
FROM m
