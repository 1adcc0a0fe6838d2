-- Best regression trial per model; ties to the earliest first log, then smaller run.
WITH clean AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch, split, batch_index ORDER BY logged_at DESC) AS rn
    FROM train_batches) WHERE rn = 1),
curves AS (SELECT run_id, max(model) AS model, epoch, split, count(*) AS batches, CAST(sum(batch_rows) AS BIGINT) AS n_rows,
           CASE WHEN coalesce(bool_or(NOT isfinite(loss)), false) THEN NULL ELSE avg(loss) END AS mean_batch_loss,
           CASE WHEN coalesce(bool_or(NOT isfinite(loss)), false) THEN NULL ELSE sum(loss * batch_rows) / sum(batch_rows) END AS row_loss,
           CASE WHEN count(correct) > 0 THEN sum(correct) / sum(batch_rows) END AS accuracy,
           CASE WHEN NOT coalesce(bool_or(NOT isfinite(loss)), false) AND count(y_sum) > 0
                     AND sum(y_sq_sum) - sum(y_sum) * sum(y_sum) / sum(batch_rows) <> 0
                THEN 1 - sum(loss * batch_rows) / (sum(y_sq_sum) - sum(y_sum) * sum(y_sum) / sum(batch_rows)) END AS r2,
           CASE WHEN count(inter) > 0 THEN (2.0 * sum(inter) + 1e-6) / (sum(pred_pos) + sum(true_pos) + 1e-6) END AS dice,
           CASE WHEN count(inter) > 0 THEN (sum(inter) + 1e-6) / (sum(pred_pos) + sum(true_pos) - sum(inter) + 1e-6) END AS iou
    FROM clean GROUP BY run_id, epoch, split),
v AS (
    SELECT run_id, epoch, r2, row_loss,
           row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS pos,
           max(r2) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM curves WHERE split = 'val' AND model LIKE 'mlp%'),
g AS (SELECT *, r2 IS NOT NULL AND (prev IS NULL OR r2 > prev) AS gain FROM v),
g2 AS (
    SELECT *, coalesce(max(CASE WHEN gain THEN pos END) OVER (
               PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_gain
    FROM g),
stops AS (
    SELECT run_id, coalesce(min(CASE WHEN pos - last_gain >= 10 THEN epoch END), max(epoch)) AS stop_epoch
    FROM g2 GROUP BY run_id),
best AS (
    SELECT * FROM (
        SELECT g2.run_id, g2.epoch, g2.r2, g2.row_loss,
               row_number() OVER (PARTITION BY g2.run_id ORDER BY g2.r2 DESC, g2.epoch) AS rk
        FROM g2 JOIN stops USING (run_id) WHERE g2.epoch <= stops.stop_epoch AND g2.r2 IS NOT NULL)
    WHERE rk = 1),
settings AS (
    SELECT run_id, max(model) AS model, max(lr) AS lr, max(dropout) AS dropout, max(batch_size) AS batch_size,
           min(logged_at) AS first_logged_at
    FROM clean GROUP BY run_id),
trials AS (
    SELECT s.run_id, s.model, s.lr, s.dropout, s.batch_size, CAST(st.stop_epoch AS INTEGER) AS stop_epoch,
           CAST(b.epoch AS INTEGER) AS best_epoch, b.r2 AS best_r2, b.row_loss AS best_mse, s.first_logged_at
    FROM stops st JOIN settings s USING (run_id) LEFT JOIN best b USING (run_id)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY best_r2 DESC, first_logged_at, run_id) AS rk
    FROM trials WHERE best_r2 IS NOT NULL AND NOT isnan(best_r2))
SELECT model, run_id, lr, dropout, batch_size, best_epoch, best_r2, best_mse FROM ranked WHERE rk = 1
