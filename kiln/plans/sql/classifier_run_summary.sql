-- Last and best validation epoch of each classifier run.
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
val AS (SELECT * FROM curves WHERE split = 'val' AND model IN ('dense', 'convnet', 'vgg', 'resnet18', 'gcn1', 'gcn2')),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) AS rk FROM val) WHERE rk = 1),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, epoch) AS rk
                        FROM val WHERE accuracy IS NOT NULL) WHERE rk = 1),
settings AS (SELECT run_id, max(model) AS model, max(lr) AS lr FROM clean GROUP BY run_id)
SELECT l.run_id, s.model, s.lr, CAST(l.epoch AS INTEGER) AS last_epoch, l.accuracy AS last_accuracy, l.row_loss AS last_loss,
       CAST(b.epoch AS INTEGER) AS best_epoch, b.accuracy AS best_accuracy
FROM last l JOIN settings s USING (run_id) LEFT JOIN best b USING (run_id)
