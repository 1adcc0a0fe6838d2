-- Epochs whose pooled validation Dice beats 0 and every earlier epoch, per segmentation run.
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
val AS (
    SELECT run_id, epoch, dice,
           max(dice) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM curves WHERE split = 'val' AND model LIKE 'unet%'),
listed AS (SELECT * FROM val WHERE dice > 0 AND (prev IS NULL OR dice > prev))
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, dice, epoch = max(epoch) OVER (PARTITION BY run_id) AS is_last FROM listed
