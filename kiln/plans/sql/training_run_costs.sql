-- Duration, trained and lost rows of every run; a line is lost if the same batch was logged again later.
WITH lines AS (
  SELECT DISTINCT run_id, epoch, split, batch_index, model, batch_rows, loss, logged_at FROM train_batches
), marked AS (
  SELECT *, logged_at < max(logged_at) OVER (PARTITION BY run_id, epoch, split, batch_index) AS redone FROM lines
), runs AS (
  SELECT run_id, arg_min(model, logged_at) AS model, count(DISTINCT epoch) AS epochs,
         (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS seconds,
         coalesce(sum(batch_rows) FILTER (WHERE split = 'train'), 0)::BIGINT AS trained_rows,
         coalesce(sum(batch_rows) FILTER (WHERE split = 'train' AND redone), 0)::BIGINT AS lost_rows,
         min(epoch) FILTER (WHERE NOT redone AND loss IS NOT NULL AND NOT isfinite(loss)) AS diverged_epoch
  FROM marked GROUP BY run_id
)
SELECT run_id, model, epochs, seconds, trained_rows, lost_rows,
       CASE WHEN seconds > 0 THEN trained_rows / seconds END AS rows_per_second, diverged_epoch
FROM runs
