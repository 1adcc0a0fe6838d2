-- One row per logged batch: the latest log line wins.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch, split, batch_index ORDER BY logged_at DESC) AS rn
    FROM train_batches) WHERE rn = 1
