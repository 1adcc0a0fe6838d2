-- Batch number of each training digit per epoch: rank by u(epoch, image_id), 128 per batch.
WITH valid AS (SELECT *, CASE WHEN shard = 'train-images-idx3-ubyte' THEN 'train' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM digit_images)
    WHERE rn = 1 AND octet_length(pixels) = height * width AND label BETWEEN 0 AND 9
      AND shard IN ('train-images-idx3-ubyte', 't10k-images-idx3-ubyte')),
tr AS (
    SELECT image_id,
           row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || CAST(image_id AS VARCHAR)), 1, 8))::BIGINT, image_id) AS rk,
           count(*) OVER () AS n
    FROM valid WHERE split = 'train'),
splits AS (
    SELECT image_id, CASE WHEN rk <= floor(0.9 * n) THEN 'train' ELSE 'val' END AS split FROM tr
    UNION ALL
    SELECT image_id, 'test' FROM valid WHERE split = 'test'),
per_epoch AS (SELECT s.image_id, e.epoch FROM splits s, range(1, 11) AS e(epoch) WHERE s.split = 'train'),
ranked AS (
    SELECT image_id, epoch,
           row_number() OVER (PARTITION BY epoch
                              ORDER BY ('0x' || substr(md5(CAST(epoch AS VARCHAR) || ':' || CAST(image_id AS VARCHAR)), 1, 8))::BIGINT,
                                       image_id) AS rk
    FROM per_epoch)
SELECT image_id, CAST(epoch AS INTEGER) AS epoch, CAST(floor((rk - 1) / 128) AS INTEGER) AS batch FROM ranked
