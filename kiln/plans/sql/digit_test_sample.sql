-- The floor(0.1 n) valid test digits with the smallest u(0, image_id).
WITH valid AS (SELECT *, CASE WHEN shard = 'train-images-idx3-ubyte' THEN 'train' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM digit_images)
    WHERE rn = 1 AND octet_length(pixels) = height * width AND label BETWEEN 0 AND 9
      AND shard IN ('train-images-idx3-ubyte', 't10k-images-idx3-ubyte')),
ranked AS (
    SELECT image_id, label,
           row_number() OVER (ORDER BY ('0x' || substr(md5('0:' || CAST(image_id AS VARCHAR)), 1, 8))::BIGINT, image_id) AS rk,
           count(*) OVER () AS n
    FROM valid WHERE split = 'test')
SELECT image_id, label FROM ranked WHERE rk <= floor(0.1 * n)
