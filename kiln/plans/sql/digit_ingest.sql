-- Valid digits (repeats once, right byte count, label 0..9) with pixel bytes as integers.
WITH valid AS (SELECT *, CASE WHEN shard = 'train-images-idx3-ubyte' THEN 'train' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM digit_images)
    WHERE rn = 1 AND octet_length(pixels) = height * width AND label BETWEEN 0 AND 9
      AND shard IN ('train-images-idx3-ubyte', 't10k-images-idx3-ubyte'))
SELECT image_id, split, ordinal, label,
       list_transform(range(0, octet_length(pixels)),
                      lambda i: ('0x' || substr(hex(pixels), 2 * i + 1, 2))::INTEGER) AS pixels
FROM valid
