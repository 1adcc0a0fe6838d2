-- Valid digit pixels mapped to (v/255 - 0.1307)/0.3081 as floats.
WITH valid AS (SELECT *, CASE WHEN shard = 'train-images-idx3-ubyte' THEN 'train' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM digit_images)
    WHERE rn = 1 AND octet_length(pixels) = height * width AND label BETWEEN 0 AND 9
      AND shard IN ('train-images-idx3-ubyte', 't10k-images-idx3-ubyte'))
SELECT image_id,
       list_transform(range(0, octet_length(pixels)),
                      lambda i: CAST((('0x' || substr(hex(pixels), 2 * i + 1, 2))::INTEGER / 255.0 - 0.1307) / 0.3081 AS FLOAT)) AS pixels
FROM valid
