-- Image/mask pairs by split and file stem; images with empty data are not paired.
WITH f AS (SELECT *, regexp_replace(regexp_extract(path, '[^/]*$'), '_[^_]*$', '') AS stem FROM scan_files)
SELECT i.split, i.stem, i.path AS image_path, m.path AS mask_path
FROM f i JOIN f m ON i.split = m.split AND i.stem = m.stem
WHERE i.kind = 'image' AND m.kind = 'mask' AND octet_length(i.data) > 0
