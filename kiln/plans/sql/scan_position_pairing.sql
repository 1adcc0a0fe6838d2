-- Images and masks side by side in the order of their file names within a split.
WITH named AS (
  SELECT split, kind, path, row_number() OVER (PARTITION BY split, kind ORDER BY split_part(path, '/', -1), path) - 1 AS position,
         regexp_replace(split_part(path, '/', -1), '_[^_]*$', '') AS stem
  FROM scan_files
), images AS (SELECT * FROM named WHERE kind = 'image'), masks AS (SELECT * FROM named WHERE kind = 'mask')
SELECT coalesce(i.split, m.split) AS split, coalesce(i.position, m.position) AS position, i.path AS image_path,
       m.path AS mask_path, coalesce(i.stem = m.stem, false) AS same_stem
FROM images i FULL JOIN masks m ON i.split = m.split AND i.position = m.position
