-- The last fifth of the shuffled training series held out for validation.
WITH lines AS (SELECT DISTINCT * FROM series_lines),
fields AS (
    SELECT series_id, split, string_split(regexp_replace(line, chr(9) || '+$', ''), chr(9)) AS f FROM lines
),
valid AS (
    SELECT series_id, split, CAST(CAST(f[1] AS DOUBLE) AS INTEGER) AS label,
           list_transform(f[2:129], lambda x: CAST(x AS DOUBLE)) AS readings
    FROM fields
    WHERE len(f) = 129
      AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(x AS DOUBLE))))
      AND TRY_CAST(f[1] AS DOUBLE) IN (-1.0, 1.0)
),
hashed AS (
    SELECT series_id, CAST(('0x' || substr(md5('7|' || series_id), 1, 8))::UBIGINT AS BIGINT) AS h
    FROM valid WHERE split = 'train'
),
ranked AS (SELECT series_id, row_number() OVER (ORDER BY h, series_id) AS rank, count(*) OVER () AS n FROM hashed)
SELECT series_id, CAST(rank AS INTEGER) AS rank,
       CASE WHEN rank - 1 >= floor(0.8 * n) THEN 'validation' ELSE 'fit' END AS role FROM ranked
