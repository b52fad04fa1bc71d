-- Valid labelled series: a label of -1 or 1 and 128 finite readings.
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
)
SELECT series_id, split, label, readings FROM valid
