-- One marker per geotagged row.  Coordinates are printed as Java prints a double:
-- shortest digits with at least one decimal between 1e-3 and 1e7 in magnitude,
-- otherwise d.ddddE<exponent> built from the same shortest digits.
WITH g AS (
  SELECT id, geo.lat AS lat, geo.lng AS lng, text,
         "user".screen_name AS screen_name, "user".profile_image_url AS photo
  FROM posts WHERE geo IS NOT NULL
)
SELECT id,
  CASE WHEN lat IS NULL THEN NULL
       WHEN lat = 0 OR (abs(lat) >= 0.001 AND abs(lat) < 10000000) THEN CAST(lat AS VARCHAR)
       ELSE (CASE WHEN lat < 0 THEN '-' ELSE '' END)
            || substr(ltrim(replace(split_part(CAST(abs(lat) AS VARCHAR), 'e', 1), '.', ''), '0'), 1, 1) || '.'
            || coalesce(nullif(rtrim(substr(ltrim(replace(split_part(CAST(abs(lat) AS VARCHAR), 'e', 1), '.', ''), '0'), 2), '0'), ''), '0')
            || 'E' || CAST((CASE WHEN contains(CAST(abs(lat) AS VARCHAR), 'e') THEN CAST(split_part(CAST(abs(lat) AS VARCHAR), 'e', 2) AS INTEGER) ELSE -(length(regexp_extract(CAST(abs(lat) AS VARCHAR), '^0\.(0*)', 1)) + 1) END) AS VARCHAR)
  END AS lat,
  CASE WHEN lng IS NULL THEN NULL
       WHEN lng = 0 OR (abs(lng) >= 0.001 AND abs(lng) < 10000000) THEN CAST(lng AS VARCHAR)
       ELSE (CASE WHEN lng < 0 THEN '-' ELSE '' END)
            || substr(ltrim(replace(split_part(CAST(abs(lng) AS VARCHAR), 'e', 1), '.', ''), '0'), 1, 1) || '.'
            || coalesce(nullif(rtrim(substr(ltrim(replace(split_part(CAST(abs(lng) AS VARCHAR), 'e', 1), '.', ''), '0'), 2), '0'), ''), '0')
            || 'E' || CAST((CASE WHEN contains(CAST(abs(lng) AS VARCHAR), 'e') THEN CAST(split_part(CAST(abs(lng) AS VARCHAR), 'e', 2) AS INTEGER) ELSE -(length(regexp_extract(CAST(abs(lng) AS VARCHAR), '^0\.(0*)', 1)) + 1) END) AS VARCHAR)
  END AS lng,
  text, screen_name, photo
FROM g
