-- The world cut into quarters until a cell holds at most 20 geotagged rows, or down to level 16.
WITH g AS (
  SELECT row_number() OVER () AS n, geo.lat AS lat, geo.lng AS lng FROM posts
  WHERE geo.lat BETWEEN -90 AND 90 AND geo.lng BETWEEN -180 AND 180
), c AS (
  SELECT n, lat, lng, level::INTEGER AS level,
         least(floor((lat + 90) / 180 * pow(2, level)), pow(2, level) - 1) AS y,
         least(floor((lng + 180) / 360 * pow(2, level)), pow(2, level) - 1) AS x
  FROM g, range(17) t(level)
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY level, y, x) AS posts FROM c
), own AS (
  SELECT * FROM counted WHERE posts <= 20 OR level = 16
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY level) = 1
)
SELECT level, y * 180 / pow(2, level) - 90 AS south, x * 360 / pow(2, level) - 180 AS west,
       count(*) AS posts, avg(lat) AS lat, avg(lng) AS lng
FROM own GROUP BY level, y, x
