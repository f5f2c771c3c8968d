, spellings AS (
  SELECT platform AS raw_platform,
    lower(regexp_replace(platform, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS k,
    count(*) AS rows
  FROM raw_union GROUP BY platform
)
SELECT raw_platform,
  CASE WHEN k IN ('app', 'web', 'touch') THEN k WHEN k IN ('mobile', 'mobile app') THEN 'app' WHEN k = 'desktop' THEN 'web' END AS platform,
  coalesce(k NOT IN ('app', 'web', 'touch', 'mobile', 'mobile app', 'desktop'), false) AS platform_unknown,
  rows
FROM spellings
