WITH f AS (SELECT line, string_split(line, ',') AS parts FROM interaction_lines),
g AS (SELECT line, CASE
        WHEN len(parts) < 2 THEN 'fields'
        WHEN NOT regexp_matches(parts[1], '^[+-]?[0-9]+$') OR try_cast(parts[1] AS BIGINT) IS NULL THEN 'user'
        WHEN NOT regexp_matches(parts[2], '^[+-]?[0-9]+$') OR try_cast(parts[2] AS BIGINT) IS NULL THEN 'item'
      END AS reason FROM f)
SELECT line, reason FROM g WHERE reason IS NOT NULL
