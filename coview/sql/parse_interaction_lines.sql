WITH f AS (SELECT string_split(line, ',') AS parts FROM interaction_lines),
g AS (SELECT CASE WHEN regexp_matches(parts[1], '^[+-]?[0-9]+$') THEN try_cast(parts[1] AS BIGINT) END AS user_id,
             CASE WHEN len(parts) >= 2 AND regexp_matches(parts[2], '^[+-]?[0-9]+$') THEN try_cast(parts[2] AS BIGINT) END AS item_id
      FROM f)
SELECT DISTINCT user_id, item_id FROM g WHERE user_id IS NOT NULL AND item_id IS NOT NULL
