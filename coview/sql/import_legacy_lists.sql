SELECT id,
       CASE WHEN list IS NOT NULL THEN
         list_transform(list_filter(string_split(list, ','), lambda x: x <> ''),
                        lambda x: CASE WHEN regexp_matches(x, '^[+-]?[0-9]+$') THEN try_cast(x AS BIGINT) END)
       END AS ids
FROM legacy_item_lists
