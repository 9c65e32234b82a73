"""SQL statements of what the jobs return, in a dialect DuckDB and Spark SQL share closely.

Each ``<job>.sql`` states over the raw input tables (registered as views
under their own names) what the job of the same name in
:mod:`coview.catalog` returns; the tests run it on DuckDB and compare.
``$name`` markers expand to the shared definitions below.
"""

from __future__ import annotations

from importlib import resources

# Product views and their distinct interactions: a numeric visitor and a
# '/<digits>/so-sanh.htm' ending, both within 64 bits.
VIEWS = r"""
pv AS (
  SELECT event_ts,
         try_cast(user_id AS BIGINT) AS user_id,
         try_cast(regexp_extract(uri, '/([0-9]+)/so-sanh[.]htm$', 1) AS BIGINT) AS item_id
  FROM page_views
  WHERE regexp_matches(user_id, '^[+-]?[0-9]+$')
    AND regexp_matches(uri, '/[0-9]+/so-sanh[.]htm$')),
pvv AS (SELECT * FROM pv WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
i AS (SELECT DISTINCT user_id, item_id FROM pvv)"""

# Visitors, pair counts, pair stats, scores, both directions and ranks of
# the interactions in CTE ``i``.
SIMILARITY = r"""
v AS (SELECT item_id, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT x.item_id AS id1, y.item_id AS id2, count(*) AS c
      FROM i x JOIN i y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY 1, 2),
ps AS (SELECT id1, id2, va.n AS a, vb.n AS b, c
       FROM p JOIN v va ON va.item_id = id1 JOIN v vb ON vb.item_id = id2),
j AS (SELECT id1, id2, CAST(c AS DOUBLE) / (a + b - c) AS score FROM ps),
e AS (SELECT id1, id2, score FROM j UNION ALL SELECT id2, id1, score FROM j),
r AS (SELECT *, row_number() OVER (PARTITION BY id1 ORDER BY score DESC, id2) AS rn FROM e)"""

# History before the cut, the batch from it on, and the batch rows history lacks.
SPLIT = r"""
h AS (SELECT DISTINCT user_id, item_id FROM pvv WHERE event_ts < TIMESTAMPTZ '2015-04-01 00:00:00+07:00'),
b AS (SELECT DISTINCT user_id, item_id FROM pvv WHERE event_ts >= TIMESTAMPTZ '2015-04-01 00:00:00+07:00'),
d AS (SELECT user_id, item_id FROM b EXCEPT SELECT user_id, item_id FROM h)"""

# Increments of the pair counts from the delta: new-new and new-old pairs per user.
INCREMENTS = r"""
inc AS (
  SELECT id1, id2, count(*) AS c FROM (
    SELECT x.user_id, x.item_id AS id1, y.item_id AS id2
    FROM d x JOIN d y ON x.user_id = y.user_id AND x.item_id < y.item_id
    UNION ALL
    SELECT x.user_id, least(x.item_id, y.item_id), greatest(x.item_id, y.item_id)
    FROM d x JOIN h y ON x.user_id = y.user_id AND x.item_id <> y.item_id) t
  GROUP BY 1, 2)"""

# Click-out rows and their product key text.
CLICKS = r"""
ck AS (
  SELECT event_ts, regexp_replace(uri, '/+$', '') AS t FROM page_views),
cl AS (
  SELECT event_ts, string_split(t, '/')[len(string_split(t, '/')) - 1] AS product_key
  FROM ck WHERE suffix(t, 'direct.htm') AND contains(t, '/')),
pc AS (SELECT product_key, count(*) AS n_clicks FROM cl GROUP BY 1)"""

# Site-search rows and their terms.
SEARCH = r"""
sr AS (
  SELECT event_ts, user_id,
         lower(split_part(regexp_replace(regexp_extract(uri, '^.*/s/(.*)[.]htm$', 1), '^cat-[0-9]*/', ''), '/', 1)) AS term
  FROM page_views WHERE regexp_matches(uri, '^.*/s/(.*)[.]htm$'))"""

SHARED = {"views": VIEWS, "similarity": SIMILARITY, "split": SPLIT, "increments": INCREMENTS,
          "clicks": CLICKS, "search": SEARCH}


def names() -> list[str]:
    return sorted(f.name[:-4] for f in resources.files(__package__).iterdir() if f.name.endswith(".sql"))


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for marker, body in SHARED.items():
        text = text.replace(f"${marker}", body)
    return text


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
