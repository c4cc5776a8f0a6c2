"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

Written over the feed tables registered as views under their own names, as
direct global formulations (plain windows, joins and NOT EXISTS), to test the
distributed plans of `lootlake.plans.reports` on small data.  Delivery order
is the row order of each table.
"""

from __future__ import annotations

from lootlake.plans.warehouse_sql import (
    SILVER_ACHIEVEMENTS,
    SILVER_GAMES,
    SILVER_PRICES,
    day_sql,
    id_list_sql,
    time_sql,
    whole_sql,
)

AS_OF = "DATE '2025-12-31'"
MONTH = "CAST(date_trunc('month', {}) AS DATE)"


def typed_unlocks_sql(distinct: bool = False) -> str:
    src = (
        "(SELECT DISTINCT source, playerid, achievementid, date_acquired FROM unlocks)"
        if distinct
        else "unlocks"
    )
    game = "split_part(achievementid, '_', 1)"
    return (
        f"SELECT source AS console, {whole_sql('playerid')} AS playerid, achievementid, {game} AS game, "
        f"{whole_sql(game)} AS gameid, {day_sql('date_acquired')} AS day, "
        f"{time_sql('date_acquired')} AS ts FROM {src}"
    )


TU = typed_unlocks_sql()
TUD = typed_unlocks_sql(distinct=True)


def latest_sql(table: str, columns: str) -> str:
    """The last row in delivery order per (source, key) of `table`."""
    return (
        f"SELECT * EXCLUDE (pos, rn) FROM (SELECT *, row_number() OVER (PARTITION BY source, _key "
        f"ORDER BY pos DESC) AS rn FROM (SELECT {columns}, row_number() OVER () AS pos FROM {table})) "
        "WHERE rn = 1"
    )


CURRENT_LIBRARIES = (
    f"SELECT source AS console, playerid, {id_list_sql('library')} AS lib FROM "
    f"({latest_sql('libraries', 'source, playerid AS _key, playerid, library')}) WHERE library IS NOT NULL"
)
OWNED = "SELECT DISTINCT console, playerid, unnest(lib) AS gameid FROM cur"
CATALOG = (
    f"SELECT console, gameid, price, start_date, end_date FROM ({SILVER_PRICES}) "
    f"WHERE start_date <= {AS_OF} AND (end_date IS NULL OR end_date >= {AS_OF})"
)

PLAYER_ACHIEVEMENTS = f"""
WITH t AS ({TU})
SELECT console, playerid, achievementid, min(day) AS first_date, count(*) AS reports,
       count(DISTINCT day) AS distinct_dates
FROM t WHERE playerid IS NOT NULL GROUP BY ALL
"""

MONTHLY_ACTIVE_PLAYERS = f"""
WITH t AS ({TUD}),
f AS (SELECT console, playerid, {MONTH.format('day')} AS month FROM t
      WHERE playerid IS NOT NULL AND day IS NOT NULL),
first AS (SELECT console, playerid, min(month) AS month FROM f GROUP BY ALL),
n AS (SELECT console, month, count(*) AS new_players FROM first GROUP BY ALL)
SELECT f.console, f.month, count(DISTINCT f.playerid) AS active_players, count(*) AS unlocks,
       coalesce(any_value(n.new_players), 0) AS new_players
FROM f LEFT JOIN n ON n.console = f.console AND n.month = f.month
GROUP BY f.console, f.month
"""

DAILY_UNLOCKS_BY_CONSOLE = f"""
WITH t AS ({TUD})
SELECT console, day, count(*) AS unlocks, count(DISTINCT playerid) AS players
FROM t WHERE day IS NOT NULL GROUP BY ALL
"""

TOP_GAMES_PER_CONSOLE = f"""
WITH t AS ({TUD}),
g AS (SELECT console, gameid, count(DISTINCT playerid) AS players, count(*) AS unlocks
      FROM t WHERE playerid IS NOT NULL AND gameid IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY console ORDER BY players DESC, unlocks DESC, gameid) AS rk
      FROM g)
SELECT console, CAST(rk AS INTEGER) AS rank, gameid, players, unlocks FROM r WHERE rk <= 10
"""

PLAYER_LEADERBOARD = f"""
WITH t AS ({TU}),
p AS (SELECT console, playerid, count(DISTINCT achievementid) AS achievements
      FROM t WHERE playerid IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY console ORDER BY achievements DESC) AS rk FROM p)
SELECT console, playerid, achievements, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 100
"""

LISTED = (
    "SELECT DISTINCT console, achievementid, split_part(achievementid, '_', 1) AS game "
    f"FROM ({SILVER_ACHIEVEMENTS})"
)

ACHIEVEMENT_RARITY = f"""
WITH t AS ({TU}),
u AS (SELECT DISTINCT console, game, achievementid, playerid FROM t WHERE playerid IS NOT NULL),
gp AS (SELECT console, game, count(DISTINCT playerid) AS game_players FROM u GROUP BY ALL),
ub AS (SELECT console, achievementid, count(*) AS unlocked_by FROM u GROUP BY ALL),
l AS ({LISTED})
SELECT l.console, l.achievementid, coalesce(ub.unlocked_by, 0) AS unlocked_by,
       coalesce(gp.game_players, 0) AS game_players,
       CASE WHEN coalesce(gp.game_players, 0) > 0 THEN coalesce(ub.unlocked_by, 0) / gp.game_players
            ELSE 0.0 END AS share
FROM l LEFT JOIN ub USING (console, achievementid) LEFT JOIN gp USING (console, game)
"""

FIRST_UNLOCKERS = f"""
WITH t AS ({TU}),
v AS (SELECT * FROM t WHERE playerid IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT console, achievementid, min(ts) AS first_time, count(DISTINCT playerid) AS total_players
      FROM v GROUP BY ALL)
SELECT f.console, f.achievementid, f.first_time, count(DISTINCT v.playerid) AS first_players,
       min(v.playerid) AS first_playerid, f.total_players
FROM f JOIN v ON v.console = f.console AND v.achievementid = f.achievementid AND v.ts = f.first_time
GROUP BY ALL
"""

UNLOCK_STREAKS = f"""
WITH t AS ({TU}),
d AS (SELECT DISTINCT console, playerid, day FROM t WHERE playerid IS NOT NULL AND day IS NOT NULL),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY console, playerid ORDER BY day) AS INTEGER) AS grp
      FROM d),
r AS (SELECT console, playerid, grp, count(*) AS len, min(day) AS start FROM i GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY console, playerid ORDER BY len DESC, start)
         AS rn FROM r) WHERE rn = 1),
tot AS (SELECT console, playerid, sum(len) AS active_days FROM r GROUP BY ALL)
SELECT tot.console, tot.playerid, CAST(tot.active_days AS BIGINT) AS active_days,
       CAST(best.len AS INTEGER) AS longest_streak, best.start AS streak_start
FROM tot JOIN best USING (console, playerid)
"""

PLAYER_SESSIONS = f"""
WITH t AS ({TUD}),
v AS (SELECT console, playerid, achievementid, ts FROM t WHERE playerid IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY console, playerid ORDER BY ts) AS prev FROM v),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
      OVER (PARTITION BY console, playerid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT console, playerid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS unlocks,
       count(DISTINCT achievementid) AS achievements
FROM s GROUP BY console, playerid, sid
"""

PLAYER_CHURN = f"""
WITH p AS (SELECT console, playerid, min(day) AS first, max(day) AS last FROM ({TU})
           WHERE playerid IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
e AS (SELECT console, max(last) AS fin FROM p GROUP BY ALL)
SELECT console, CAST(date_trunc('month', first) AS DATE) AS cohort_month, count(*) AS players,
       count(*) FILTER (WHERE fin - last > 90) AS churned, count(*) FILTER (WHERE fin - last > 90) / count(*) AS churn_rate
FROM p JOIN e USING (console) GROUP BY ALL
"""

RETENTION_COHORTS = f"""
WITH t AS ({TU}),
m AS (SELECT DISTINCT console, playerid, {MONTH.format('day')} AS month FROM t
      WHERE playerid IS NOT NULL AND day IS NOT NULL),
c AS (SELECT console, playerid, min(month) AS cohort_month FROM m GROUP BY ALL),
sz AS (SELECT console, cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT m.console, c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       sz.cohort_size, count(*) AS active_players
FROM m JOIN c USING (console, playerid) JOIN sz ON sz.console = c.console AND sz.cohort_month = c.cohort_month
GROUP BY ALL
"""

GAME_COMPLETION = f"""
WITH l AS ({LISTED}),
ln AS (SELECT console, game, count(*) AS listed FROM l GROUP BY ALL),
t AS ({TU}),
u AS (SELECT DISTINCT console, game, playerid, achievementid FROM t WHERE playerid IS NOT NULL),
p AS (SELECT console, game, count(DISTINCT playerid) AS players FROM u GROUP BY ALL),
got AS (SELECT u.console, u.game, u.playerid, count(*) AS got FROM u JOIN l USING (console, achievementid)
        GROUP BY ALL),
c AS (SELECT got.console, got.game, count(*) AS completers FROM got JOIN ln USING (console, game)
      WHERE got.got = ln.listed GROUP BY ALL)
SELECT ln.console, {whole_sql('ln.game')} AS gameid, ln.listed, coalesce(p.players, 0) AS players,
       coalesce(c.completers, 0) AS completers,
       CASE WHEN coalesce(p.players, 0) > 0 THEN coalesce(c.completers, 0) / p.players ELSE 0.0 END
         AS completion_rate
FROM ln LEFT JOIN p USING (console, game) LEFT JOIN c USING (console, game)
"""

PLAYER_GAME_PROGRESS = f"""
WITH l AS ({LISTED}),
ln AS (SELECT console, game, count(*) AS listed FROM l GROUP BY ALL),
t AS ({TU}),
h AS (SELECT t.* FROM t JOIN l USING (console, achievementid) WHERE t.playerid IS NOT NULL)
SELECT h.console, h.playerid, {whole_sql('h.game')} AS gameid, count(DISTINCT h.achievementid) AS unlocked,
       ln.listed, count(DISTINCT h.achievementid) / ln.listed AS progress, min(h.day) AS first_date,
       max(h.day) AS last_date
FROM h JOIN ln USING (console, game) GROUP BY h.console, h.playerid, h.game, ln.listed
"""

COUNTRY_ACTIVITY = f"""
WITH prof AS ({latest_sql('(SELECT * FROM players WHERE ' + whole_sql('playerid') + ' IS NOT NULL)',
                         f"source, {whole_sql('playerid')} AS _key, country")}),
k AS (SELECT source AS console, _key AS playerid,
             CASE WHEN coalesce(lower(trim(country, ' ')), '') = '' THEN 'n/a'
                  ELSE lower(trim(country, ' ')) END AS country_key FROM prof),
t AS ({TUD})
SELECT t.console, coalesce(k.country_key, 'unknown') AS country_key, count(DISTINCT t.playerid) AS players,
       count(*) AS unlocks
FROM t LEFT JOIN k USING (console, playerid) WHERE t.playerid IS NOT NULL GROUP BY ALL
"""

RELEASE_YEAR_ACTIVITY = f"""
WITH lg AS (SELECT source AS console, _key AS game, year({day_sql('release_date')}) AS release_year
            FROM ({latest_sql('games', 'source, gameid AS _key, release_date')})),
t AS ({TUD})
SELECT t.console, CAST(lg.release_year AS INTEGER) AS release_year, count(*) AS unlocks,
       count(DISTINCT t.playerid) AS players, count(DISTINCT t.game) AS games
FROM t JOIN lg ON lg.console = t.console AND lg.game = t.game GROUP BY ALL
"""

GENRE_MONTHLY_UNLOCKS = f"""
WITH gg AS (SELECT DISTINCT platform AS console, gameid AS game, unnest(genres) AS genre FROM ({SILVER_GAMES})),
t AS ({TUD})
SELECT gg.genre, {MONTH.format('t.day')} AS month, count(*) AS unlocks,
       count(DISTINCT CASE WHEN t.playerid IS NOT NULL THEN t.console || '|' || CAST(t.playerid AS VARCHAR) END)
         AS players
FROM t JOIN gg ON gg.console = t.console AND gg.game = t.game WHERE t.day IS NOT NULL GROUP BY ALL
"""

PUBLISHER_PORTFOLIO = f"""
WITH gp AS (SELECT DISTINCT platform AS console, gameid AS game, unnest(publishers) AS publisher_name
            FROM ({SILVER_GAMES})),
t AS ({TUD}),
cat AS (SELECT publisher_name, count(DISTINCT console || '|' || game) AS games,
               CAST(count(DISTINCT console) AS INTEGER) AS consoles FROM gp GROUP BY ALL),
act AS (SELECT gp.publisher_name,
               count(DISTINCT CASE WHEN t.playerid IS NOT NULL
                                   THEN t.console || '|' || CAST(t.playerid AS VARCHAR) END) AS players,
               count(*) AS unlocks
        FROM t JOIN gp ON gp.console = t.console AND gp.game = t.game GROUP BY ALL)
SELECT cat.publisher_name, cat.games, cat.consoles, coalesce(act.players, 0) AS players,
       coalesce(act.unlocks, 0) AS unlocks
FROM cat LEFT JOIN act USING (publisher_name)
"""

MONTHLY_UNLOCK_VALUE = f"""
WITH t AS ({TUD}), pr AS ({SILVER_PRICES}),
j AS (SELECT t.console, t.day, pr.price FROM t LEFT JOIN pr
      ON pr.console = t.console AND pr.gameid = t.gameid AND pr.start_date <= t.day
         AND (pr.end_date IS NULL OR t.day <= pr.end_date)
      WHERE t.day IS NOT NULL)
SELECT console, {MONTH.format('day')} AS month, count(*) AS unlocks, count(price) AS priced,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS total_price,
       CASE WHEN count(price) > 0 THEN CAST(sum(price) AS DOUBLE) / count(price) END AS avg_price
FROM j GROUP BY ALL
"""

LANGUAGE_COVERAGE = f"""
WITH sg AS ({SILVER_GAMES}),
a AS (SELECT platform AS console, count(DISTINCT gameid) AS n FROM sg GROUP BY ALL),
l AS (SELECT DISTINCT platform AS console, gameid, unnest(supported_languages) AS language FROM sg)
SELECT l.console, l.language, count(DISTINCT l.gameid) AS games, count(DISTINCT l.gameid) / a.n AS share
FROM l JOIN a USING (console) GROUP BY l.console, l.language, a.n
"""

CROSS_PLATFORM_TITLES = f"""
WITH k AS (SELECT lower(regexp_replace(regexp_replace(title, '[\\t\\n\\x0B\\f\\r \\p{{Z}}]+', ' ', 'g'),
                                       '^ | $', '', 'g')) AS title_key,
                  platform AS console, gameid
           FROM ({SILVER_GAMES}))
SELECT title_key, CAST(count(DISTINCT console) AS INTEGER) AS consoles,
       count(DISTINCT console || '|' || gameid) AS games, list_sort(list_distinct(list(console))) AS console_list
FROM k WHERE title_key <> '' GROUP BY title_key HAVING count(DISTINCT console) >= 2
"""

PRICE_CHANGE_STATS = f"""
SELECT unique_gameid, console, gameid, count(*) AS ranges, min(price) AS min_price, max(price) AS max_price,
       min(start_date) AS first_start, max(CASE WHEN end_date IS NULL THEN price END) AS current_price
FROM ({SILVER_PRICES}) GROUP BY ALL
"""

SALE_EPISODES = f"""
WITH w AS (SELECT *, lag(price) OVER (PARTITION BY unique_gameid ORDER BY start_date) AS previous_price,
                  lead(price) OVER (PARTITION BY unique_gameid ORDER BY start_date) AS np
           FROM ({SILVER_PRICES}))
SELECT unique_gameid, console, start_date, price, previous_price,
       CASE WHEN price = 0 THEN 1.0 ELSE 1 - CAST(price AS DOUBLE) / CAST(previous_price AS DOUBLE) END AS depth,
       CAST(end_date - start_date + 1 AS INTEGER) AS days,
       CASE WHEN np IS NOT NULL THEN np >= previous_price END AS recovered
FROM w WHERE price < previous_price
"""

GAME_PRICE_INDEX = f"""
WITH RECURSIVE r AS ({SILVER_PRICES}),
last AS (SELECT console, {MONTH.format('max(start_date)')} AS last_month FROM r GROUP BY ALL),
days AS (SELECT console, CAST(unnest(generate_series(
             (SELECT date_trunc('month', min(start_date)) FROM r), last_month, INTERVAL 1 MONTH)) AS DATE) AS month FROM last),
p AS (SELECT d.console, d.month, r.unique_gameid, r.price FROM days d JOIN r
      ON r.console = d.console AND r.start_date <= d.month AND (r.end_date IS NULL OR r.end_date >= d.month)),
m AS (SELECT d.console, d.month, count(b.price) AS games, CAST(sum(a.price) FILTER (b.price IS NOT NULL) AS DOUBLE) AS now_sum,
             CAST(sum(b.price) AS DOUBLE) AS before_sum
      FROM days d LEFT JOIN p a ON a.console = d.console AND a.month = d.month
      LEFT JOIN p b ON b.unique_gameid = a.unique_gameid AND b.console = a.console AND b.month = a.month - INTERVAL 1 MONTH
      WHERE d.month >= (SELECT min(month) FROM p WHERE p.console = d.console) GROUP BY ALL),
i AS (SELECT console, month, games, CAST(100 AS DOUBLE) AS price_index FROM m
      WHERE month = (SELECT min(month) FROM p WHERE p.console = m.console)
      UNION ALL
      SELECT m.console, m.month, m.games, CASE WHEN m.before_sum > 0 THEN i.price_index * m.now_sum / m.before_sum ELSE i.price_index END
      FROM i JOIN m ON m.console = i.console AND m.month = i.month + INTERVAL 1 MONTH)
SELECT * FROM i
"""

CURRENT_PRICE_CATALOG = CATALOG

LIBRARY_VALUE = f"""
WITH cur AS ({CURRENT_LIBRARIES}), own AS ({OWNED}), cat AS ({CATALOG})
SELECT c.console, c.playerid, count(DISTINCT o.gameid) AS owned_games, count(cat.price) AS priced_games,
       CAST(coalesce(sum(cat.price), 0) AS DECIMAL(22,2)) AS library_value
FROM cur c LEFT JOIN own o ON o.console = c.console AND o.playerid = c.playerid
LEFT JOIN cat ON cat.console = o.console AND cat.gameid = o.gameid
GROUP BY c.console, c.playerid
"""

LIBRARY_SIZE_HISTOGRAM = f"""
WITH cur AS ({CURRENT_LIBRARIES}),
s AS (SELECT console, len(list_distinct(lib)) AS size FROM cur),
b AS (SELECT console, size,
             CASE WHEN size >= 1000 THEN 1000 WHEN size >= 500 THEN 500 WHEN size >= 200 THEN 200
                  WHEN size >= 100 THEN 100 WHEN size >= 50 THEN 50 WHEN size >= 20 THEN 20
                  WHEN size >= 10 THEN 10 WHEN size >= 5 THEN 5 WHEN size >= 2 THEN 2
                  WHEN size >= 1 THEN 1 ELSE 0 END AS bucket FROM s)
SELECT console, CAST(bucket AS INTEGER) AS bucket, count(*) AS players, avg(size) AS avg_size FROM b GROUP BY ALL
"""

OWNED_NUMERIC = f"SELECT DISTINCT console, {whole_sql('playerid')} AS playerid, gameid FROM own"
PLAYED = f"""
SELECT console, playerid, gameid, count(*) AS unlocks, min(day) AS first_date
FROM ({TU}) WHERE playerid IS NOT NULL AND gameid IS NOT NULL GROUP BY ALL
"""

OWNED_NEVER_PLAYED = f"""
WITH cur AS ({CURRENT_LIBRARIES}), own AS ({OWNED}), o AS ({OWNED_NUMERIC}), p AS ({PLAYED})
SELECT o.console, o.playerid, o.gameid FROM o
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.console = o.console AND p.playerid = o.playerid AND p.gameid = o.gameid)
"""

UNLOCKS_WITHOUT_OWNERSHIP = f"""
WITH cur AS ({CURRENT_LIBRARIES}), own AS ({OWNED}), o AS ({OWNED_NUMERIC}), p AS ({PLAYED}),
pl AS (SELECT DISTINCT console, {whole_sql('playerid')} AS playerid FROM cur
       WHERE {whole_sql('playerid')} IS NOT NULL)
SELECT p.console, p.playerid, p.gameid, p.unlocks, p.first_date FROM p JOIN pl USING (console, playerid)
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.console = p.console AND o.playerid = p.playerid AND o.gameid = p.gameid)
"""

FREQUENT_PAIRS_CTE = f"""
cur AS ({CURRENT_LIBRARIES}), own AS ({OWNED}),
pc AS (SELECT console, count(*) AS P FROM cur GROUP BY ALL),
pairs AS (SELECT a.console, a.gameid AS game_a, b.gameid AS game_b, count(*) AS co FROM own a JOIN own b
          ON a.console = b.console AND a.playerid = b.playerid AND a.gameid < b.gameid GROUP BY ALL),
fp AS (SELECT pairs.console, game_a, game_b, co AS co_owners, co / pc.P AS support FROM pairs JOIN pc USING (console)
       WHERE co >= 2 AND co >= 0.01 * pc.P)
"""

FREQUENT_GAME_PAIRS = f"WITH {FREQUENT_PAIRS_CTE} SELECT * FROM fp"

OWNERSHIP_RULES = f"""
WITH {FREQUENT_PAIRS_CTE},
o AS (SELECT console, gameid, count(*) AS n FROM own GROUP BY ALL),
r AS (SELECT console, game_a AS antecedent, game_b AS consequent, co_owners FROM fp
      UNION ALL SELECT console, game_b, game_a, co_owners FROM fp)
SELECT r.console, r.antecedent, r.consequent, r.co_owners / pc.P AS support, r.co_owners / oa.n AS confidence,
       (r.co_owners / oa.n) / (oc.n / pc.P) AS lift
FROM r JOIN o oa ON oa.console = r.console AND oa.gameid = r.antecedent
JOIN o oc ON oc.console = r.console AND oc.gameid = r.consequent
JOIN pc ON pc.console = r.console
WHERE r.co_owners / oa.n >= 0.2
"""

# Raw columns of each feed, as delivered.
FEED_COLUMNS = {
    "games": ["gameid", "title", "platform", "release_date", "developers", "publishers", "genres",
              "supported_languages"],
    "achievements": ["achievementid", "gameid", "title", "description", "rarity"],
    "unlocks": ["playerid", "achievementid", "date_acquired"],
    "players": ["playerid", "nickname", "country"],
    "price_quotes": ["gameid", "usd", "date_acquired"],
    "libraries": ["playerid", "library"],
}
FEED_KEYS = {
    "games": ["gameid"],
    "achievements": ["achievementid"],
    "unlocks": ["playerid", "achievementid"],
    "players": ["playerid"],
    "price_quotes": ["gameid", "date_acquired"],
    "libraries": ["playerid"],
}


def _feed_quality_sql(feed: str) -> str:
    keys = FEED_KEYS[feed]
    has_key = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{feed}' AS feed, tot.source, tot.rows, dr.distinct_rows, tot.null_keys,
       coalesce(ks.keys, 0) AS keys, coalesce(ks.conflicting_keys, 0) AS conflicting_keys
FROM (SELECT source, count(*) AS rows, sum(CASE WHEN {has_key} THEN 0 ELSE 1 END) AS null_keys
      FROM {feed} GROUP BY source) tot
JOIN (SELECT source, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {feed}) GROUP BY source) dr
  USING (source)
LEFT JOIN (SELECT source, count(*) AS keys, sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS conflicting_keys
           FROM (SELECT source, {key_list}, count(*) AS n FROM (SELECT DISTINCT * FROM {feed})
                 WHERE {has_key} GROUP BY ALL) GROUP BY source) ks USING (source)
"""


FEED_QUALITY_REPORT = " UNION ALL ".join(_feed_quality_sql(f) for f in FEED_COLUMNS)

SCHEMA_DRIFT_REPORT = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, source, '{c}' AS column_name, count({c}) AS non_null, count({c}) > 0 AS present "
    f"FROM {feed} GROUP BY source"
    for feed, cols in FEED_COLUMNS.items()
    for c in cols
)


def _ri_sql(name: str, refs: str, targets: str) -> str:
    return (
        f"SELECT '{name}' AS check_name, r.source, count(*) AS checked, "
        f"sum(CASE WHEN NOT EXISTS (SELECT 1 FROM ({targets}) t WHERE t.source = r.source AND t.v = r.v) "
        f"THEN 1 ELSE 0 END) AS orphans FROM ({refs}) r GROUP BY r.source"
    )


def _num_refs(table: str, column: str) -> str:
    return f"SELECT source, {whole_sql(column)} AS v FROM {table} WHERE {column} IS NOT NULL"


def _num_targets(table: str, column: str) -> str:
    return f"SELECT DISTINCT source, {whole_sql(column)} AS v FROM {table} WHERE {whole_sql(column)} IS NOT NULL"


REFERENTIAL_INTEGRITY_REPORT = " UNION ALL ".join(
    [
        _ri_sql("unlock_player", _num_refs("unlocks", "playerid"), _num_targets("players", "playerid")),
        _ri_sql(
            "unlock_achievement",
            "SELECT source, achievementid AS v FROM unlocks WHERE achievementid IS NOT NULL",
            "SELECT DISTINCT source, achievementid AS v FROM achievements WHERE achievementid IS NOT NULL",
        ),
        _ri_sql("achievement_game", _num_refs("achievements", "gameid"), _num_targets("games", "gameid")),
        _ri_sql("price_game", _num_refs("price_quotes", "gameid"), _num_targets("games", "gameid")),
        _ri_sql("library_player", _num_refs("libraries", "playerid"), _num_targets("players", "playerid")),
        _ri_sql(
            "library_game",
            f"SELECT source, unnest({id_list_sql('library')}) AS v FROM libraries",
            _num_targets("games", "gameid"),
        ),
    ]
)

UNLOCK_QUARANTINE = f"""
WITH u AS (SELECT *, row_number() OVER () AS pos FROM unlocks),
f AS (SELECT *, min(pos) OVER (PARTITION BY source, playerid, achievementid, date_acquired) AS first_pos FROM u),
ka AS (SELECT DISTINCT source, achievementid FROM achievements),
kp AS (SELECT DISTINCT source, {whole_sql('playerid')} AS p FROM players WHERE {whole_sql('playerid')} IS NOT NULL),
r AS (SELECT f.*, CASE
        WHEN playerid IS NULL THEN 'null_player'
        WHEN {whole_sql('playerid')} IS NULL THEN 'bad_player'
        WHEN {day_sql('date_acquired')} IS NULL THEN 'bad_date'
        WHEN NOT EXISTS (SELECT 1 FROM ka WHERE ka.source = f.source AND ka.achievementid = f.achievementid)
          THEN 'unknown_achievement'
        WHEN NOT EXISTS (SELECT 1 FROM kp WHERE kp.source = f.source AND kp.p = {whole_sql('f.playerid')})
          THEN 'unknown_player'
        WHEN pos > first_pos THEN 'duplicate' END AS reason FROM f)
SELECT source, playerid, achievementid, date_acquired, reason FROM r WHERE reason IS NOT NULL
"""

ACHIEVEMENT_UNLOCK_VELOCITY = f"""
WITH a AS (SELECT console, playerid, game, achievementid, min(day) AS day FROM ({TU})
           WHERE playerid IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
d AS (SELECT *, day - min(day) OVER (PARTITION BY console, playerid, game) AS days FROM a)
SELECT console, achievementid, count(*) AS players, CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days,
       CAST(list_sort(list(days))[CAST(ceil(count(*) * 9 / 10) AS INTEGER)] AS INTEGER) AS p90_days
FROM d GROUP BY ALL
"""

SALE_RESPONSE = f"""
WITH s AS (SELECT *, {whole_sql("left(unique_gameid, length(unique_gameid) - length(console) - 1)")} AS gameid
           FROM ({SALE_EPISODES}) WHERE days IS NOT NULL),
j AS (SELECT console, gameid, playerid, min(day) AS day FROM ({TU})
      WHERE playerid IS NOT NULL AND gameid IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT s.unique_gameid, s.console, s.start_date, s.days, s.depth,
       count(*) FILTER (j.day < s.start_date) AS joined_before, count(*) FILTER (j.day >= s.start_date) AS joined_during
FROM s LEFT JOIN j ON j.console = s.console AND j.gameid = s.gameid
     AND j.day >= s.start_date - s.days AND j.day < s.start_date + s.days
GROUP BY ALL
"""

PRICE_AT_UNLOCK_DISTRIBUTION = f"""
WITH t AS ({TUD}), pr AS ({SILVER_PRICES}), top AS (SELECT console, gameid, max(price) AS regular FROM pr GROUP BY ALL),
j AS (SELECT t.console, t.day, pr.price, top.regular FROM t LEFT JOIN pr
      ON pr.console = t.console AND pr.gameid = t.gameid AND pr.start_date <= t.day
         AND (pr.end_date IS NULL OR t.day <= pr.end_date)
      LEFT JOIN top ON top.console = t.console AND top.gameid = t.gameid
      WHERE t.day IS NOT NULL)
SELECT console, {MONTH.format('day')} AS month, count(*) AS unlocks, count(*) FILTER (price = regular) AS at_regular,
       count(*) FILTER (price < regular) AS at_sale, count(*) FILTER (price IS NULL) AS unpriced
FROM j GROUP BY ALL
"""

NEXT_GAME_FLOW = f"""
WITH s AS (SELECT console, playerid, game, min(ts) AS ts FROM ({TU}) WHERE playerid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
n AS (SELECT console, game AS from_gameid, lead(game) OVER (PARTITION BY console, playerid ORDER BY ts, game) AS to_gameid FROM s),
a AS (SELECT console, from_gameid, count(*) AS started FROM n GROUP BY ALL)
SELECT n.console, n.from_gameid, n.to_gameid, count(*) AS players, count(*) / a.started AS share
FROM n JOIN a ON a.console = n.console AND a.from_gameid = n.from_gameid
WHERE n.to_gameid IS NOT NULL GROUP BY n.console, n.from_gameid, n.to_gameid, a.started
"""
