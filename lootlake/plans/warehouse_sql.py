"""Reference SQL (DuckDB dialect) for the silver and gold relations.

Each constant states, over the feed tables registered as views under their
own names, what the matching function of `lootlake.plans.warehouse` returns.
They are written independently of the Spark plans (plain global window
functions and joins) and serve as test oracles on small data.
"""

from __future__ import annotations

ID_PATTERN = "^[0-9]+_[0-9]+$"
ANY_SUFFIX_ID_PATTERN = "^[0-9]+_[A-Za-z0-9]+$"
QUOTED_ITEM = r"""'[^'\\]*(?:\\.[^'\\]*)*'|"[^"\\]*(?:\\.[^"\\]*)*\""""


def day_sql(t: str) -> str:
    """Date that text `t` starts with (valid YYYY-MM-DD), else NULL."""
    return (
        f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def time_sql(t: str) -> str:
    """Zone-less timestamp from `YYYY-MM-DD HH:MM:SS`, `YYYY-MM-DDTHH:MM:SSZ` or `YYYY-MM-DD`."""
    d = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    h = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
    return (
        f"(CASE WHEN regexp_matches({t}, '^{d} {h}$') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_matches({t}, '^{d}T{h}Z$') THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%SZ') "
        f"WHEN regexp_matches({t}, '^{d}$') THEN try_strptime({t}, '%Y-%m-%d') END)"
    )


def whole_sql(t: str) -> str:
    """BIGINT from digits after trimming spaces, else NULL."""
    return f"(CASE WHEN regexp_matches(trim({t}, ' '), '^[0-9]+$') THEN TRY_CAST(trim({t}, ' ') AS BIGINT) END)"


def money_sql(t: str) -> str:
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({t} AS DECIMAL(12,2)) END)"


def quoted_list_sql(t: str) -> str:
    pattern = QUOTED_ITEM.replace("'", "''")
    return (
        f"(CASE WHEN {t} IS NULL THEN ['N/A'] ELSE "
        f"list_transform(regexp_extract_all({t}, '{pattern}'), lambda x: substr(x, 2, length(x) - 2)) END)"
    )


def lossy_list_sql(t: str) -> str:
    return (
        f"(CASE WHEN {t} IS NULL THEN ['N/A'] ELSE list_filter(string_split("
        f"regexp_replace({t}, '[\\[\\]''\" ]', '', 'g'), ','), lambda x: x <> '') END)"
    )


def strip_quotes_sql(t: str) -> str:
    return f"trim(regexp_replace(regexp_replace({t}, '^\"', ''), '\"$', ''), ' ')"


def id_list_sql(t: str) -> str:
    inner = f"regexp_replace(regexp_replace({t}, '^\\s*\\[', ''), '\\]\\s*$', '')"
    return (
        f"(CASE WHEN {t} IS NOT NULL THEN list_filter(list_transform(string_split({inner}, ','), "
        f"lambda x: {whole_sql('x')}), lambda x: x IS NOT NULL) END)"
    )


def games_sql(list_sql=quoted_list_sql, source: str = "games") -> str:
    lists = ", ".join(
        f"{list_sql(c)} AS {c}" for c in ("developers", "publishers", "genres", "supported_languages")
    )
    return (
        "SELECT concat_ws('-', gameid, source) AS unique_gameid, gameid, title, source AS platform, "
        "CASE WHEN starts_with(platform, 'PS') THEN platform ELSE 'N/A' END AS subplatform, "
        f"{day_sql('release_date')} AS release_date, {lists} "
        f"FROM {source} WHERE title IS NOT NULL"
    )


def achievements_sql(pattern: str = ID_PATTERN) -> str:
    return (
        "SELECT concat_ws('-', achievementid, source) AS unique_achievementid, achievementid, gameid, "
        f"coalesce({strip_quotes_sql('title')}, 'N/A') AS title, "
        f"coalesce({strip_quotes_sql('description')}, 'N/A') AS description, source AS console "
        f"FROM achievements WHERE regexp_matches(achievementid, '{pattern}') AND gameid IS NOT NULL"
    )


SILVER_PLAYERS = (
    "SELECT concat_ws('-', playerid, source) AS unique_playerid, playerid, "
    "trim(coalesce(nickname, 'N/A'), ' ') AS nickname, trim(coalesce(country, 'N/A'), ' ') AS country, "
    "source AS console FROM players"
)

SILVER_LIBRARIES = (
    f"WITH p AS (SELECT *, {id_list_sql('library')} AS lib FROM libraries) "
    "SELECT concat_ws('-', playerid, source) AS unique_playerid, playerid, lib AS library, "
    "CAST(len(lib) AS INTEGER) AS no_purchased_games, source AS console FROM p"
)

SILVER_UNLOCKS = (
    "SELECT concat_ws('-', concat_ws('_', playerid, achievementid), source) AS unique_achievementid, "
    f"{whole_sql('playerid')} AS playerid, achievementid, {day_sql('date_acquired')} AS date_acquired, "
    "source AS console FROM unlocks"
)

SILVER_PRICES = f"""
WITH obs AS (
  SELECT source AS console, gameid, {money_sql('usd')} AS price, {day_sql('date_acquired')} AS day,
         {time_sql('date_acquired')} AS ts
  FROM price_quotes
), kept AS (
  SELECT console, gameid, price, day, coalesce(ts, CAST(day AS TIMESTAMP)) AS seen_at FROM obs
  WHERE price IS NOT NULL AND day IS NOT NULL
), one_per_day AS (
  SELECT *, row_number() OVER (PARTITION BY console, gameid, day ORDER BY seen_at DESC, price DESC) AS rn FROM kept
), days AS (
  SELECT console, gameid, day, price,
         lag(price) OVER (PARTITION BY console, gameid ORDER BY day) AS prev
  FROM one_per_day WHERE rn = 1
), starts AS (
  SELECT * FROM days WHERE prev IS NULL OR prev <> price
)
SELECT concat_ws('-', gameid, console) AS unique_gameid, {whole_sql('gameid')} AS gameid, console,
       price, 'USD' AS currency, day AS start_date,
       lead(day) OVER (PARTITION BY console, gameid ORDER BY day) - 1 AS end_date
FROM starts
"""

SILVER_GAMES = games_sql()
SILVER_GAMES_STRIP_LISTS = games_sql(lossy_list_sql)
SILVER_ACHIEVEMENTS = achievements_sql()
ACHIEVEMENTS_ANY_SUFFIX = achievements_sql(ANY_SUFFIX_ID_PATTERN)

GAMES_CURRENT_VERSION = (
    "WITH numbered AS (SELECT *, row_number() OVER () AS pos FROM games), "
    "latest AS (SELECT * EXCLUDE (pos, rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY source, gameid ORDER BY pos DESC) AS rn FROM numbered) WHERE rn = 1) "
    + games_sql(source="latest")
)

KEYED_GAMES = (
    f"SELECT row_number() OVER (ORDER BY unique_gameid, title, release_date NULLS FIRST, developers, "
    f"publishers, genres, supported_languages) AS game_key, * FROM ({SILVER_GAMES})"
)

DIM_GAMES = (
    f"SELECT game_key, {whole_sql('gameid')} AS gameid, title, platform AS console, "
    f"subplatform AS platform, release_date FROM ({KEYED_GAMES})"
)


def value_dim_sql(column: str, value: str, key: str) -> str:
    return (
        f"SELECT {value}, row_number() OVER (ORDER BY {value}) AS {key} FROM "
        f"(SELECT DISTINCT unnest({column}) AS {value} FROM ({SILVER_GAMES}))"
    )


def bridge_sql(column: str, value: str, key: str) -> str:
    return (
        f"WITH k AS ({KEYED_GAMES}), v AS ({value_dim_sql(column, value, key)}), "
        f"p AS (SELECT DISTINCT game_key, unnest({column}) AS {value} FROM k) "
        f"SELECT p.game_key, v.{key} FROM p JOIN v USING ({value})"
    )


DIM_GENRES = value_dim_sql("genres", "genre", "genres_key")
DIM_PUBLISHERS = value_dim_sql("publishers", "publisher_name", "publishers_key")
DIM_DEVELOPERS = value_dim_sql("developers", "developer_name", "developers_key")
DIM_LANGUAGES = value_dim_sql("supported_languages", "language", "languages_key")
BRIDGE_GAME_GENRES = bridge_sql("genres", "genre", "genres_key")
BRIDGE_GAME_PUBLISHERS = bridge_sql("publishers", "publisher_name", "publishers_key")
BRIDGE_GAME_DEVELOPERS = bridge_sql("developers", "developer_name", "developers_key")
BRIDGE_GAME_LANGUAGES = bridge_sql("supported_languages", "language", "languages_key")

GAMES_FLAT = f"""
WITH g AS ({DIM_GAMES}),
bp AS ({BRIDGE_GAME_PUBLISHERS}), dp AS ({DIM_PUBLISHERS}),
bd AS ({BRIDGE_GAME_DEVELOPERS}), dd AS ({DIM_DEVELOPERS}),
bg AS ({BRIDGE_GAME_GENRES}), dg AS ({DIM_GENRES}),
bl AS ({BRIDGE_GAME_LANGUAGES}), dl AS ({DIM_LANGUAGES})
SELECT g.*, dp.publisher_name, dd.developer_name, dg.genre, dl.language
FROM g
LEFT JOIN bp ON bp.game_key = g.game_key LEFT JOIN dp ON dp.publishers_key = bp.publishers_key
LEFT JOIN bd ON bd.game_key = g.game_key LEFT JOIN dd ON dd.developers_key = bd.developers_key
LEFT JOIN bg ON bg.game_key = g.game_key LEFT JOIN dg ON dg.genres_key = bg.genres_key
LEFT JOIN bl ON bl.game_key = g.game_key LEFT JOIN dl ON dl.languages_key = bl.languages_key
"""

DIM_PLAYERS = f"""
WITH p AS ({SILVER_PLAYERS}), l AS ({SILVER_LIBRARIES}),
j AS (
  SELECT p.unique_playerid, {whole_sql('p.playerid')} AS playerid, p.nickname, p.country, p.console,
         CAST(coalesce(l.no_purchased_games, 0) AS INTEGER) AS total_owned_games
  FROM p LEFT JOIN l ON p.unique_playerid = l.unique_playerid
)
SELECT row_number() OVER (ORDER BY unique_playerid, nickname, country, total_owned_games) AS player_key,
       playerid, nickname, country, console, total_owned_games
FROM j
"""

DIM_PRICES = (
    "SELECT row_number() OVER (ORDER BY unique_gameid, start_date) AS price_key, gameid, console, price, "
    f"currency, start_date, end_date FROM ({SILVER_PRICES})"
)

DIM_ACHIEVEMENT = (
    "SELECT row_number() OVER (ORDER BY unique_achievementid, title, description, gameid) AS achievement_key, "
    f"achievementid, console, title, description FROM ({SILVER_ACHIEVEMENTS})"
)


def fact_sql(all_prices: bool = False, extra: str = "") -> str:
    if all_prices:
        price_join = "JOIN pr ON pr.console = n.console AND pr.gameid = n.gameid"
    else:
        price_join = (
            "LEFT JOIN pr ON pr.console = n.console AND pr.gameid = n.gameid "
            "AND pr.start_date <= n.date_acquired AND (pr.end_date IS NULL OR n.date_acquired <= pr.end_date)"
        )
    return f"""
WITH u AS ({SILVER_UNLOCKS}),
n AS (
  SELECT row_number() OVER (ORDER BY date_acquired NULLS FIRST, console, playerid NULLS FIRST, achievementid)
           AS fact_key,
         date_acquired, console, playerid, achievementid,
         {whole_sql("split_part(achievementid, '_', 1)")} AS gameid
  FROM u
),
dp AS ({DIM_PLAYERS}), dg AS ({DIM_GAMES}), da AS ({DIM_ACHIEVEMENT}), pr AS ({DIM_PRICES})
SELECT n.fact_key, n.date_acquired, n.console, dg.game_key, dp.player_key, pr.price_key,
       da.achievement_key{extra}
FROM n
JOIN dp ON dp.console = n.console AND dp.playerid = n.playerid
JOIN dg ON dg.console = n.console AND dg.gameid = n.gameid
JOIN da ON da.console = n.console AND da.achievementid = n.achievementid
{price_join}
"""


FACT_ACHIEVEMENT = fact_sql()
FACT_ACHIEVEMENT_ALL_PRICES = fact_sql(all_prices=True)

CONSOLE_GENRE_SUMMARY = f"""
WITH f AS ({fact_sql(extra=", n.playerid, pr.price")}),
b AS ({BRIDGE_GAME_GENRES}), d AS ({DIM_GENRES})
SELECT f.console, d.genre, count(*) AS unlocks, count(DISTINCT f.playerid) AS players,
       CAST(coalesce(sum(f.price), 0) AS DECIMAL(22,2)) AS total_price
FROM f JOIN b ON b.game_key = f.game_key JOIN d ON d.genres_key = b.genres_key
GROUP BY f.console, d.genre
"""


def counts_sql(pairs: list[tuple[str, str]], layer: str | None = None) -> str:
    prefix = f"'{layer}' AS layer, " if layer else ""
    return " UNION ALL ".join(
        f"SELECT {prefix}'{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
        for name, sql in pairs
    )


SILVER_TABLE_SQL = [
    ("games_titles", SILVER_GAMES),
    ("achievements", SILVER_ACHIEVEMENTS),
    ("games_prices", SILVER_PRICES),
    ("achievements_history", SILVER_UNLOCKS),
    ("purchased_games", SILVER_LIBRARIES),
    ("players", SILVER_PLAYERS),
]
GOLD_TABLE_SQL = [
    ("dim_players", DIM_PLAYERS),
    ("dim_prices", DIM_PRICES),
    ("dim_achievement", DIM_ACHIEVEMENT),
    ("dim_games", DIM_GAMES),
    ("dim_publishers", DIM_PUBLISHERS),
    ("dim_genres", DIM_GENRES),
    ("dim_developers", DIM_DEVELOPERS),
    ("dim_supported_languages", DIM_LANGUAGES),
    ("bridge_game_publishers", BRIDGE_GAME_PUBLISHERS),
    ("bridge_game_genres", BRIDGE_GAME_GENRES),
    ("bridge_game_developers", BRIDGE_GAME_DEVELOPERS),
    ("bridge_game_supported_languages", BRIDGE_GAME_LANGUAGES),
    ("games_flat", GAMES_FLAT),
    ("fact_achievement", FACT_ACHIEVEMENT),
]
SILVER_LOAD = counts_sql(SILVER_TABLE_SQL)
GOLD_LOAD = counts_sql(GOLD_TABLE_SQL)

DIM_DATE = f"""
WITH d AS (
  SELECT date_acquired AS d FROM ({SILVER_UNLOCKS})
  UNION ALL SELECT start_date FROM ({SILVER_PRICES})
  UNION ALL SELECT end_date FROM ({SILVER_PRICES})
),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date,
       year(date) AS year, quarter(date) AS quarter, month(date) AS month, day(date) AS day_of_month,
       dayofweek(date) + 1 AS day_of_week, dayofweek(date) IN (0, 6) AS is_weekend
FROM cal
"""
