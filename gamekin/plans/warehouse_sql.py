"""What the SQL loads must return, as DuckDB SQL."""

from gamekin.plans.model_sql import SPECIAL_TAGS

SQL_SOURCE_GAMES = """
SELECT walletgameid, if(providername = 'Nyx', 'NyxCasino', providername) AS providernames,
       games.classification, count(*) AS n_rows
FROM game_tags JOIN games USING (walletgameid)
WHERE contains(games.channel, 'Desktop') AND walletgameid <> 0 AND games.classification <> ''
GROUP BY ALL"""

SQL_SOURCE_TAGS = f"""
SELECT tagname, walletgameid, count(*) AS n_rows FROM game_tags
WHERE contains(channel, 'Desktop') AND (tagname = 'Minigame' OR tagname IN {SPECIAL_TAGS})
GROUP BY ALL"""
