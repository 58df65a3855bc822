"""DuckDB SQL for the final result of the tagging delay stream."""

STREAM_TAGGING_DELAY = """
WITH written AS (
    SELECT DISTINCT changeid, gameid, walletgameid, changedat FROM game_changes
    WHERE changetype = 'upsert' AND gameid IS NOT NULL AND walletgameid NOT IN (0, -1)),
added AS (SELECT DISTINCT * FROM game_tag_changes WHERE changetype = 'add' AND tagname <> '')
SELECT written.*, count(added.changeid) AS n_adds, min(added.changedat) AS first_add_at
FROM written LEFT JOIN added
  ON added.walletgameid = written.walletgameid
 AND added.changedat BETWEEN written.changedat AND written.changedat + INTERVAL 24 HOURS
GROUP BY ALL"""
