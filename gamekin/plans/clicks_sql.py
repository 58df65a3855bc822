"""DuckDB reference query for the click-through rate report."""

from gamekin.plans.features_sql import DAMPED_STATISTICS
from gamekin.plans.model_sql import (
    CANDIDATES,
    CHANNELS,
    LABELS,
    SNAPSHOTS,
    pair_distances_cte,
    term_statistics,
    weights_cte,
)
from gamekin.plans.plays_sql import LISTING_GAMES


def _click_rates_sql(weighting: str, statistics: str) -> str:
    return f"""(
WITH {CHANNELS}, {SNAPSHOTS}, {LABELS}, {term_statistics()}, {DAMPED_STATISTICS},
{weights_cte(statistics)}, {CANDIDATES}, {pair_distances_cte()}, {LISTING_GAMES},
shown AS (
    SELECT devicetype, a.walletgameid AS game1, b.walletgameid AS game2, rn,
           EXISTS (FROM game_plays p WHERE p.impressionid = i.impressionid) AS clicked
    FROM (SELECT DISTINCT * FROM list_impressions) i
    LEFT JOIN listing_games a ON g1 = a.gameid LEFT JOIN listing_games b ON g2 = b.gameid)
SELECT '{weighting}' AS weighting, devicetype, rn, (3 * floor(round(plain, 6) / 3))::INT AS band,
       shared > 0 AS special, count(*) AS n_shown, count(*) FILTER (clicked) AS n_clicked,
       count(*) FILTER (clicked) / count(*) AS click_rate
FROM shown LEFT JOIN pairs USING (devicetype, game1, game2) GROUP BY ALL)"""


LIST_CLICK_RATES = f'{_click_rates_sql("plain", "stats")} UNION ALL {_click_rates_sql("damped", "damped")}'
