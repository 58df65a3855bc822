"""Example catalogue of a dozen synthetic games, whose expected weights and distances were computed without Spark."""

from gamekin.sources.catalogue import Catalogue
from tests.support import source

TAGS = [
    (1, "Massive Symbols", "Slots", "Desktop"),
    (1, "Cascade", "Slots", "Desktop"),
    (2, "Massive Symbols", "Slots", "Desktop,Mobile"),
    (2, "Cascade", "Slots", "Desktop,Mobile"),
    (3, "Cascade", "Slots", "Desktop"),
    (4, "Free spins", "Slots", "Desktop"),
    (5, "Free spins", "Slots", "Desktop"),
    (6, "Minigame", "Slots", "Desktop"),
    (7, "Minigame", "Slots", "Desktop,Mobile"),
    (8, "", "Slots", "Desktop"),
    (9, "Cascade", "", "Desktop"),
    (-1, "Cascade", "Slots", "Desktop"),
    (10, "Cascade", "Slots", "Mobile"),
    (11, None, "Slots", "Desktop"),
]
GAMES = [
    (1, 101, "Nyx", "Slots", "Desktop"),
    (2, 102, "NyxCasino", "Slots", "Desktop,Mobile"),
    (3, 103, "North", "Slots", "Desktop"),
    (3, 1030, "North", "Slots", "Mobile"),
    (4, 104, "North", "Slots", "Desktop"),
    (6, 106, "South", "Slots", "Desktop"),
    (7, 107, "South", "Slots", "Desktop,Mobile"),
    (8, 108, "South", "Slots", "Desktop"),
    (12, 112, "South", "Table games", "Desktop"),
    (0, 100, "Nyx", "Slots", "Desktop"),
    (10, 110, "Nyx", "Slots", "Mobile"),
]


def build_example_catalogue(spark) -> Catalogue:
    return Catalogue(
        source(spark, "game_tags", "walletgameid tagname classification channel", TAGS),
        source(
            spark,
            "games",
            "walletgameid gameid providername classification channel",
            GAMES,
        ),
    )
