"""Business rules for the recommendation jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from gamekin.functions.distances import SearchConfig

DESKTOP, MOBILE = "Desktop", "Mobile"

# Sentinel game IDs for tags with no matching game and for non-game listings.
UNMATCHED_ID = -1
NOT_A_GAME_ID = 0

# Number of recommendations the site displays per game.
DISPLAYED_NEIGHBOURS = 10


@dataclass(frozen=True)
class Rules:
    """Rules for feature extraction, similarity and publishing. Defaults match production.

    Attributes:
        channels: Channels to process. Weights and neighbour lists are computed per channel from
            rows whose `channel` column contains its name.
        neighbours: Maximum number of neighbours per game.
        special_tags: Game mechanics that players look for. Pairs sharing one receive the bonus.
        bonus: Amount subtracted from the distance between two games that share a special tag.
        additive_bonus: Apply the bonus per shared special tag instead of once per pair.
        excluded_tag: Tag that excludes a game from recommendations when the tag row's channel is
            an exact match.
        provider_renames: Provider aliases mapped to canonical names before terms are counted.
        exclude_on_shared_channels: Also apply the excluded tag on multi-channel rows, such as
            'Desktop,Mobile'.
        unclassified_markers: Also apply special and excluded tags on rows with no classification.
        tagged_only: Exclude untagged games from the term statistics.
        listed_only: Recommend only games that have a listing.
        recommend_unmatched: Treat `UNMATCHED_ID` as a regular game ID.
        one_listing: Publish one listing per game and deduplicate customer groups.
    """

    channels: tuple[str, ...] = (DESKTOP, MOBILE)
    neighbours: int = 50
    special_tags: tuple[str, ...] = (
        "Massive Symbols",
        "Cascade",
        "Colossal Reels",
        "Reel control",
    )
    bonus: float = 3.0
    additive_bonus: bool = False
    excluded_tag: str = "Minigame"
    provider_renames: Mapping[str, str] = field(
        default_factory=lambda: {"Nyx": "NyxCasino"}
    )
    exclude_on_shared_channels: bool = False
    unclassified_markers: bool = False
    tagged_only: bool = False
    listed_only: bool = False
    recommend_unmatched: bool = False
    one_listing: bool = False

    def __post_init__(self) -> None:
        if not self.channels or not all(self.channels):
            raise ValueError("name at least one channel, and no empty one")
        for names in (self.channels, self.special_tags):
            if len(set(names)) < len(names):
                raise ValueError(f"a name is repeated in {names}")

    @property
    def search(self) -> SearchConfig:
        """The nearest-neighbour search configuration for these rules."""
        return SearchConfig(
            self.neighbours, bonus=self.bonus, additive=self.additive_bonus
        )


PRODUCTION = Rules()
STRICT = Rules(
    exclude_on_shared_channels=True,
    tagged_only=True,
    listed_only=True,
    one_listing=True,
)
TRIAL = Rules(
    channels=(DESKTOP,),
    neighbours=20,
    additive_bonus=True,
    unclassified_markers=True,
    recommend_unmatched=True,
)
