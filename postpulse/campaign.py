"""Default election campaign settings. Every job also accepts these values as arguments."""

from collections.abc import Sequence
from dataclasses import dataclass

from postpulse.functions.times import TimestampLike

# Two candidates to compare.
Pair = tuple[str, str]

# Keywords to match in post titles.
CANDIDATES = ("velmor", "drask")
POLICIES = ("economy", "healthcare", "education", "tax")

# The topic consumed by the single-topic scoring job.
FOLLOWED_KEYWORD = "drask"
FOLLOWED_COMMUNITY = "OstravalePolitics"

# All times are UTC.
REPORT_START = "2024-01-01 00:00:00"
CAMPAIGN_START = "2024-08-01 00:00:00"
CAMPAIGN_END = "2024-12-02 00:00:00"
VOTE_DAY = "2024-11-05"

# Train/test cutoff: models train on posts created before this time and are tested on the rest.
TRAINING_END = "2024-11-01 00:00:00"


class CampaignError(ValueError):
    """Raised when the campaign settings are invalid for a query."""


@dataclass(frozen=True)
class Campaign:
    """Campaign settings for the built-in queries. Keywords are case-insensitive."""

    candidates: Sequence[str] = CANDIDATES
    policies: Sequence[str] = POLICIES
    followed: tuple[str, str] = (FOLLOWED_KEYWORD, FOLLOWED_COMMUNITY)
    report_start: TimestampLike = REPORT_START
    start: TimestampLike = CAMPAIGN_START
    vote_day: TimestampLike = VOTE_DAY
    end: TimestampLike = CAMPAIGN_END
    training_end: TimestampLike = TRAINING_END

    def __post_init__(self) -> None:
        for name in ("candidates", "policies"):
            keywords = dict.fromkeys(keyword.lower() for keyword in getattr(self, name))
            object.__setattr__(self, name, tuple(keywords))

    @property
    def pair(self) -> Pair:
        """The candidate pair, for reports that compare exactly two candidates."""
        if len(self.candidates) != 2:
            raise CampaignError("this query compares exactly two candidates")
        return self.candidates[0], self.candidates[1]


ELECTION = Campaign()
