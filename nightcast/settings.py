"""Pipeline settings. Functions use them as default arguments, so callers can override them."""

from dataclasses import dataclass
from datetime import date

# The organizations that are modelled and forecast: the three with the most locations.
COHORT_ORGANIZATION_IDS = (1, 15, 6)

# First year of the feed. The publisher moves each completed year into an archive named after that year.
FIRST_YEAR = 2021

HORIZON_NIGHTS = 5
NIGHTS_PER_WEEK = 7
LOCAL_TIMEZONE = "America/New_York"

# Model search settings.
NUM_FOLDS = 5
SEED = 123
MAX_MODELS = 10
SECONDS_PER_MODEL = 300


@dataclass(frozen=True)
class ModelingWindow:
    """Time-based split: train on ``start`` through ``cut`` and test on the later nights through ``end``."""

    start: date
    cut: date
    end: date

    def __post_init__(self) -> None:
        if not self.start <= self.cut <= self.end:
            raise ValueError(f"the cut date must lie within the window: {self}")


MODELING_WINDOW = ModelingWindow(
    start=date(2022, 10, 1), cut=date(2023, 6, 30), end=date(2023, 9, 30)
)
