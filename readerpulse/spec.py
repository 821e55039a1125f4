"""Run specification: the caller-supplied rule tables every engagement job shares.

Nothing here reads the clock or the data. A `RunSpec` is frozen so that one
value can be passed through a whole run and reused for a backfill.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The product names the engagement jobs accept, compared after lower-casing
# (white space is not trimmed, so a trailing space makes a name unknown).
KNOWN_PRODUCTS: tuple[str, ...] = (
    "Brackwater Web",
    "Brackwater Sunday Web",
    "Brackwater iPhone App",
    "Brackwater iPhone App - Irish Edition",
    "Brackwater Android App",
    "Brackwater Android App - Irish Edition",
    "Brackwater Android Tablet App",
    "Brackwater iPad App",
    "Brackwater Kindle App",
    "Brackwater Sport iOS App",
    "Brackwater Sport Android App",
    "Brackwater Puzzles",
    "Brackwater Sunday Puzzles",
    "Brackwater Member+",
    "Brackwater Help Site",
    "Brackwater Ireland Web",
)

# Products whose reads always count in one section, whatever the article:
# lower-cased product name -> final section.
SECTION_OVERRIDES: tuple[tuple[str, str], ...] = (
    ("brackwater puzzles", "Puzzles"),
    ("brackwater sunday puzzles", "Puzzles"),
    ("brackwater member+", "Member+"),
)

# Editorial section patterns in match order. Each is tested as a substring of
# the lower-cased section text and the first hit wins; 'front' is a web-only
# alias of News.
SECTION_PATTERNS: tuple[str, ...] = (
    "news", "front", "business", "life", "mindgames", "opinion", "sport",
    "comment", "arts", "culture", "driving", "home", "magazine", "money",
    "news review", "puzzles", "register", "saturday review", "style",
    "the game", "member+", "part2", "weekend", "world", "travel", "scotland",
    "ireland", "law",
)
WEB_ONLY_PATTERNS: frozenset[str] = frozenset({"front"})
PATTERN_ALIASES: dict[str, str] = {"front": "News"}
OTHER_SECTION = "Other"

# Wide column names that differ from '{label}_articles'.
SECTION_COLUMN_ALIASES: dict[str, str] = {
    "Business": "Biz_articles",
    "Mindgames": "MG_articles",
    "Saturday_review": "Sat_review_articles",
    "Member+": "Memberplus_articles",
}
# Section columns that the published section history names differently.
PUBLISHED_SECTION_COLUMNS: dict[str, str] = {
    "News_review_articles": "News_review",
    "Sat_review_articles": "Sat_review",
    "The_game_articles": "The_game",
}


def section_label(pattern: str) -> str:
    """'saturday review' -> 'Saturday_review'; aliases such as front -> News."""
    if pattern in PATTERN_ALIASES:
        return PATTERN_ALIASES[pattern]
    return (pattern[:1].upper() + pattern[1:]).replace(" ", "_")


def section_labels() -> tuple[str, ...]:
    """The 28 final sections in published order (patterns without aliases, then Other)."""
    labels = [section_label(p) for p in SECTION_PATTERNS if p not in PATTERN_ALIASES]
    return tuple(labels) + (OTHER_SECTION,)


def section_column(label: str) -> str:
    return SECTION_COLUMN_ALIASES.get(label, f"{label}_articles")


@dataclass(frozen=True)
class Horizon:
    """A look-back of `weeks` whole weeks ending at the run's last full week.

    Weekly rows with week offset 14 .. 7*(weeks+1) belong to it. `weekend_days`
    and `weekday_days` are the coverage denominators (the 12-week ones are for
    13 weeks, a deliberate definition).
    """

    weeks: int
    weekend_days: int
    weekday_days: int

    @property
    def label(self) -> str:
        return f"Recent {self.weeks} week usage"

    @property
    def max_offset(self) -> int:
        return 7 * (self.weeks + 1)


HORIZONS: tuple[Horizon, ...] = (
    Horizon(1, 2, 5),
    Horizon(2, 4, 10),
    Horizon(4, 8, 20),
    Horizon(12, 26, 65),
)
ALL_HORIZON_LABEL = "All"
WEEKLY_LABEL = "Past 12 weeks usage"
ALL_MEMBER = "All"
NO_USAGE = "No usage"


@dataclass(frozen=True)
class Metric:
    """A banded metric: long-form name, horizon-usage column, wide prefix."""

    name: str
    source: str
    prefix: str


# The 15 banded metrics, in the order of the published engagement table.
METRICS: tuple[Metric, ...] = (
    Metric("Active Days", "active_days", "act_days"),
    Metric("Weekend", "weekend", "weekend"),
    Metric("Weekend_pct", "weekend_pct", "weekend_pct"),
    Metric("Weekday", "weekday", "weekday"),
    Metric("Weekday_pct", "weekday_pct", "weekday_pct"),
    Metric("Events", "events", "Events"),
    Metric("Views", "views", "Views"),
    Metric("Dwell_time", "dwell_mins", "Dwell_time"),
    Metric("Search Views", "views_from_search", "Search_Views"),
    Metric("Comments", "comments", "Comments"),
    Metric("Shares", "shares", "Shares"),
    Metric("Video Starts", "video_starts", "Video_Starts"),
    Metric("Video Completes", "video_completes", "Video_Completes"),
    Metric("Favourite Adds", "favourite_adds", "Favourite_Adds"),
    Metric("Favourite Removes", "favourite_removes", "Favourite_Removes"),
)

# Order of the value/band pairs in the wide metrics table.
WIDE_ORDER: tuple[str, ...] = (
    "act_days", "weekend", "weekday", "weekend_pct", "weekday_pct", "Events",
    "Views", "Dwell_time", "Search_Views", "Comments", "Shares", "Video_Starts",
    "Video_Completes", "Favourite_Adds", "Favourite_Removes",
)

BAND_LOW, BAND_MEDIUM, BAND_HIGH = "1 - Low", "2 - Medium", "3 - High"

# Account eligibility.
ELIGIBLE_PACK_PREFIXES: tuple[str, ...] = ("MP", "TI")
ELIGIBLE_PACK_TYPES: tuple[str, ...] = ("Digital", "Digi-Print", "Print")
ACTIVE_STATUS = "Active"
KNOWN_STATUSES: tuple[str, ...] = ("Active", "Cancelled", "Lapsed", "Pending")
DIGITAL_PACK_TYPES: tuple[str, ...] = ("Digital", "Digi-Print")


@dataclass(frozen=True)
class RunSpec:
    """Everything a run needs besides its inputs.

    `as_of` is the run date; every window is derived from it. The option
    fields switch to alternative definitions: `all_dwell=False` leaves the
    all-products rows without dwell, `all_label` renames the 'All' outcome
    horizon, `section_offset='day'` ages section rows by day instead of by
    week, `drop_unanchored=True` zeroes Weekend and World counts on days
    without a News read. `loaded_before` leaves out hits that arrived on that
    day or later, which gives a run as it was on its day.
    """

    as_of: dt.date
    products: tuple[str, ...] = KNOWN_PRODUCTS
    horizons: tuple[Horizon, ...] = HORIZONS
    metrics: tuple[Metric, ...] = METRICS
    low_cut: float = 0.33
    high_cut: float = 0.66
    window_start_days: int = 91
    window_end_days: int = 8
    web_catalogue_start_days: int = 150
    section_overrides: tuple[tuple[str, str], ...] = SECTION_OVERRIDES
    section_patterns: tuple[str, ...] = SECTION_PATTERNS
    all_dwell: bool = True
    all_label: str = ALL_HORIZON_LABEL
    section_offset: str = "week"
    drop_unanchored: bool = False
    loaded_before: dt.date | None = None

    @property
    def window(self) -> tuple[dt.date, dt.date]:
        return (self.as_of - dt.timedelta(days=self.window_start_days),
                self.as_of - dt.timedelta(days=self.window_end_days))

    @property
    def whole_weeks(self) -> bool:
        """Whether the window runs from a Monday to a Sunday."""
        lo, hi = self.window
        return lo.weekday() == 0 and hi.weekday() == 6

    @property
    def lower_products(self) -> tuple[str, ...]:
        return tuple(p.lower() for p in self.products)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
