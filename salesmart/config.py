"""Business constants and report parameters.

The value lists below are part of the reporting rules: reports order
axes by them, and quality checks flag values outside them.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Canonical device-group order of every report axis; unknown groups follow alphabetically.
GROUP_ORDER = (
    "Nova26", "Nova25", "Orbit17", "Orbit16", "Fold8", "Fold7",
    "Quark6", "Wide", "A17", "Folder2", "SIMonly", "Etc",
)
# Canonical subscription-type order (current spellings, then older ones).
SCRB_ORDER = ("NEW", "MNO_PORT", "MVNO_PORT", "UPGRADE", "UPG", "NEW_010", "MNP")
# Order in which the subscription selector lists its values.
SCRB_CHOICES = ("NEW", "MNO_PORT", "MVNO_PORT", "UPGRADE", "MNP", "UPG", "NEW_010")
# Known channel groups and contract types.
CHANNELS = ("Retail", "Wholesale", "Special", "Business")
AGREE_TYPES = ("Selective", "Subsidy", "None")

SIM_ONLY_GROUP = "SIMonly"
FALLBACK_GROUP = "Etc"
ALL = "__ALL__"
B2C = "__B2C__"     # retail HQs together

# Subscription selectors that stand for several stored spellings.
SCRB_ALIASES = {
    "MNP_ALL": ("MNO_PORT", "MVNO_PORT", "MNP"),
    "UPGRADE": ("UPGRADE", "UPG"),
}

# How alerts call the device groups; groups outside the list keep their code.
GROUP_LABELS = {g: f"{g} group" for g in GROUP_ORDER} | {
    "Etc": "Other", "A17": "A17/16 group", "Folder2": "Folder2"}

# Donor-carrier codes of network operators; other port-ins come from virtual operators.
MNO_DONORS = ("RV1", "RV2")

# Storage rules: bare capacity suffixes accepted without a unit, and the
# series patterns that rule them out or imply a default capacity.
BARE_STORAGE_SUFFIXES = ("64", "128", "256", "512", "1024", "2048")
BARE_SUFFIX_EXCLUDED_SERIES = ("%Orbit%",)
DEFAULT_STORAGE_SERIES = ("%Flip8%", "%Fold8%")
DEFAULT_STORAGE = "256"

# Foldable models, most specific first, with their display order.
MODEL_RULES = (("Ultra", "Ultra"), ("Flip", "Flip"), ("Fold", "Fold"))
MODEL_ORDER = ("Flip", "Fold", "Ultra")

# Alert thresholds (absolute percent / percentage points) and kept counts.
JUMP_LEVELS = ((15.0, "urgent"), (8.0, "warn"), (5.0, "info"))
SKEW_LEVELS = ((5.0, "urgent"), (3.0, "warn"), (1.5, "info"))
SKU_CONCENTRATION_INFO = 35.0
SKU_CONCENTRATION_WARN = 45.0
JUMP_KEEP = 6
SKEW_KEEP = 4
LEVEL_ORDER = ("urgent", "warn", "info")
CATEGORY_ORDER = ("sales", "hq", "sku", "group")

# Loads start at this month and cover at most this many months.
LOAD_FLOOR_YM = "202501"
LOAD_MONTHS = 13
DEFAULT_SINCE_YM = "202501"

OPERATING_DAY_THRESHOLD = 10

COMPARE_MODES = ("none", "prev_day", "prev_weekday", "prev_month", "prev_year", "custom")


@dataclass(frozen=True)
class Selectors:
    """Report selectors; ``None`` or ``'all'`` means no filter."""

    scrb: str | None = None
    channel: str | None = None
    agree: str | None = None
    b2c: bool = False


@dataclass(frozen=True)
class ReportParams:
    """One report request: period, selectors, comparison and thresholds."""

    start: str | None = None
    end: str | None = None
    selectors: Selectors = field(default_factory=Selectors)
    mode: str = "prev_day"
    custom_start: str | None = None
    custom_end: str | None = None
    threshold: int = OPERATING_DAY_THRESHOLD

    def with_period(self, start: str, end: str) -> "ReportParams":
        return replace(self, start=start, end=end)


@dataclass(frozen=True)
class SkuParams:
    """Drill-down request for one device group."""

    group: str = "Nova26"
    start: str = "20260801"
    end: str = "20260831"
    selectors: Selectors = field(default_factory=Selectors)
    hq: str | None = None
    mode: str = "prev_day"
    custom_start: str | None = None
    custom_end: str | None = None
    threshold: int = OPERATING_DAY_THRESHOLD
