"""Default run settings for queries."""

from datetime import date

from quotelens.settings import ColorRules, Settings

STANDARD = Settings(
    as_of=date(2024, 1, 30),
    lag_days=3,
    keep=3,
    batch="EOD",
    sectors=("2.0_Mezz", "2.0_Senior"),
    date_style="EU",
    color=ColorRules(tainted=("DLR1", "DLR2"), blocked=("DLR9",)),
)
