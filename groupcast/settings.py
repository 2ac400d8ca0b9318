"""Run parameters of a renewal forecast and the column names the jobs rely on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# The ten columns that together name one renewal series, in sort order.
KEY_COLS = [
    "PnL_Group",
    "PnL_Category",
    "PnL_Line",
    "PnL_Subline",
    "Product_Period",
    "Expirations",
    "NumberOfPeriods",
    "Company",
    "Customer_Type",
    "finregion_2016",
]
MONTH = "Renewal_Month"

# Label of a forecaster, and the fitted forecasters in tie-break order.
FITTED_MODELS = ["ARIMA", "Prophet", "Theta"]
STANDIN_MODELS = ["drift", "last", "mean"]


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one budget-case forecast.

    ``cutoff`` is the first month excluded from history; ``horizon`` the
    number of forecast months after the last observed month;
    ``valid_months`` the holdout length used to score forecasters;
    ``min_length`` the filled length a series needs to be modelled;
    ``lookback`` the trailing window of the fallback mean.
    """

    cutoff: dt.date = dt.date(2024, 4, 1)
    horizon: int = 12
    valid_months: int = 3
    min_length: int = 10
    lookback: int = 6
    budget_case: int = 2024040
    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))

    def __post_init__(self):
        object.__setattr__(self, "cutoff", _as_date(self.cutoff))
        for name in ("horizon", "valid_months", "min_length", "lookback", "budget_case"):
            object.__setattr__(self, name, int(getattr(self, name)))

    def with_(self, **changes) -> "RunSettings":
        return replace(self, **changes)
