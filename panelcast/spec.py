"""Column specifications for panel data."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec

HOLIDAY_COLUMN = "isholiday"


@dataclass(frozen=True)
class PanelSpec:
    """The series key, date and target column names of a panel.

    A panel is a long-format table of many time series with one row per series and date. Series
    length is bounded by the number of dates regardless of table size, so operators can safely
    hold a whole series in a window partition or an array.
    """

    keys: tuple[str, ...] = ("store", "dept")
    date: str = "date"
    target: str = "weekly_sales"

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError(
                f"keys must be a non-empty sequence of names, got {self.keys!r}"
            )
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(
                f"A column can play only one role, got {list(self.columns)}"
            )

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a panel row."""
        return (*self.keys, self.date)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that every panel must have."""
        return (*self.row_key, self.target)

    def series(self) -> WindowSpec:
        """Return a window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    def timeline(self) -> WindowSpec:
        """Return a window partitioned by the series keys and ordered by date."""
        return self.series().orderBy(self.date)


SALES = PanelSpec()
STORE_SALES = PanelSpec(keys=("store",), target="store_sales")


def require_columns(
    df: DataFrame, required: Iterable[str], source: str = "The input"
) -> None:
    """Raise ``ValueError`` if required columns are missing, listing missing and found names."""
    found = df.columns
    missing = [name for name in required if name not in found]
    if missing:
        raise ValueError(
            f"{source} lacks required columns: missing {missing}, found {found}"
        )
