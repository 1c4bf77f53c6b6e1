"""The sale window that splits every timeline into three periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Campaign:
    """An inclusive range of sale days and the labels of the three periods.

    Orders dated before ``first_day`` fall in ``labels[0]``, those dated from
    ``first_day`` to ``last_day`` inclusive in ``labels[1]``, and all others,
    including orders without a timestamp, in ``labels[2]``.
    """

    first_day: date = date(2024, 9, 9)
    last_day: date = date(2024, 9, 19)
    labels: tuple[str, str, str] = ("pre", "during", "post")

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError("a campaign must not end before it starts")
        if len(self.labels) != 3 or len(set(self.labels)) != 3:
            raise ValueError("a campaign needs three distinct period labels")

    def tag(self) -> str:
        """A short name for the window, usable in folder names."""
        return f"{self.first_day:%Y%m%d}-{self.last_day:%Y%m%d}-" + "-".join(self.labels)

    @property
    def before(self) -> str:
        return self.labels[0]

    @property
    def during(self) -> str:
        return self.labels[1]

    @property
    def after(self) -> str:
        return self.labels[2]


DEFAULT_CAMPAIGN = Campaign()
