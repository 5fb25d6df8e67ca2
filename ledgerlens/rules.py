"""Business parameters of the finance reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Tariffs that are not table rows, and report parameters.

    delivery_fee     pay per ``deliver_order`` row, in every month
    min_deliveries   deliveries per courier and day that earn the daily bonus (inclusive)
    default_vat      VAT percentage of names absent from the reduced-rate table
    since            first creation/action date pooled by the weekday reports (inclusive)
    threshold        product share (percent) below which a product is folded away
    other_label      label of the folded long tail ("other" in Russian)
    """

    delivery_fee: Decimal = Decimal("150.00")
    min_deliveries: int = 5
    default_vat: int = 20
    since: dt.date = dt.date(2022, 8, 26)
    threshold: Decimal = Decimal("0.5")
    other_label: str = "ДРУГОЕ"


DEFAULT_RULES = Rules()
