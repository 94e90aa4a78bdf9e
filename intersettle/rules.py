"""Business constants of carrier settlement, gathered in one place.

Every rule that decides a figure is a field here so that a deployment with
other service codes or carriers can pass its own ``SettlementRules``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class SettlementRules:
    # Service types that are SMS; SMS is never billable.
    sms_service_types: tuple[int, ...] = (74, 75)
    # A party whose code starts with this prefix belongs to the operator's own group.
    group_code_prefix: str = "PRO"
    # The international company of the group.
    international_carrier: int = 649
    # Switch-generated traffic is carrier 1000 on route 3.
    switch_loop_carrier: int = 1000
    switch_loop_route: int = 3
    # Settling offices (bureaus) and party locations: 1 is the mainland, 3 Hong Kong.
    mainland_bureau: int = 1
    hong_kong_bureau: int = 3
    # Gold francs per special drawing right.
    gold_francs_per_sdr: Decimal = Decimal("3.061")
    # Account type ids that were renumbered, old id to current id.
    account_type_aliases: dict[int, int] = field(
        default_factory=lambda: {59: 47, 60: 48, 61: 49, 70: 68, 71: 69}
    )
    # Account names and their rank on a statement; a name equal to the
    # item's comments ranks 6, anything else 4, SDR lines 8.
    account_name_ranks: dict[str, int] = field(
        default_factory=lambda: {
            "TELEPHONE": 1,
            "TELX": 2,
            "TELEGRAM": 3,
            "COMMITMENT ADJUST": 5,
        }
    )
    comment_name_rank: int = 6
    other_name_rank: int = 4
    sdr_rank: int = 8
    # Item type names containing this word are adjustments, named by their comments.
    adjustment_marker: str = "调整"
    # Currency codes of the ledger.
    usd_currency: str = "USD"
    gold_franc_currency: str = "GF"
    sdr_currency: str = "SDR"
    # Carrier recorded when the direction of a call is unknown, in the detail job.
    unknown_direction_carrier: int = -1

    @property
    def close_bureaus(self) -> tuple[int, int]:
        """Bureaus whose close reads both the mainland and Hong Kong routes."""
        return (self.mainland_bureau, self.hong_kong_bureau)


DEFAULT_RULES = SettlementRules()
