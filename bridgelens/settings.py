"""Shared job configuration: dates, addresses, thresholds and classification rules."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import NamedTuple

# LIKE patterns that map function signatures to activity buckets. The first match wins.
BUCKET_PATTERNS = {
    "Bridging": (
        "%bridge%",
        "depositeth(%",
        "withdraweth(%",
        "sendmessage(%",
        "send(%",
        "transferremote(%",
        "depositforburn(%",
        "receivemessage(%",
        "sendfrom(%",
        "sendtoken(%",
    ),
    "Swapping": (
        "swap%",
        "%swap(%",
        "execute(bytes commands%",
        "exactinput%",
        "exactoutput%",
        "smartswap%",
        "multicall(%",
        "snwap%",
        "approve(%",
        "permit(%",
    ),
    "NFT": (
        "mint%",
        "safemint%",
        "%erc721%",
        "%erc1155%",
        "mintcube%",
        "mintwithvoucher%",
        "mintwithsignature%",
        "purchase(%",
        "setapproval%",
    ),
    "DeFi": (
        "supply(%",
        "borrow(%",
        "repay%",
        "addliquidity%",
        "removeliquidity%",
        "stake(%",
        "unstake%",
        "deposit(%",
        "withdraw(%",
        "harvest%",
        "getreward%",
        "claimrewards%",
        "redeem%",
        "createlock%",
        "increaseliquidity%",
        "approvedelegation%",
    ),
    "DAO_and_Campaigns": (
        "checkin%",
        "attest%",
        "vote(%",
        "register%",
        "participate%",
        "verifyandattest%",
        "setscore%",
        "onchaingm%",
        "dailygm%",
    ),
    "Transfers": ("transfer(%",),
    "Claims": ("claim(%", "claimall%"),
}


class BlockClock(NamedTuple):
    """A chain's block height at midnight on a reference date, and its block interval in seconds."""

    day: date
    height: int
    seconds_per_block: int

    def height_on(self, day: date) -> int:
        """Estimate the block height at midnight on `day`, returning 0 for dates before genesis."""
        return max(
            self.height + (day - self.day).days * 86_400 // self.seconds_per_block, 0
        )


@dataclass(frozen=True)
class Settings:
    """Analysis scope and wallet classification settings. All dates represent midnight UTC.

    Attributes:
        start_date, end_date: inclusive bounds of the analysis window.
        as_of: the reference date for evaluating churn.
        bridge_address, event_topic: the contract address and event topic identifying deposit logs.
        base_network, target_network: the bridge's source and destination chains.
        base_clock, target_clock: convert dates to block heights in jobs without a block index.
        whale_eth: wallets that bridged more than this amount of ETH are classified as whales.
        tiers: (exclusive ETH lower bound, label) pairs, descending; `lowest_tier` is the fallback.
        activity_levels: (minimum monthly transaction count, label) pairs, descending.
        retained_months: minimum number of active months for a wallet to count as retained.
        churn_months: full months of inactivity before `as_of` after which a wallet has churned.
        horizon: the maximum month offset after bridging for which retention is tracked.
        bucket_rules: (LIKE pattern, activity bucket) pairs in evaluation order.
    """

    start_date: date = date(2025, 1, 27)
    end_date: date = date(2026, 1, 27)
    as_of: date = date(2026, 1, 27)
    bridge_address: str = "0x28bac82937dc90dbc254d3f48b32013b7cab7e4c"
    event_topic: str = (
        "0x52c57554c65abf90218432c6078117cf42f60da33ea3ae689938825c0467ab64"
    )
    base_network: str = "L1"
    target_network: str = "L2"
    base_clock: BlockClock = BlockClock(date(2025, 1, 27), 21_249_600, 12)
    target_clock: BlockClock = BlockClock(date(2025, 1, 27), 14_097_600, 2)
    whale_eth: Decimal = Decimal(10)
    tiers: tuple[tuple[Decimal, str], ...] = (
        (Decimal(100), "Mega Whale (>100 ETH)"),
        (Decimal(10), "Whale (10-100 ETH)"),
        (Decimal(1), "Mid-tier (1-10 ETH)"),
        (Decimal("0.1"), "Retail (0.1-1 ETH)"),
    )
    lowest_tier: str = "Micro (<0.1 ETH)"
    activity_levels: tuple[tuple[int, str], ...] = (
        (50, "Power User"),
        (10, "Active"),
        (3, "Casual"),
        (1, "Minimal"),
    )
    retained_months: int = 3
    churn_months: int = 2
    horizon: int = 12
    bucket_rules: tuple[tuple[str, str], ...] = tuple(
        (pattern, bucket)
        for bucket, patterns in BUCKET_PATTERNS.items()
        for pattern in patterns
    )

    def __post_init__(self) -> None:
        if self.start_date > self.end_date:
            raise ValueError(
                f"the window starts on {self.start_date}, after {self.end_date}"
            )
        if self.horizon < 1:
            raise ValueError("the retention horizon must be at least one month")


DEFAULTS = Settings()
