"""Business assumptions behind the estimates, centralized so that they are easy to review."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Assumptions:
    """Thresholds and shares that come from management rather than from the data."""

    # Dead stock exceeds this many days in inventory and falls below this gross margin.
    dead_stock_days: int = 60
    dead_stock_margin: float = 0.5
    # The share of returned revenue that can't be recovered by reselling.
    unrecovered_return_share: float = 0.30
    # The share of the catalog to delist, and the share of its return loss that would be avoided.
    delisted_share: float = 0.20
    avoidable_return_loss_share: float = 0.25
    # The share of the worst channel's spend that is reallocated permanently, and in a trial.
    reallocated_spend_share: float = 0.25
    trial_spend_share: float = 0.20
    # Lower and upper bounds on the share of a trial's theoretical lift the best channel can absorb.
    low_lift_share: float = 0.05
    high_lift_share: float = 0.20
    # A channel is efficient if its LTV-to-CAC ratio exceeds this threshold.
    efficient_ltv_to_cac: float = 3.0
    # A channel is scalable while its marginal CAC is at most this multiple of its average CAC.
    scalable_cac_multiple: float = 1.2
    # The channels to pivot into separate spend columns; None means every channel in the data.
    channels: tuple[str, ...] | None = (
        "Affiliate",
        "Email",
        "Paid Video",
        "Podcast",
        "Referral",
    )

    def __post_init__(self) -> None:
        for field in fields(self):
            if (
                field.name.endswith("_share")
                and not 0 <= getattr(self, field.name) <= 1
            ):
                raise ValueError(f"{field.name} must be a fraction between 0 and 1")


DEFAULTS = Assumptions()
