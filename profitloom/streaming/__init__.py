"""Streaming tables that are updated as ledger files arrive.

Late data is always accepted, so there are no watermarks and state doesn't expire. Each job stores
its checkpoint next to its table and resumes after a stop without losing or duplicating lines.
"""

from profitloom.streaming.feed import LedgerFeed
from profitloom.streaming.master import LiveMaster
from profitloom.streaming.totals import LiveBuyers, LiveChannelMonths, LiveDailyRevenue

__all__ = [
    "LedgerFeed",
    "LiveBuyers",
    "LiveChannelMonths",
    "LiveDailyRevenue",
    "LiveMaster",
]
