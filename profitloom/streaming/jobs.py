"""Jobs that start or resume a stream. Dimensions come from ``data_dir``, lines from the feed."""

from pyspark.sql.streaming import StreamingQuery

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.master.profiles import customer_dimension
from profitloom.products.catalog import product_dimension
from profitloom.sources import Sources
from profitloom.streaming.feed import LedgerFeed
from profitloom.streaming.master import LiveMaster
from profitloom.streaming.totals import LiveBuyers, LiveChannelMonths, LiveDailyRevenue


def follow_master(
    feed: LedgerFeed,
    output_dir: str,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
) -> StreamingQuery:
    """Append incoming lines to the master table exactly once, and quarantine the invalid ones."""
    sources = Sources(feed.spark, data_dir)
    customers = customer_dimension(sources.profiles)
    products = product_dimension(sources.catalog, assumptions)
    return LiveMaster(feed.spark, output_dir).start(feed, customers, products)


def follow_channels(feed: LedgerFeed, output_dir: str, data_dir: str) -> StreamingQuery:
    """Maintain customer counts, order counts and revenue per month and acquisition channel."""
    profiles = Sources(feed.spark, data_dir).profiles
    return LiveChannelMonths(feed.spark, output_dir).start(feed, profiles)


def follow_buyers(feed: LedgerFeed, output_dir: str) -> StreamingQuery:
    """Maintain each buyer's order totals, first and last order dates, and cohort."""
    return LiveBuyers(feed.spark, output_dir).start(feed)


def follow_daily_revenue(feed: LedgerFeed, output_dir: str) -> StreamingQuery:
    """Maintain daily revenue and margin per category, deduplicating redelivered lines."""
    return LiveDailyRevenue(feed.spark, output_dir).start(feed)
