"""Analytics views exposed to SQL users alongside the datasets."""

from pricestrata.analytics.produce import WEEKLY_BASKET

ANALYTICS_VIEWS = (WEEKLY_BASKET,)
