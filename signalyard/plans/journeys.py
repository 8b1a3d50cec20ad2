"""Reports on visitors' journeys over a data folder holding ``campaign_clicks`` and ``purchases``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import journeys as jn
from signalyard.sources.tables import read_input


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue per channel, shared by all clicks of the buyer in the 30 days before."""
    return jn.multi_touch_attribution(*[read_input(spark, data_dir, t) for t in ("campaign_clicks", "purchases")])


_SALES = """
SELECT DISTINCT p.purchase_id, p.click_id, p.revenue, p.purchase_timestamp, c.user_id
FROM purchases p JOIN campaign_clicks c ON c.click_id = p.click_id WHERE c.user_id IS NOT NULL
"""

MULTI_TOUCH_ATTRIBUTION_SQL = f"""
WITH touches AS (SELECT DISTINCT click_id, user_id, channel, click_timestamp FROM campaign_clicks
                 WHERE user_id IS NOT NULL AND click_timestamp IS NOT NULL),
sales AS (SELECT *, ROW_NUMBER() OVER () AS sale FROM ({_SALES})),
credits AS (SELECT s.sale, s.revenue, t.channel, COUNT(*) OVER (PARTITION BY s.sale) AS k
            FROM sales s JOIN touches t ON t.user_id = s.user_id
              AND t.click_timestamp BETWEEN s.purchase_timestamp - INTERVAL 720 HOUR AND s.purchase_timestamp)
SELECT channel, SUM(1 / k) AS credited_sales, SUM(COALESCE(revenue, 0) / k) AS credited_revenue
FROM credits GROUP BY channel
"""


def visitor_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors of each first-click month return, buy and spend in later months."""
    return jn.cohort_revenue(*[read_input(spark, data_dir, t) for t in ("campaign_clicks", "purchases")])


VISITOR_COHORT_REVENUE_SQL = f"""
WITH visitors AS (SELECT user_id, date_trunc('month', MIN(timezone('UTC', click_timestamp))) AS cohort
                  FROM campaign_clicks WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(click_timestamp) > 0),
events AS (
  SELECT user_id, date_trunc('month', timezone('UTC', click_timestamp)) AS month, user_id AS active, NULL AS buyer, 0 AS revenue
  FROM campaign_clicks WHERE click_timestamp IS NOT NULL
  UNION ALL
  SELECT user_id, date_trunc('month', timezone('UTC', purchase_timestamp)), NULL, user_id, COALESCE(revenue, 0) FROM ({_SALES}))
SELECT CAST(v.cohort AS DATE) AS cohort_month, datediff('month', v.cohort, e.month) AS months_since,
       ANY_VALUE(s.cohort_users) AS cohort_users, COUNT(DISTINCT e.active) AS active_users,
       COUNT(DISTINCT e.buyer) AS buyers, SUM(e.revenue) AS revenue
FROM events e JOIN visitors v USING (user_id)
JOIN (SELECT cohort, COUNT(*) AS cohort_users FROM visitors GROUP BY cohort) s ON s.cohort = v.cohort
GROUP BY v.cohort, months_since
"""
