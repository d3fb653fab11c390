"""Shopping reports over the typed view log (``product_views``): funnel, hourly board, baskets and re-sent rows.

Event types: 1 view, 2 add to cart, 3 buy.  Product ids and user names are exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import Agg, ordered_scan
from rillet.operators.spread import spread
from rillet.operators.windows import utc_date, window_start_ms
from rillet.plans.views import product_views, with_resent
from rillet.sources.tables import read_table

HOUR_MS = 3_600_000
STEPS = {"viewed": 1, "carted": 2, "bought": 3}
#: Products of a basket that one task pairs with the rest of it.
BASKET_BLOCK = 1_000


def view_funnel_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per product and day, how many distinct users viewed it, put it in the cart and bought it."""
    rows = product_views(spark, root).where("user_name IS NOT NULL AND event_time IS NOT NULL AND event_type IN (1, 2, 3)")
    rows = rows.select("product_id", "user_name", "event_type", utc_date(F.timestamp_millis("event_time")).alias("day"))
    # One row for each user first, so that a product that everybody looks at is counted by many tasks.
    users = rows.groupBy("product_id", "day", "user_name").agg(*[F.max(F.col("event_type") == kind).alias(step) for step, kind in STEPS.items()])
    return users.groupBy("product_id", "day").agg(*[F.count_if(step).alias(step) for step in STEPS])


VIEW_FUNNEL_BY_DAY_SQL = """
SELECT product_id, make_timestamp(event_time * 1000)::DATE AS day,
       count(DISTINCT user_name) FILTER (WHERE event_type = 1)::BIGINT AS viewed,
       count(DISTINCT user_name) FILTER (WHERE event_type = 2)::BIGINT AS carted,
       count(DISTINCT user_name) FILTER (WHERE event_type = 3)::BIGINT AS bought
FROM product_views
WHERE user_name IS NOT NULL AND event_time IS NOT NULL AND event_type IN (1, 2, 3)
GROUP BY 1, 2
"""


def hourly_top_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed products of each hour of event time, most views first."""
    rows = read_table(spark, root, "product_views").where("event_type = 1 AND event_time IS NOT NULL")
    counts = rows.groupBy(window_start_ms("event_time", 3_600_000).alias("window_start"), "product_id").agg(F.count("*").alias("views"))
    place = F.row_number().over(Window.partitionBy("window_start").orderBy(F.col("views").desc(), "product_id"))
    return counts.withColumn("position", place).where(F.col("position") <= n).select("window_start", "position", "product_id", "views")


HOURLY_TOP_PRODUCTS_SQL = """
WITH c AS (
  SELECT event_time - ((event_time % 3600000) + 3600000) % 3600000 AS window_start, product_id, count(*) AS views
  FROM product_views WHERE event_type = 1 AND event_time IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, product_id) AS position FROM c)
SELECT window_start, position::INTEGER AS position, product_id, views::BIGINT AS views FROM r WHERE position <= 10
"""


def bought_pairs(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """How many baskets hold two different products: ``product_id``, ``partner_id`` and ``baskets``, in both directions.

    ``baskets`` has one row per ``basket`` and ``product_id``.  A large basket is
    cut into blocks of its products, and each block meets the whole basket in a
    task of its own.  Few rows make many pairs, so tasks are dealt by pairs.
    """
    counts = baskets.groupBy("basket").agg(F.count("*").alias("n"))
    most = int(counts.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0)
    sizes = baskets.groupBy("basket").agg(F.ceil(F.count("*") / F.lit(block)).alias("blocks")).where("blocks > 1")
    cut = baskets.join(sizes, "basket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    left = cut.select("basket", F.pmod(F.xxhash64("product_id"), "blocks").alias("block"), "product_id")
    right = cut.select("basket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("product_id").alias("partner_id"))
    met = spread(left, most, "basket", "block").join(spread(right, most, "basket", "block"), ["basket", "block"]).where("product_id < partner_id")
    once = spread(met.select("product_id", "partner_id"), most, "product_id", "partner_id").groupBy("product_id", "partner_id").agg(F.count("*").alias("baskets"))
    both = F.array(F.struct("product_id", "partner_id"), F.struct(F.col("partner_id").alias("product_id"), F.col("product_id").alias("partner_id")))
    return spread(once.select(F.inline(both), "baskets"), 2 * most, "product_id")


def products_bought_together(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For each product, the ``n`` products most often bought by the same user on the same day."""
    buys = product_views(spark, root).where("event_type = 3 AND user_name IS NOT NULL AND event_time IS NOT NULL")
    basket = F.struct("user_name", utc_date(F.timestamp_millis("event_time")).alias("day"))
    pairs = bought_pairs(buys.select(basket.alias("basket"), "product_id").distinct())
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.col("baskets").desc(), "partner_id"))
    return pairs.withColumn("position", place).where(F.col("position") <= n).select("product_id", "position", "partner_id", "baskets")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT user_name, make_timestamp(event_time * 1000)::DATE AS day, product_id
  FROM product_views WHERE event_type = 3 AND user_name IS NOT NULL AND event_time IS NOT NULL
), p AS (
  SELECT a.product_id, o.product_id AS partner_id, count(*) AS baskets
  FROM b a JOIN b o ON a.user_name = o.user_name AND a.day = o.day AND a.product_id != o.product_id GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, partner_id) AS position FROM p)
SELECT product_id, position::INTEGER AS position, partner_id, baskets::BIGINT AS baskets FROM r WHERE position <= 10
"""


def resent_payload_rate(spark: SparkSession, root: str, ttl_hours: int = 24) -> DataFrame:
    """Per day of arrival, the share of rows that re-send a payload last seen less than ``ttl_hours`` before."""
    marked = with_resent(product_views(spark, root), ttl_hours)
    days = marked.groupBy(utc_date("arrived_at").alias("day")).agg(F.count("*").alias("total"), F.count_if("resent").alias("resent"))
    return days.select("day", "total", "resent", (F.col("resent") / F.col("total")).alias("rate"))


RESENT_PAYLOAD_RATE_SQL = """
WITH s AS (
  SELECT timezone('UTC', arrived_at)::DATE AS day, coalesce(arrived_at - INTERVAL 24 HOUR <
         lag(arrived_at) OVER (PARTITION BY product_id, user_name, event_type, event_time ORDER BY seq), false) AS again
  FROM product_views
)
SELECT day, count(*)::BIGINT AS total, count(*) FILTER (WHERE again)::BIGINT AS resent,
       count(*) FILTER (WHERE again) / count(*)::DOUBLE AS rate
FROM s GROUP BY day
"""


def cart_outcomes(spark: SparkSession, root: str, within_hours: int = 24) -> DataFrame:
    """Each time a user put a product in the cart, with their first purchase of it in the following hours.

    Event time alone decides, so a purchase may arrive before its cart row.
    """
    rows = product_views(spark, root).where("user_name IS NOT NULL AND event_time IS NOT NULL AND event_type IN (2, 3)")
    rows = rows.select("seq", "product_id", "user_name", "event_type", "event_time")
    # At equal times the order by type puts purchases after cart rows.
    order = ["event_time", "event_type", "seq"]
    later = Agg("min", F.when(F.col("event_type") == STEPS["bought"], F.struct("event_time", "seq")))
    found = ordered_scan(rows, ["product_id", "user_name"], order, {"later": later}, exclusive=True, reverse=True)
    waited = F.try_subtract("later.event_time", "event_time")
    bought = F.when(waited < within_hours * HOUR_MS, F.col("later"))
    return found.where(F.col("event_type") == STEPS["carted"]).select("*", bought.alias("bought")).select(
        "seq", "product_id", "user_name", F.col("event_time").alias("carted_at"),
        F.col("bought.seq").alias("bought_seq"), F.col("bought.event_time").alias("bought_at"), F.col("bought").isNull().alias("abandoned"),
    )


CART_OUTCOMES_SQL = """
WITH v AS (SELECT *, row_number() OVER () AS r FROM product_views WHERE user_name IS NOT NULL AND event_time IS NOT NULL)
SELECT c.seq, c.product_id, c.user_name, c.event_time AS carted_at, b.seq AS bought_seq, b.event_time AS bought_at, b.seq IS NULL AS abandoned
FROM (SELECT * FROM v WHERE event_type = 2) c LEFT JOIN (SELECT * FROM v WHERE event_type = 3) b
  ON b.product_id = c.product_id AND b.user_name = c.user_name AND b.event_time >= c.event_time
     AND b.event_time::HUGEINT - c.event_time < 86400000
QUALIFY row_number() OVER (PARTITION BY c.r ORDER BY b.event_time, b.seq) = 1
"""


def product_view_spikes(spark: SparkSession, root: str, factor: float = 3, least: int = 5) -> DataFrame:
    """Hours in which a product had over ``factor`` times the views of its average hour in the 24 hours before, and at least ``least``.

    The first 24 hours of all data are left out, as they have no full day before them.
    """
    views = product_views(spark, root).where((F.col("event_type") == STEPS["viewed"]) & F.col("event_time").isNotNull())
    views = views.select("product_id", window_start_ms("event_time", HOUR_MS).alias("window_start"))
    first = views.agg(F.min("window_start")).first()[0]
    # The window runs over hourly counts, so even a product with most of the views has few rows.
    hourly = views.groupBy("product_id", "window_start").agg(F.count("*").alias("views"))
    day_before = Window.partitionBy("product_id").orderBy("window_start").rangeBetween(-24 * HOUR_MS, -1)
    hourly = hourly.withColumn("day_before", F.coalesce(F.sum("views").over(day_before), F.lit(0)))
    return hourly.where(
        (F.col("views") >= least) & (24 * F.col("views") > factor * F.col("day_before")) & (F.col("window_start") - 24 * HOUR_MS >= F.lit(first))
    )


PRODUCT_VIEW_SPIKES_SQL = """
WITH h AS (
  SELECT product_id, event_time - ((event_time % 3600000) + 3600000) % 3600000 AS window_start, count(*) AS views
  FROM product_views WHERE event_type = 1 AND event_time IS NOT NULL GROUP BY 1, 2
), d AS (
  SELECT a.product_id, a.window_start, any_value(a.views) AS views, coalesce(sum(b.views), 0)::BIGINT AS day_before
  FROM h a LEFT JOIN h b ON a.product_id = b.product_id AND b.window_start < a.window_start AND b.window_start >= a.window_start - 86400000
  GROUP BY 1, 2
)
SELECT * FROM d WHERE views >= 5 AND 24 * views > 3 * day_before AND window_start >= (SELECT min(window_start) FROM h) + 86400000
"""
