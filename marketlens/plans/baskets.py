"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.loads import Tables, is_valid_order


def bought_together(lines: DataFrame) -> DataFrame:
    """Each pair of products that an order held: how often, and how much more
    often than chance (``lift``). ``lines`` has ``order_id``, ``product_id`` and
    ``quantity``.

    Equal baskets are counted before their pairs are formed, so a bundle that
    sells a million times is taken apart once. Pairs only form within a basket."""
    held = lines.where("product_id >= 0 and quantity >= 1").select("order_id", "product_id")
    baskets = held.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")) \
        .groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    singles = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    pairs = baskets.select(F.posexplode("products").alias("at", "product_a"), "products", "n") \
        .select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"), "n") \
        .groupBy("product_a", "product_b").agg(F.sum("n").alias("orders"))
    side = lambda s: singles.select(F.col("product").alias(f"product_{s}"), F.col("n").alias(f"orders_{s}"))
    joined = pairs.join(side("a"), "product_a").join(side("b"), "product_b")
    orders, a, b = [F.col(c).cast("double") for c in ("orders", "orders_a", "orders_b")]
    n = baskets.agg(F.sum("n")).scalar()
    return joined.select("product_a", "product_b", "orders", "orders_a", "orders_b", (orders / n).alias("support"),
                         (orders / a).alias("confidence"), (orders * n / (a * b)).alias("lift"))


def bought_together_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    orders = t.orders_with_lines().where(is_valid_order())
    return bought_together(orders.selectExpr("order_id", "inline(line_items)").select("order_id", "product_id", "quantity"))
