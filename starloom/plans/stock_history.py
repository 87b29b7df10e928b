"""How the stock value of every location developed from batch to batch.

A product's stock at one location is worth its total quantity times the price, so only
days on which either changes matter.  Each such change is a difference; differences add up
per location and day, and running sums give the values.  Work follows the number of
changes, not stock rows times days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import exact_money, large_money
from starloom.schemas import BATCH_DATE
from starloom.sources.feeds import batch_date

STOCK = ("stock_rows", "counted", "quantity")
VALUES = ("listed", "valued", "cents", "large", "large_rows")


def _stock_moves(stock: DataFrame) -> DataFrame:
    """What each count adds to its location and takes off the place of the count before it."""
    rows = stock.select("inventory_id", "product_id", batch_date().alias(BATCH_DATE),
                        F.struct("inventory_location_id", "inventory_quantity").alias("now"))
    # A bin's product has at most one row per batch.
    before = F.lag("now").over(Window.partitionBy("inventory_id", "product_id").orderBy(BATCH_DATE))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("stock")),
                    F.struct(F.lit(-1).alias("sign"), F.col("old").alias("stock")))
    moves = (rows.withColumn("old", before).select("product_id", BATCH_DATE, F.explode(sides).alias("side"))
             .where("side.stock is not null").select("product_id", BATCH_DATE, "side.sign", "side.stock.*"))
    quantity = F.col("inventory_quantity").cast("decimal(20,0)")
    return moves.groupBy("product_id", "inventory_location_id", BATCH_DATE).agg(
        F.sum("sign").alias("stock_rows"), F.sum(F.when(quantity.isNotNull(), F.col("sign")).otherwise(0)).alias("counted"),
        F.sum(F.coalesce(quantity, F.lit(0)) * F.col("sign")).cast("decimal(38,0)").alias("quantity"))


def _value_changes(stock: DataFrame, products: DataFrame) -> DataFrame:
    """How the value of each product at each location changes, on the days when it does."""
    moves = _stock_moves(stock)
    places = moves.select("product_id", "inventory_location_id").distinct()
    prices = products.select("product_id", batch_date().alias(BATCH_DATE), F.struct("product_price").alias("price"))
    place = ("product_id", "inventory_location_id")
    days = (moves.unionByName(prices.join(places, "product_id"), allowMissingColumns=True)
            .groupBy(*place, BATCH_DATE).agg(*[F.sum(c).alias(c) for c in STOCK], F.max("price").alias("price")))
    in_order = Window.partitionBy(*place).orderBy(BATCH_DATE)
    till = in_order.rowsBetween(Window.unboundedPreceding, 0)
    state = days.select(*place, BATCH_DATE, *[F.coalesce(F.sum(c).over(till), F.lit(0)).alias(c) for c in STOCK],
                        F.last("price", ignorenulls=True).over(till).alias("price"))
    price = F.col("price.product_price")
    value = F.when(F.col("counted") > 0, F.col("quantity").cast("double") * price)
    worth = state.select(
        *place, BATCH_DATE, F.when(F.col("price").isNotNull(), F.col("stock_rows")).otherwise(0).alias("listed"),
        F.when(price.isNotNull(), F.col("counted")).otherwise(0).alias("valued"),
        F.coalesce(exact_money(value), F.lit(0)).cast("decimal(25,10)").alias("cents"),
        F.coalesce(large_money(value), F.lit(0.0)).alias("large"), large_money(value).isNotNull().cast("int").alias("large_rows"))
    return worth.select("inventory_location_id", BATCH_DATE, *[
        (F.col(c) - F.coalesce(F.lag(c).over(in_order), F.lit(0))).alias(c) for c in VALUES])


def inventory_value_history(stock: DataFrame, products: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The stock value of every location after each of ``dates``, from staged counts and prices.

    Stock that is not counted on a day keeps its last count, and a new price revalues all
    stock of its product, a missing price included.  Stock counts from the first catalogue
    row of its product on.  A location whose stock lacks prices or quantities has a NULL value.
    ``dates`` are all batch dates of both feeds, one per day.
    """
    changes = _value_changes(stock, products).groupBy("inventory_location_id", BATCH_DATE).agg(
        *[F.sum(c).alias(c) for c in VALUES])
    in_order = Window.partitionBy("inventory_location_id").orderBy(BATCH_DATE)
    till = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select("inventory_location_id", F.col(BATCH_DATE).alias("since"), F.lead(BATCH_DATE).over(in_order).alias("until"),
                            *[F.sum(c).over(till).alias(c) for c in VALUES])
    held = F.filter(F.lit(dates).cast("array<date>"), lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    large = F.when(F.col("large_rows") > 0, F.col("large")).otherwise(0.0)
    total = F.when(F.col("valued") > 0, F.col("cents").cast("double") + large)
    return states.where("listed > 0").select(
        F.explode(held).alias(BATCH_DATE), "inventory_location_id", total.alias("total_inventory_value"))
