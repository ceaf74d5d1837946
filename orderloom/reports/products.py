"""Product and category reports built from the line items of order documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.baskets import select_line_fields
from orderloom.functions.money import finite, line_discount, line_gross, whole_cents
from orderloom.functions.utc import utc_date
from orderloom.operators.analytics import deduplicate_order_documents
from orderloom.operators.keyed import top_n_per_key


def explode_order_lines(
    documents: DataFrame, order_column: Column | str, *fields: str
) -> DataFrame:
    """Return one row per line with ``order_column`` and the line's ``fields``, renaming ``id`` to ``product_id``."""
    return documents.select(
        order_column, F.inline(select_line_fields(*fields))
    ).withColumnRenamed("id", "product_id")


def category_contribution(documents: DataFrame) -> DataFrame:
    """Break down each order's gross amount by category, ranked from largest to smallest."""
    lines = explode_order_lines(documents, "order_id", "category", "price", "quantity")
    lines = lines.dropna(subset=["order_id", "category", "quantity"])
    gross_cents = whole_cents(line_gross(F.col("price"), F.col("quantity")))
    category_totals = lines.groupBy("order_id", "category").agg(
        F.zeroifnull(F.sum(gross_cents)).alias("gross_cents"),
        F.sum("quantity").alias("units"),
    )
    order_window = Window.partitionBy("order_id")
    return category_totals.withColumns(
        {
            "place": F.row_number()
            .over(order_window.orderBy(F.desc("gross_cents"), "category"))
            .cast("bigint"),
            "share": F.try_divide(
                "gross_cents", F.sum("gross_cents").over(order_window)
            ),
        }
    )


def top_products_per_category(documents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products by net sales in each category. A missing price or discount is treated as 0."""
    lines = explode_order_lines(
        documents, "order_id", "id", "category", "price", "quantity", "discount"
    )
    lines = lines.dropna(subset=["order_id", "product_id", "category", "quantity"])
    gross = line_gross(F.col("price"), F.col("quantity"))
    net_cents = whole_cents(
        gross - F.zeroifnull(line_discount(gross, F.col("discount")))
    )
    sales = lines.groupBy("category", "product_id").agg(
        F.zeroifnull(F.sum(net_cents)).alias("net_cents"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("order_count"),
    )
    top_products = top_n_per_key(
        sales, ["category"], [F.desc("net_cents"), "product_id"], top_n
    )
    return top_products.select(
        "category", "product_id", "place", "net_cents", "units", "order_count"
    )


def product_price_history(documents: DataFrame) -> DataFrame:
    """Return each product's periods of constant price, using the most frequent price of each day.

    Lines are aggregated to one row per product and day before any window function is applied.
    """
    lines = explode_order_lines(
        documents, utc_date(F.col("order_timestamp")).alias("day"), "id", "price"
    )
    prices = lines.select(
        "product_id", "day", whole_cents(F.col("price")).alias("price_cents")
    ).dropna()
    mode_price = F.min(F.struct(-F.col("count"), "price_cents"))["price_cents"]
    daily = (
        prices.groupBy(*prices.columns)
        .count()
        .groupBy("product_id", "day")
        .agg(mode_price.alias("price_cents"))
    )

    product_window = Window.partitionBy("product_id").orderBy("day")
    return (
        daily.withColumn("previous_cents", F.lag("price_cents").over(product_window))
        .withColumn(
            "period",
            F.count_if(F.expr("NOT price_cents <=> previous_cents")).over(
                product_window
            ),
        )
        .groupBy("product_id", "period")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.min("price_cents").alias("price_cents"),
            F.count("*").alias("sale_days"),
            F.min_by("previous_cents", "day").alias("previous_cents"),
        )
        .drop("period")
    )


def discount_response(documents: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on discount percentage for each category."""
    observations = (
        deduplicate_order_documents(
            documents,
            select_line_fields("category", "quantity", "discount").alias("lines"),
        )
        .select(F.inline("lines"))
        .filter("quantity > 0")
        .select(
            "category",
            finite(F.col("discount")).alias("x"),
            F.ln("quantity").alias("y"),
        )
        .dropna()
    )
    x_varies, y_varies = (F.min(column) < F.max(column) for column in "xy")
    return observations.groupBy("category").agg(
        F.count("*").alias("line_count"),
        F.when(x_varies, F.regr_slope("y", "x")).alias("slope"),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(x_varies & y_varies, F.regr_r2("y", "x")).alias("r_squared"),
    )
