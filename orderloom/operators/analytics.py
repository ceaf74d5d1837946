"""Build the order fact table and the scored customer table from order documents.

An order id may appear in several documents: the header comes from the one with the lowest ``seq``, and the
lines come from all of them. Amounts are recomputed from prices; totals stored in a document are
ignored. ``within`` lists grouping columns, such as a shop id; each group is computed independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.functions.baskets import (
    basket_validation_checks,
    select_line_fields,
    total,
)
from orderloom.functions.money import (
    cents,
    discount_ratio,
    finite,
    line_discount,
    line_gross,
    round_money,
    sum_money,
)
from orderloom.functions.text import clean_email, email_domain, trimmed_name
from orderloom.functions.utc import utc_date, utc_hour
from orderloom.operators.keyed import (
    first_per_key,
    find_duplicate_keys,
    split_by_candidate_keys,
)
from orderloom.operators.ordering import sort_by_sampled_ranges
from orderloom.operators.records import MALFORMED_FLAGS
from orderloom.operators.scoring import score_customers
from orderloom.schemas import NESTED_ORDER_KEYS, WAREHOUSE_CUSTOMERS, WAREHOUSE_ORDERS
from orderloom.session import run_in_parallel, materialize

COMPLEXITY_PER_PRODUCT = 2

REQUIRED_COLUMNS = ("order_id", "order_timestamp", "shipping_cost", *NESTED_ORDER_KEYS)

_HEADER = ("customer_id", "order_timestamp", "shipping_cost")


def document_validation_checks(documents: DataFrame) -> dict[str, Column]:
    """Return the checks that exclude a document from both tables. Documents parsed from JSON get two more."""
    return {
        "null_order_id": F.isnull("order_id"),
        "null_order_timestamp": F.isnull("order_timestamp"),
        "null_customer_id": F.isnull("customer.id"),
        "null_signup_date": F.isnull("customer.signup_date"),
        **basket_validation_checks(),
        **{flag: F.col(flag) for flag in MALFORMED_FLAGS if flag in documents.columns},
    }


def deduplicate_order_documents(
    documents: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the given columns from each order's first document, so that a redelivered order counts once."""
    keyed_documents = documents.filter("order_id IS NOT NULL").select(
        "order_id", "seq", *columns
    )
    return first_per_key(keyed_documents, ["order_id"], "seq")


def order_lines(documents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Explode accepted documents into one row per line, with its amounts and its document's header."""
    lines = documents.select(
        *within,
        "order_id",
        "seq",
        *_header_columns(),
        F.inline(select_line_fields("id", "category", "quantity", "price", "discount")),
    )
    return (
        lines.withColumnRenamed("id", "product_id")
        .withColumn("gross_amount", line_gross(F.col("price"), F.col("quantity")))
        .withColumn(
            "discount_amount", line_discount(F.col("gross_amount"), F.col("discount"))
        )
        .drop("price", "discount")
    )


def merge_lines(lines: DataFrame) -> DataFrame:
    """Aggregate ``order_lines`` to one row per order, product and category, without changing the order facts."""
    return lines.groupBy("order_id", "product_id", "category").agg(
        *_first_header_aggs(), *_line_sum_aggs()
    )


def _header_columns() -> list[Column]:
    shipping = round_money(finite(F.col("shipping_cost")))
    return [
        F.col("customer.id").alias("customer_id"),
        F.col("order_timestamp"),
        shipping.alias("shipping_cost"),
    ]


def _first_header_aggs() -> list[Column]:
    return [
        F.min("seq").alias("seq"),
        *(F.min_by(name, "seq").alias(name) for name in _HEADER),
    ]


def _line_sum_aggs() -> list[Column]:
    amounts = (
        sum_money(F.col(name)).alias(name)
        for name in ("gross_amount", "discount_amount")
    )
    return [F.sum("quantity").alias("quantity"), *amounts]


def order_facts(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build the order fact table from ``order_lines``, dropping orders with no categorised line.

    One aggregation subtotals each order by category and by product, and a second rolls up the subtotals.
    Both keep constant state per group and use partial aggregation before the shuffle. No join is needed.
    """
    return _finalise_order_facts(_order_totals(lines, within), within)


def sorted_order_facts(documents: DataFrame) -> DataFrame:
    """Return the ``order_facts`` of accepted documents, sorted by order id.

    Single-document orders are totalled without a shuffle. Only the lines of multi-document orders are shuffled.
    """
    key_metrics = Observation()
    duplicate_keys = materialize(
        find_duplicate_keys(documents, ["order_id"], key_metrics)
    )
    duplicate_candidates, unique_documents = split_by_candidate_keys(
        documents, duplicate_keys, ["order_id"]
    )
    if duplicate_keys.isEmpty():
        # Without this, Spark would scan all documents only to find that none match the filter.
        duplicate_candidates = duplicate_candidates.limit(0)
    totals = _document_totals(unique_documents).unionByName(
        _order_totals(order_lines(duplicate_candidates))
    )
    return _finalise_order_facts(
        sort_by_sampled_ranges(totals, documents, ["order_id"], key_metrics.get["keys"])
    )


def _order_totals(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate lines into each order's header, counts, totals in cents and dominant category."""
    order_keys = [*within, "order_id"]
    groups = lines.groupingSets(
        [[*order_keys, "category"], [*order_keys, "product_id"]],
        *order_keys,
        "category",
        "product_id",
    )
    subtotals = groups.agg(*_first_header_aggs(), *_line_sum_aggs())

    def product_subtotal(name: str) -> Column:
        return F.when(F.isnotnull("product_id"), F.col(name))

    category_sort_key = F.when(
        F.isnotnull("category"), F.struct(-F.col("gross_amount"), "category")
    )
    orders = subtotals.groupBy(*order_keys).agg(
        *_first_header_aggs(),
        F.count("product_id").alias("product_count"),
        F.sum(product_subtotal("quantity")).alias("total_items"),
        F.zeroifnull(F.sum(cents(product_subtotal("gross_amount")))).alias(
            "gross_cents"
        ),
        F.zeroifnull(F.sum(cents(product_subtotal("discount_amount")))).alias(
            "discount_cents"
        ),
        F.min(category_sort_key)["category"].alias("dominant_category"),
    )
    return orders.filter("dominant_category IS NOT NULL").drop("seq")


def _document_totals(documents: DataFrame) -> DataFrame:
    """Compute ``_order_totals`` without a shuffle for accepted documents that each hold a complete order."""

    def compute_line_amounts(line: Column) -> Column:
        gross = line_gross(line["price"], line["quantity"])
        discount = line_discount(gross, line["discount"])
        return F.struct(
            line["category"].alias("category"),
            cents(gross).alias("gross"),
            cents(discount).alias("off"),
        )

    priced = documents.filter("array_max(products.category) IS NOT NULL").withColumn(
        "lines",
        F.transform(
            select_line_fields("category", "quantity", "price", "discount"),
            compute_line_amounts,
        ),
    )
    return priced.select(
        "order_id",
        *_header_columns(),
        F.array_size(F.array_distinct("products.id"))
        .cast("bigint")
        .alias("product_count"),
        total(F.col("products.quantity"), "bigint").alias("total_items"),
        total(F.col("lines.gross"), "double").alias("gross_cents"),
        total(F.col("lines.off"), "double").alias("discount_cents"),
        _dominant_category(F.col("lines")).alias("dominant_category"),
    )


def _dominant_category(lines: Column) -> Column:
    """Find the category with the highest gross in a single pass over the sorted lines, breaking ties by name."""

    def add_line(acc: Column, line: Column) -> Column:
        best, current = acc["best"], acc["current"]
        is_same_category = current["category"] == line["category"]
        negated_gross = F.when(is_same_category, current["negated_gross"]).otherwise(
            0.0
        ) - F.zeroifnull(line["gross"])
        return F.struct(
            F.when(is_same_category, best)
            .otherwise(F.least(best, current))
            .alias("best"),
            F.struct(
                negated_gross.alias("negated_gross"), line["category"].alias("category")
            ).alias("current"),
        )

    null_subtotal = F.lit(None).cast("struct<negated_gross: double, category: string>")
    return F.aggregate(
        F.sort_array(F.filter(lines, lambda line: line["category"].isNotNull())),
        F.struct(null_subtotal.alias("best"), null_subtotal.alias("current")),
        add_line,
        lambda acc: F.least(acc["best"], acc["current"])["category"],
    )


def _finalise_order_facts(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    gross = F.col("gross_cents") / 100.0
    discount = F.col("discount_cents") / 100.0
    net = round_money(gross - discount)
    facts = totals.withColumns(
        {
            "order_date": utc_date(F.col("order_timestamp")),
            "order_hour": utc_hour(F.col("order_timestamp")),
            "gross_amount": gross,
            "total_discount_amount": discount,
            "net_amount": net,
            "final_amount": round_money(net + F.col("shipping_cost")),
            "discount_ratio": discount_ratio(discount, gross),
            "order_complexity_score": F.col("product_count") * COMPLEXITY_PER_PRODUCT
            + F.col("total_items"),
        }
    )
    return facts.select(*within, *WAREHOUSE_ORDERS.names)


def customer_facts(
    documents: DataFrame, orders: DataFrame, as_of: date, within: Sequence[str] = ()
) -> DataFrame:
    """Build the customer table from accepted documents and their ``order_facts``.

    Each profile comes from the customer's first document in arrival order, not their earliest order.
    ``as_of`` is only used to compute tenure and does not filter rows.
    """
    customer_keys = [*within, "customer_id"]
    customer_records = documents.select(*within, "seq", "customer.*").withColumnRenamed(
        "id", "customer_id"
    )
    email = clean_email(F.col("email"))
    profiles = first_per_key(customer_records, customer_keys, "seq").select(
        *customer_keys,
        trimmed_name(F.col("name")).alias("full_name"),
        email.alias("email"),
        email_domain(email).alias("email_domain"),
        "city",
        F.greatest(F.datediff(F.lit(as_of), "signup_date"), F.lit(0))
        .cast("bigint")
        .alias("customer_tenure_days"),
    )
    totals = orders.groupBy(*customer_keys).agg(
        F.count("*").alias("total_orders"),
        sum_money(F.col("final_amount")).alias("total_spent"),
    )
    totals, profiles = run_in_parallel(
        orders.sparkSession, lambda: materialize(totals), lambda: materialize(profiles)
    )
    return (
        score_customers(totals, within)
        .join(profiles, customer_keys)
        .select(*within, *WAREHOUSE_CUSTOMERS.names)
    )
