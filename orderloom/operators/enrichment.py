"""Build nested order documents from raw carts, users and products.

A cart consists of all rows with the same ``cart_id``. Users and products are deduplicated by id, keeping
the first row. ``within`` lists grouping columns, such as a shop id, that scope the ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderloom.functions import derived
from orderloom.functions.baskets import basket_validation_checks
from orderloom.functions.money import (
    cents,
    finite,
    round_money,
    shipping_cost,
    sum_money,
)
from orderloom.functions.text import clean_email, full_name
from orderloom.operators.keyed import (
    first_per_key,
    join_dimension,
    find_duplicate_keys,
    split_by_candidate_keys,
)
from orderloom.operators.ordering import range_partition_id, estimate_partition_count
from orderloom.operators.validation import (
    REASONS,
    ValidationResult,
    has_any_error,
    rejection_reasons,
)
from orderloom.session import run_in_parallel, materialize

LINE_ERROR_FLAGS = ("empty_basket", "bad_line", "unknown_product")
TOTAL_COLUMNS = ("total_items", "gross_amount", "total_discount_amount", "net_amount")
DOCUMENT_COLUMNS = (
    "order_timestamp",
    "customer",
    "products",
    "payment_details",
    "shipping_cost",
    *TOTAL_COLUMNS,
)

_REPORTED_AMOUNTS = ("price", "discount_percentage", "total", "discounted_total")
# A line collected into a basket uses roughly as much memory as this many narrow rows.
_ROWS_PER_LINE = 2
_REFERENCE_KEYS = ("is_user", "id")
_PARTITION_ID = "_slice"


def build_customer_dimension(users: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one cleaned profile per user id: ``customer_id``, ``name``, ``email`` and ``city``."""
    return first_per_key(
        users.filter("user_id IS NOT NULL"), [*within, "user_id"], "seq"
    ).select(
        *within,
        F.col("user_id").alias("customer_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        clean_email(F.col("email")).alias("email"),
        "address.city",
    )


def build_product_dimension(
    products: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one catalogue entry per product id. A missing price stays null; a missing discount defaults to 0."""
    return first_per_key(
        products.filter("product_id IS NOT NULL"), [*within, "product_id"], "seq"
    ).select(
        *within,
        "product_id",
        "title",
        "category",
        finite(F.col("price")).alias("price"),
        F.coalesce(finite(F.col("discount_percentage")), F.lit(0.0)).alias(
            "discount_percentage"
        ),
    )


def validate_cart_lines(
    carts: DataFrame, catalogue: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cart line or missing line, with ``LINE_ERROR_FLAGS`` and nulls filled from the catalogue.

    Totals reported by the shop take precedence over computed ones, even when they are inconsistent.
    """
    return _apply_pricing(
        join_dimension(
            _explode_cart_lines(carts, within), catalogue, [*within, "product_id"]
        ),
        within,
    )


def _explode_cart_lines(carts: DataFrame, within: Sequence[str]) -> DataFrame:
    """Flatten carts to one row per line or missing line, with reported amounts in cents for better compression."""
    record_columns = [*within, "seq", "cart_id", "user_id"]
    return carts.select(
        *record_columns, F.posexplode_outer("products").alias("line_index", "line")
    ).select(
        *record_columns,
        "line_index",
        F.expr("line IS NULL AS empty_basket"),
        "line.quantity",
        *(
            cents(finite(F.col(f"line.{field}"))).alias(f"{field}_cents")
            for field in _REPORTED_AMOUNTS
        ),
        F.col("line.id").alias("product_id"),
        F.col("line.title").alias("reported_title"),
    )


def _apply_pricing(lines: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute amounts and error flags for ``_explode_cart_lines`` output already joined to the catalogue."""

    def coalesce_reported(field: str, fallback: Column) -> Column:
        return F.coalesce(f"{field}_cents", cents(fallback)) / 100.0

    filled = lines.select(
        *within,
        "seq",
        F.col("line_index").cast("bigint"),
        "cart_id",
        "user_id",
        "product_id",
        F.coalesce("reported_title", "title").alias("title"),
        "category",
        coalesce_reported("price", F.col("price")).alias("price"),
        "quantity",
        coalesce_reported(
            "discount_percentage", F.zeroifnull("discount_percentage")
        ).alias("discount"),
        *(f"{field}_cents" for field in _REPORTED_AMOUNTS),
        "empty_basket",
        F.expr(
            "NOT empty_basket AND (product_id IS NULL OR quantity IS NULL) AS bad_line"
        ),
        F.expr("product_id IS NOT NULL AND category IS NULL AS unknown_product"),
    )
    gross = F.col("gross_amount")
    return (
        filled.withColumn(
            "gross_amount",
            coalesce_reported("total", F.col("price") * F.col("quantity")),
        )
        .withColumn(
            "net_amount",
            coalesce_reported(
                "discounted_total", gross * (1.0 - F.col("discount") / 100.0)
            ),
        )
        .withColumn("discount_amount", round_money(gross - F.col("net_amount")))
        .drop(*(f"{field}_cents" for field in _REPORTED_AMOUNTS))
    )


def build_priced_lines(carts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the ``validate_cart_lines`` output without null or missing lines and without the error flags."""
    return (
        validate_cart_lines(carts, catalogue)
        .filter("NOT empty_basket")
        .drop("user_id", *LINE_ERROR_FLAGS)
    )


def basket_aggregates() -> list[Column]:
    """Return the aggregates that sum priced lines into item count, gross amount and discount."""
    return [
        F.sum("quantity").alias("total_items"),
        sum_money(F.col("gross_amount")).alias("gross_amount"),
        sum_money(F.col("discount_amount")).alias("total_discount_amount"),
    ]


def with_net_and_shipping(baskets: DataFrame) -> DataFrame:
    """Add ``net_amount`` and ``shipping_cost`` to basket totals."""
    gross = F.col("gross_amount")
    return baskets.withColumns(
        {
            "net_amount": round_money(gross - F.col("total_discount_amount")),
            "shipping_cost": shipping_cost(F.col("total_items"), gross),
        }
    )


def validate_carts(
    lines: DataFrame, users: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Summarise ``validate_cart_lines`` per cart: ``user_id``, ``first_seq``, ``record_count`` and rejection ``reasons``.

    Only flags and counts are aggregated, so memory per cart id is constant regardless of its row count.
    """
    user_keys = [*within, "user_id"]
    is_first_line = "zeroifnull(line_index) = 0"
    known_users = (
        users.select(*user_keys).dropna().distinct().withColumn("is_known", F.lit(True))
    )
    relevant_lines = lines.filter(" OR ".join((is_first_line, *LINE_ERROR_FLAGS)))
    flags = ("unknown_user", *LINE_ERROR_FLAGS)
    summary = (
        join_dimension(relevant_lines, known_users, user_keys)
        .withColumn("unknown_user", F.isnull("is_known"))
        .groupBy(*within, "cart_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("seq").alias("first_seq"),
            F.count_if(F.expr(is_first_line)).alias("record_count"),
            (F.min("user_id") != F.max("user_id")).alias("conflicting_users"),
            *(F.bool_or(name).alias(name) for name in flags),
        )
    )
    has_id = F.isnotnull("cart_id")
    checks = {"null_cart_id": ~has_id} | {
        name: has_id & F.col(name) for name in ("conflicting_users", *flags)
    }
    return summary.withColumn(REASONS, rejection_reasons(checks)).drop(
        "conflicting_users", *flags
    )


def derive_signup_dates(
    orders: DataFrame, within: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Derive each customer's ``signup_date`` from ``order_id`` and ``customer_id``, plus any aggregates in ``also``."""
    customer_id = F.col("customer_id")
    first_order_at = F.min(derived.order_timestamp(F.col("order_id"), customer_id))
    signup_date = derived.signup_date(customer_id, first_order_at).alias("signup_date")
    return orders.groupBy(*within, "customer_id").agg(signup_date, *also)


def with_time_and_payment(orders: DataFrame) -> DataFrame:
    """Add ``order_timestamp`` and ``payment_details``, derived from ``order_id`` and ``customer_id``."""
    ids = F.col("order_id"), F.col("customer_id")
    return orders.withColumns(
        {
            "order_timestamp": derived.order_timestamp(*ids),
            "payment_details": derived.payment_details(*ids),
        }
    )


def derive_order_fields(carts: DataFrame) -> DataFrame:
    """Derive the order timestamp, signup date and payment details for each cart-user pair, without validation."""
    orders = (
        carts.selectExpr("cart_id AS order_id", "user_id AS customer_id")
        .dropna()
        .distinct()
    )
    orders_with_signup = join_dimension(
        orders, derive_signup_dates(orders), ["customer_id"]
    )
    return with_time_and_payment(orders_with_signup).select(
        "order_id", "customer_id", "order_timestamp", "signup_date", "payment_details.*"
    )


def enrich(
    carts: DataFrame, users: DataFrame, products: DataFrame, within: Sequence[str] = ()
) -> ValidationResult:
    """Return one order document per valid cart, and the rows of invalid carts with their rejection reasons.

    Documents are sorted by ``order_sequence``, a zero-based index ordered by group and then by each cart's first
    arrival. Carts are validated before any lines are collected, so baskets are never built for rejected carts.
    Line-level validation only runs on the carts flagged by an id-based pre-check.
    """
    cart_keys = [*within, "cart_id"]
    input_metrics = Observation()
    rejected_metrics = Observation()
    catalogue, referenced_ids = run_in_parallel(
        carts.sparkSession,
        lambda: materialize(build_product_dimension(products, within)),
        lambda: materialize(_get_referenced_ids(carts, input_metrics, within)),
    )
    suspect_carts, clean_carts = split_by_candidate_keys(
        carts,
        _find_suspect_carts(carts, referenced_ids, users, catalogue, within),
        cart_keys,
        saved=True,
    )
    suspect_carts = materialize(suspect_carts)
    validation_results = materialize(
        validate_carts(
            validate_cart_lines(suspect_carts, catalogue, within), users, within
        )
    )
    is_valid = F.size(REASONS) == 0
    checked_carts = join_dimension(
        suspect_carts,
        validation_results.select(*cart_keys, "first_seq", REASONS),
        cart_keys,
        "inner",
    )
    checked_carts = materialize(
        _observe_counts(
            checked_carts,
            rejected_metrics,
            F.when(~is_valid, 1),
            F.when(~is_valid, F.array_size("products")),
        )
    )
    accepted_carts = validation_results.filter(is_valid).select(
        *cart_keys, "user_id", "first_seq"
    )

    clean_carts = clean_carts.withColumn("first_seq", F.col("seq"))
    orders = clean_carts.select(*accepted_carts.columns).union(accepted_carts)
    records = clean_carts.unionByName(checked_carts.filter(is_valid).drop(REASONS))
    record_count, line_count = (
        input_metrics.get[name] - rejected_metrics.get[name]
        for name in ("records", "lines")
    )
    documents = with_time_and_payment(
        _assemble_orders(
            orders, records, users, catalogue, record_count, line_count, within
        )
    )
    return ValidationResult(
        documents.select(*within, "order_id", "order_sequence", *DOCUMENT_COLUMNS),
        checked_carts.filter(~is_valid).drop("first_seq"),
    )


def _observe_counts(
    df: DataFrame, observation: Observation, records: Column, lines: Column
) -> DataFrame:
    """Attach ``observation`` to sum the ``records`` and ``lines`` counts while ``df`` is materialized."""
    return df.observe(
        observation,
        F.zeroifnull(F.sum(records)).alias("records"),
        F.zeroifnull(F.sum(lines)).alias("lines"),
    )


def _extract_references(carts: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the ``id`` of each record's user and of each line's product, distinguished by ``is_user``.

    A record that fails its own checks gets a null user id, so it is caught along with those referencing unknown ids.
    """
    is_invalid = F.isnull("cart_id") | has_any_error(basket_validation_checks())
    ids = F.concat(
        F.array(F.when(~is_invalid, F.col("user_id"))),
        F.coalesce("products.id", F.array()),
    )
    id_arrays = carts.select(*within, "cart_id", ids.alias("ids"))
    exploded_ids = id_arrays.select(
        *within, "cart_id", F.posexplode_outer("ids").alias("place", "id")
    )
    return exploded_ids.select(*within, "cart_id", F.expr("place = 0 AS is_user"), "id")


def _get_referenced_ids(
    carts: DataFrame, observation: Observation, within: Sequence[str]
) -> DataFrame:
    """Return the distinct ids from ``_extract_references``, counting ``records`` and ``lines`` in ``observation``."""
    is_user = F.col("is_user")
    reference_count = F.col("count")
    id_counts = (
        _extract_references(carts, within).groupBy(*within, *_REFERENCE_KEYS).count()
    )
    return _observe_counts(
        id_counts,
        observation,
        F.when(is_user, reference_count),
        F.when(~is_user, reference_count),
    ).drop("count")


def _find_suspect_carts(
    carts: DataFrame,
    referenced_ids: DataFrame,
    users: DataFrame,
    catalogue: DataFrame,
    within: Sequence[str],
) -> DataFrame:
    """Return the ids of all carts with multiple records or a validation error. May include false positives."""
    cart_keys = [*within, "cart_id"]
    reference_keys = [*within, *_REFERENCE_KEYS]
    known_users = users.selectExpr(*within, "true AS is_user", "user_id AS id")
    known_products = catalogue.filter("category IS NOT NULL").selectExpr(
        *within, "false AS is_user", "product_id AS id"
    )
    unknown_ids = referenced_ids.join(
        known_users.union(known_products), reference_keys, "left_anti"
    )
    suspect_references, _ = split_by_candidate_keys(
        _extract_references(carts, within), unknown_ids, reference_keys
    )
    return suspect_references.select(*cart_keys).union(
        find_duplicate_keys(carts, cart_keys).select(*cart_keys)
    )


def _assemble_orders(
    orders: DataFrame,
    records: DataFrame,
    users: DataFrame,
    catalogue: DataFrame,
    record_count: int,
    line_count: int,
    within: Sequence[str],
) -> DataFrame:
    """Build numbered baskets with customer profiles from ``orders`` (one row per valid cart) and their ``records``.

    Lines are shuffled once, directly to their range partition of the sorted output. Each partition receives the
    catalogue entries and profiles it needs, then prices, nests and numbers its orders locally.
    """
    spark = orders.sparkSession
    sort_keys = [*within, "first_seq", "cart_id"]
    product_keys = [*within, "product_id"]
    customer_keys = [*within, "customer_id"]
    customer_orders = orders.withColumns(
        {"order_id": F.col("cart_id"), "customer_id": F.col("user_id")}
    )
    profile = F.struct(
        F.col("customer_id").alias("id"), "name", "email", "city", "signup_date"
    )
    partition_count = estimate_partition_count(spark, line_count * _ROWS_PER_LINE)
    partition_id = range_partition_id(orders, sort_keys, record_count, partition_count)
    customer_orders = customer_orders.withColumn(_PARTITION_ID, partition_id)
    lines = _explode_cart_lines(
        records.withColumn(_PARTITION_ID, partition_id), [_PARTITION_ID, *within]
    )

    def repartition(df: DataFrame) -> DataFrame:
        return df.repartitionById(partition_count, _PARTITION_ID)

    pruned_catalogue = _prune_catalogue(lines, catalogue, product_keys)
    signups = derive_signup_dates(
        customer_orders,
        within,
        also=[F.collect_set(_PARTITION_ID).alias(_PARTITION_ID)],
    )
    customers = signups.join(
        build_customer_dimension(users, within), customer_keys
    ).withColumn(_PARTITION_ID, F.explode(_PARTITION_ID))
    priced = _apply_pricing(
        repartition(lines).join(
            repartition(pruned_catalogue).hint("merge"), [_PARTITION_ID, *product_keys]
        ),
        [_PARTITION_ID, *within],
    )
    documents = _aggregate_baskets(priced, [_PARTITION_ID, *within]).join(
        repartition(customers).hint("merge"), [_PARTITION_ID, *customer_keys]
    )

    partition_sizes = dict(customer_orders.groupBy(_PARTITION_ID).count().collect())
    partition_offsets = F.lit(
        list(
            accumulate(
                (partition_sizes.get(index, 0) for index in range(partition_count)),
                initial=0,
            )
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(_PARTITION_ID).orderBy(*within, "first_seq", "order_id")
    )
    sequence = F.get(partition_offsets, _PARTITION_ID).cast("bigint") + row_number - 1
    return documents.withColumns({"order_sequence": sequence, "customer": profile})


def _prune_catalogue(
    lines: DataFrame, catalogue: DataFrame, product_keys: Sequence[str]
) -> DataFrame:
    """Return the category of each product per partition, with other catalogue fields only where a line lacks them."""
    reported_columns = {
        "title": "reported_title",
        "price": "price_cents",
        "discount_percentage": "discount_percentage_cents",
    }
    missing_flags = (
        F.bool_or(F.isnull(column)).alias(f"lacks_{field}")
        for field, column in reported_columns.items()
    )
    entries = join_dimension(
        lines.groupBy(_PARTITION_ID, *product_keys).agg(*missing_flags),
        catalogue,
        product_keys,
        "inner",
    )
    fallback_columns = (
        F.when(F.col(f"lacks_{field}"), F.col(field)).alias(field)
        for field in reported_columns
    )
    return entries.select(_PARTITION_ID, *product_keys, "category", *fallback_columns)


def _aggregate_baskets(lines: DataFrame, within: Sequence[str]) -> DataFrame:
    """Collect each order's priced lines into an array, preserving line order, and compute its totals."""
    item = F.struct(
        F.col("product_id").alias("id"),
        "title",
        "category",
        "price",
        "quantity",
        "discount",
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("seq", "line_index", item.alias("item")))
    )
    grouped = lines.groupBy(
        *within,
        F.col("user_id").alias("customer_id"),
        F.col("cart_id").alias("order_id"),
    )
    baskets = grouped.agg(
        F.min("seq").alias("first_seq"),
        sorted_lines["item"].alias("products"),
        *basket_aggregates(),
    )
    return with_net_and_shipping(baskets)
