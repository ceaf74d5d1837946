"""Explicit schemas for all input tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE, TIMESTAMP = DateType(), TimestampType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


API_RESPONSES = struct(
    run_id=LONG,
    resource_name=TEXT,
    page_skip=LONG,
    page_limit=INT,
    attempt=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body_text=TEXT,
)

SNAPSHOT_FILES = struct(
    file_path=TEXT,
    shop_id=LONG,
    dataset_name=TEXT,
    written_at=TIMESTAMP,
    file_text=TEXT,
)

CART_LINE = struct(
    id=LONG,
    title=TEXT,
    price=DOUBLE,
    quantity=LONG,
    total=DOUBLE,
    discount_percentage=DOUBLE,
    discounted_total=DOUBLE,
)

CARTS = struct(seq=LONG, cart_id=LONG, user_id=LONG, products=ArrayType(CART_LINE))

USERS = struct(
    seq=LONG,
    user_id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    address=struct(city=TEXT),
)

PRODUCTS = struct(
    seq=LONG,
    product_id=LONG,
    title=TEXT,
    category=TEXT,
    price=DOUBLE,
    discount_percentage=DOUBLE,
)

ORDER_LINE = struct(
    id=LONG, title=TEXT, category=TEXT, price=DOUBLE, quantity=LONG, discount=DOUBLE
)

ORDER_DOCUMENTS = struct(
    seq=LONG,
    order_id=LONG,
    order_timestamp=TIMESTAMP,
    customer=struct(id=LONG, name=TEXT, email=TEXT, city=TEXT, signup_date=DATE),
    products=ArrayType(ORDER_LINE),
    payment_details=struct(
        payment_method=TEXT, payment_status=TEXT, transaction_id=TEXT
    ),
    shipping_cost=DOUBLE,
)

STAGED_CUSTOMERS = struct(
    customer_id=LONG,
    batch_at=TIMESTAMP,
    full_name=TEXT,
    email=TEXT,
    email_domain=TEXT,
    city=TEXT,
    customer_tenure_days=LONG,
    total_orders=LONG,
    total_spent=DOUBLE,
    avg_order_value=DOUBLE,
    lifetime_value_score=DOUBLE,
    customer_segment=TEXT,
)

STAGED_ORDERS = struct(
    order_id=LONG,
    batch_at=TIMESTAMP,
    customer_id=LONG,
    order_date=DATE,
    order_hour=LONG,
    total_items=LONG,
    gross_amount=DOUBLE,
    total_discount_amount=DOUBLE,
    net_amount=DOUBLE,
    final_amount=DOUBLE,
    discount_ratio=DOUBLE,
    order_complexity_score=LONG,
    dominant_category=TEXT,
)

WAREHOUSE_CUSTOMERS = struct(
    customer_id=LONG,
    full_name=TEXT,
    email=TEXT,
    email_domain=TEXT,
    city=TEXT,
    customer_tenure_days=INT,
    total_orders=INT,
    total_spent=MONEY,
    avg_order_value=MONEY,
    lifetime_value_score=DecimalType(7, 2),
    customer_segment=TEXT,
)

WAREHOUSE_ORDERS = struct(
    order_id=LONG,
    customer_id=LONG,
    order_date=DATE,
    order_hour=ShortType(),
    total_items=INT,
    gross_amount=MONEY,
    total_discount_amount=MONEY,
    net_amount=MONEY,
    final_amount=MONEY,
    discount_ratio=DecimalType(8, 4),
    order_complexity_score=INT,
    dominant_category=TEXT,
)

CUSTOMER_DELETIONS = struct(customer_id=LONG, requested_at=TIMESTAMP)

TABLES = {
    "api_responses": API_RESPONSES,
    "snapshot_files": SNAPSHOT_FILES,
    "carts": CARTS,
    "shop_users": USERS,
    "products": PRODUCTS,
    "order_documents": ORDER_DOCUMENTS,
    "staged_customers": STAGED_CUSTOMERS,
    "staged_orders": STAGED_ORDERS,
    "warehouse_customers": WAREHOUSE_CUSTOMERS,
    "warehouse_orders": WAREHOUSE_ORDERS,
    "customer_deletions": CUSTOMER_DELETIONS,
}

# Shop API resources in extraction order, and the order datasets derived from them.
RAW_RESOURCES = ("carts", "users", "products")
ENRICHED_ORDERS, SYNTHETIC_ORDERS = ORDER_RESOURCES = (
    "enriched_orders",
    "synthetic_orders",
)

# Required top-level keys for each dataset's JSON records.
ORDER_KEYS = ("order_id", "order_timestamp", "customer", "products", "shipping_cost")
REQUIRED_KEYS = {
    "carts": ("id", "userId", "products"),
    "users": ("id", "firstName", "lastName", "email"),
    "products": ("id", "title", "category", "price"),
    ENRICHED_ORDERS: ORDER_KEYS,
    SYNTHETIC_ORDERS: ORDER_KEYS,
}

# Required nested keys for a record's customer and line items.
NESTED_ORDER_KEYS = (
    *(f"customer.{name}" for name in ("id", "name", "email", "city", "signup_date")),
    *(
        f"products.{name}"
        for name in ("id", "category", "price", "quantity", "discount")
    ),
)
REQUIRED_NESTED_KEYS = {
    "carts": ("products.id", "products.quantity"),
    ENRICHED_ORDERS: NESTED_ORDER_KEYS,
    SYNTHETIC_ORDERS: NESTED_ORDER_KEYS,
}
