"""Parsing, profiling and validation of the JSON records in snapshot files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_values import integer_at, list_at
from orderloom.functions.money import round_money
from orderloom.functions.text import clean_email, trimmed_name
from orderloom.operators.keyed import join_dimension
from orderloom.operators.ordering import with_previous_row
from orderloom.operators.records import (
    missing_keys_expr,
    cart_columns,
    cart_line,
    nested_objects,
    order_columns,
    product_columns,
)
from orderloom.operators.snapshot_files import (
    describe_files,
    explode_records_with_metadata,
    explode_file_records,
)
from orderloom.schemas import (
    ORDER_RESOURCES,
    RAW_RESOURCES,
    REQUIRED_KEYS,
    REQUIRED_NESTED_KEYS,
)
from orderloom.session import materialize

RECORD_LOCATION_COLUMNS = ("file_path", "record_index")


def scan_records(files: DataFrame) -> DataFrame:
    """Return every record from the readable files as JSON, with its position and id."""
    record = F.col("record")
    is_order = F.col("dataset_name").isin(*ORDER_RESOURCES)
    record_id = F.when(is_order, integer_at(record, "order_id")).otherwise(
        integer_at(record, "id")
    )
    records = explode_file_records(files, with_json=True)
    return records.select(
        *RECORD_LOCATION_COLUMNS,
        "dataset_name",
        record_id.alias("record_id"),
        "record_json",
    )


def find_missing_required_keys(files: DataFrame) -> DataFrame:
    """Find raw records that are missing a required key. A key with a null value counts as present."""
    missing_keys = missing_keys_expr(F.col("dataset_name"))
    records = explode_file_records(
        files.filter(F.col("dataset_name").isin(*RAW_RESOURCES))
    )
    checked = records.select(
        *RECORD_LOCATION_COLUMNS, "dataset_name", missing_keys.alias("missing_keys")
    )
    return checked.filter("missing_keys != ''")


def compute_field_coverage(files: DataFrame) -> DataFrame:
    """Count present keys and non-null values per readable file and required or observed top-level field."""
    records = explode_records_with_metadata(files).withColumn(
        "required", _required_keys_expr(REQUIRED_KEYS)
    )
    # Add the required fields to the first record's keys so they get a row even if no record has them.
    field_names = F.expr(
        "array_union(map_keys(members), if(record_index > 0 OR record_count IS NULL, array(), required))"
    )
    fields = (
        records.withColumn(
            "members",
            F.expr("coalesce(try_cast(record AS map<string, variant>), map())"),
        )
        .withColumn("field_name", F.explode(field_names))
        .selectExpr(
            "*",
            "array_contains(required, field_name) AS is_required",
            "members[field_name] AS value",
        )
    )
    coverage = fields.groupBy(
        "file_path", "field_name", "is_required", "record_count"
    ).agg(
        F.count("value").alias("with_key"),
        F.count_if(F.isnotnull("value") & ~F.is_variant_null("value")).alias(
            "with_value"
        ),
    )
    return coverage.withColumn(
        "finding", _classify_coverage("record_count", "empty_input")
    )


def compute_nested_field_coverage(files: DataFrame) -> DataFrame:
    """Count the customer and line item objects that have each required field, per readable cart or order file.

    Without this check, a renamed field would look like missing values, and a missing price like zero revenue.
    """
    records = explode_records_with_metadata(
        files.filter(F.col("dataset_name").isin(*REQUIRED_NESTED_KEYS)), spread=True
    )
    required_paths = F.when(
        F.isnull("fault"), _required_keys_expr(REQUIRED_NESTED_KEYS)
    )

    def build_null_flags(path: Column) -> Column:
        parents = F.when(path.startswith("customer."), F.col("customer")).otherwise(
            F.col("products")
        )
        field_name = F.substring_index(path, ".", -1)
        is_null = F.transform(
            parents,
            lambda parent: F.when(
                parent[field_name].isNotNull(), F.is_variant_null(parent[field_name])
            ),
        )
        return F.struct(path.alias("field_path"), is_null.alias("is_null"))

    def sum_array_sizes(array_expr: str, alias: str) -> Column:
        return F.expr(f"zeroifnull(sum(array_size({array_expr}))) AS {alias}")

    nested = records.withColumns(
        {name: nested_objects(name) for name in ("customer", "products")}
    )
    fields = nested.select(
        "file_path", F.inline(F.transform(required_paths, build_null_flags))
    )
    coverage = fields.groupBy("file_path", "field_path").agg(
        sum_array_sizes("is_null", "parent_count"),
        sum_array_sizes("array_compact(is_null)", "with_key"),
        sum_array_sizes("filter(is_null, flag -> NOT flag)", "with_value"),
    )
    return coverage.withColumn(
        "finding", _classify_coverage("parent_count", "no_parents")
    )


def _required_keys_expr(keys_by_dataset: Mapping[str, Sequence[str]]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("dataset_name") == name, F.lit(list(keys)))
            for name, keys in keys_by_dataset.items()
        ),
        F.array(),
    )


def _classify_coverage(total_column: str, empty_label: str) -> Column:
    return (
        F.when(F.col(total_column) == 0, empty_label)
        .when(F.col("with_key") == 0, "missing_column")
        .when(F.col("with_key") < F.col(total_column), "sparse")
        .otherwise("complete")
    )


def parse_catalogue(files: DataFrame) -> DataFrame:
    """Parse catalogue records, listing a missing or malformed id and a malformed price in ``bad_fields``."""
    bad_fields = F.concat_ws(
        ",",
        F.when(F.isnull("product_id"), "product_id"),
        F.when(F.col("malformed_price"), "price"),
    )
    discount = F.coalesce("discount_percentage", F.lit(0.0)).alias(
        "discount_percentage"
    )
    parsed = _get_dataset_records(files, "products").withColumns(product_columns())
    return parsed.select(
        *RECORD_LOCATION_COLUMNS,
        "product_id",
        "title",
        "category",
        "price",
        discount,
        bad_fields.alias("bad_fields"),
    )


def parse_cart_lines(files: DataFrame) -> DataFrame:
    """Parse cart line items, listing missing or malformed integer fields in ``bad_fields``."""
    raw_lines = list_at(F.col("record"), "products")
    lines = (
        _get_dataset_records(files, "carts")
        .withColumns(cart_columns())
        .select(
            *RECORD_LOCATION_COLUMNS,
            "cart_id",
            "user_id",
            F.posexplode(raw_lines).alias("position", "line"),
        )
        .withColumn("line", cart_line(F.col("line")))
        .selectExpr(
            *RECORD_LOCATION_COLUMNS,
            "bigint(position) AS line_index",
            "cart_id",
            "user_id",
            "line.id AS product_id",
            *(
                f"line.{name}"
                for name in (
                    "quantity",
                    "price",
                    "total",
                    "discount_percentage",
                    "discounted_total",
                )
            ),
        )
    )
    integer_columns = ("cart_id", "user_id", "product_id", "quantity")
    return lines.withColumn(
        "bad_fields",
        F.concat_ws(",", *(F.when(F.isnull(name), name) for name in integer_columns)),
    )


def parse_order_headers(files: DataFrame) -> DataFrame:
    """Parse, flatten and clean each order document's header, adding an ``is_valid`` flag."""
    required_fields = (
        "order_id",
        "customer.id",
        "order_timestamp",
        "customer.signup_date",
    )
    is_valid = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in required_fields)
    ) & ~F.col("malformed_shipping")
    parsed = _get_dataset_records(files, *ORDER_RESOURCES).withColumns(order_columns())
    return parsed.select(
        *RECORD_LOCATION_COLUMNS,
        "order_id",
        F.col("customer.id").alias("customer_id"),
        "order_timestamp",
        round_money(F.col("shipping_cost")).alias("shipping_cost"),
        trimmed_name(F.col("customer.name")).alias("full_name"),
        clean_email(F.col("customer.email")).alias("email"),
        "customer.city",
        "customer.signup_date",
        is_valid.alias("is_valid"),
    )


def detect_catalogue_changes(files: DataFrame) -> DataFrame:
    """Detect products added, removed or changed between each shop's consecutive readable product files."""
    product_files = describe_files(files.filter("dataset_name = 'products'")).select(
        "shop_id", "file_path", "record_count"
    )
    readable_files = (
        materialize(product_files)
        .filter("record_count IS NOT NULL")
        .drop("record_count")
    )
    # Each file is "new" when compared with the previous file and "old" when compared with the next.
    comparison_sides = (
        with_previous_row(readable_files, ["shop_id"], ["file_path"])
        .filter("previous IS NOT NULL")
        .selectExpr(
            "shop_id",
            "file_path AS later_path",
            "previous.file_path AS old",
            "file_path AS new",
        )
        .unpivot(["shop_id", "later_path"], ["old", "new"], "side", "file_path")
    )
    products = (
        _get_dataset_records(files, "products")
        .withColumns(product_columns())
        .filter("product_id IS NOT NULL")
    )
    product_versions = products.select(
        *RECORD_LOCATION_COLUMNS,
        "product_id",
        F.struct("title", "category", "price").alias("entry"),
    )

    def get_first_entry(side: str) -> Column:
        return F.min_by(
            "entry", F.when(F.col("side") == side, F.col("record_index"))
        ).alias(side)

    return (
        join_dimension(product_versions, comparison_sides, ["file_path"], "inner")
        .groupBy("later_path", "product_id", "shop_id")
        .agg(get_first_entry("old"), get_first_entry("new"))
        .filter("NOT old <=> new")
        .select(
            F.col("later_path").alias("file_path"),
            "product_id",
            "shop_id",
            F.when(F.isnull("old"), "added")
            .when(F.isnull("new"), "removed")
            .otherwise("changed")
            .alias("change_type"),
            *(
                F.col(side)[name].alias(f"{side}_{name}")
                for name in ("price", "category")
                for side in ("old", "new")
            ),
        )
    )


def _get_dataset_records(files: DataFrame, *datasets: str) -> DataFrame:
    return explode_file_records(
        files.filter(F.col("dataset_name").isin(*datasets)), spread=True
    )
