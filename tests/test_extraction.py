import json
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from orderloom.errors import ExtractionError
from orderloom.plans.extract import EXTRACTION_ERRORS, require_saved, run_extraction
from orderloom.sources.inputs import read_extracted_run, read_latest_raw
from orderloom.sources.shop_api import (
    HttpPageSource,
    RecordedPageSource,
    RetryPolicy,
    http_get,
)
from orderloom.sources.snapshots import SnapshotStore
from tests.builders import read_column_in_file_order
from tests.compare import rows

RECORD_COUNT_COLUMNS = ("run_id", "record_count")
NO_BACKOFF_POLICY = RetryPolicy(backoff_seconds=0)
RECORDS = {
    "carts": [
        {"id": n, "userId": 1, "products": [{"id": 1, "quantity": "2"}], "note": 10.0}
        for n in range(23)
    ],
    "users": [{"id": 1, "firstName": "Mira", "lastName": "Holt", "email": None}],
    "products": [
        {"id": n, "title": "Saw", "category": "tools", "price": 9.5} for n in range(5)
    ],
}


@dataclass
class FakeShopApi:
    """Fake HTTP transport that serves paginated test records and logs every request to a file."""

    request_log: Path
    records: dict = field(default_factory=lambda: RECORDS)
    longest_page: int = 100
    states_total: bool = True
    failures: dict = field(default_factory=dict)

    def __call__(self, url, timeout_seconds):
        url_parts = urlsplit(url)
        resource = url_parts.path.strip("/")
        query = {name: int(value) for name, value in parse_qsl(url_parts.query)}
        with self.request_log.open("a") as log:
            log.write(f"{resource}@{query['skip']}\n")
        failures = self.failures.get((resource, query["skip"]), [])
        attempt = self.requests().count(f"{resource}@{query['skip']}")
        if attempt <= len(failures):
            return failures[attempt - 1], None
        body = {
            resource: self.records[resource][query["skip"] :][
                : min(query["limit"], self.longest_page)
            ]
        }
        return 200, json.dumps(
            body | ({"total": len(self.records[resource])} if self.states_total else {})
        )

    def requests(self):
        return self.request_log.read_text().split()


@pytest.fixture
def shop(tmp_path):
    return FakeShopApi(tmp_path / "requests.txt")


@pytest.fixture
def extract(spark, shop, tmp_path):
    def run(*resources):
        source = HttpPageSource(
            "https://shop.example/", page_size=4, connections=3, transport=shop
        )
        return run_extraction(
            spark, source, tmp_path, resources or tuple(RECORDS), NO_BACKOFF_POLICY
        )

    return run


def test_collections_are_saved_unchanged_and_in_order(
    spark, shop, extract, tmp_path, many_partitions
):
    require_saved(extract())
    snapshot = SnapshotStore(spark, tmp_path, "carts").current()
    expected_json = [
        json.dumps(record, separators=(",", ":")) for record in RECORDS["carts"]
    ]
    assert (
        read_column_in_file_order(f"{snapshot.path}/records", "record_json")
        == expected_json
    )
    assert rows(snapshot.read("collections"), "endpoint", "record_count") == [
        ("https://shop.example/carts", 23)
    ]
    assert len(shop.requests()) == len(set(shop.requests())) == 6 + 1 + 2
    carts_df = read_latest_raw(spark, tmp_path)["carts"].rows
    assert rows(carts_df, "cart_id", "products.quantity") == [
        (n, [2]) for n in range(23)
    ]


def test_short_pages_and_transient_failures_cause_no_data_loss(shop, extract):
    shop.longest_page, shop.failures = 3, {
        ("carts", 0): [None, 429, 503],
        ("carts", 3): [500],
    }
    assert rows(extract("carts"), "outcome", "record_count") == [("saved", 23)]


def test_reads_only_first_page_when_total_is_missing(shop, extract):
    shop.states_total = False
    assert rows(extract("carts"), "outcome", "record_count") == [("saved", 4)]


@pytest.mark.parametrize(
    ("statuses", "cause", "attempts"),
    [([404], "refused", 1), ([503] * 9, "retries_exhausted", 4)],
)
def test_failed_page_aborts_extraction(
    spark, shop, extract, tmp_path, statuses, cause, attempts
):
    shop.failures = {("carts", 8): statuses}
    outcomes_df = extract()
    assert rows(outcomes_df, "resource_name", "outcome") == [
        ("carts", "fetch_failed"),
        ("products", "skipped"),
        ("users", "skipped"),
    ]
    assert shop.requests().count("carts@8") == attempts
    assert all(request.startswith("carts@") for request in shop.requests())
    assert all(
        SnapshotStore(spark, tmp_path, resource).latest() is None
        for resource in RECORDS
    )
    with pytest.raises(ExtractionError, match=f"{cause} at offset 8"):
        require_saved(outcomes_df)


def test_invalid_collection_preserves_previous_snapshot(spark, shop, extract, tmp_path):
    extract("products")
    previous_snapshot = SnapshotStore(spark, tmp_path, "products").current()
    shop.records = {
        "products": [*RECORDS["products"], RECORDS["products"][1] | {"id": 1.0}]
    }
    assert rows(extract("products"), "outcome", "record_count") == [
        ("duplicate_ids", 6)
    ]
    assert SnapshotStore(spark, tmp_path, "products").current() == previous_snapshot


def test_reports_records_that_fail_validation(spark, shop, extract, tmp_path):
    product = RECORDS["products"][3]
    id_variants = [product | {"id": value} for value in (3.0, "3", None, None)]
    shop.records = {
        "products": [product, *id_variants, {"id": 3, "Price": 1, "title": None}, 7, 7]
    }
    with pytest.raises(
        ExtractionError, match=r"missing_keys \(record 5 lacks category,price\)"
    ):
        require_saved(extract("products"))
    errors_df = (
        SnapshotStore(spark, tmp_path, EXTRACTION_ERRORS).current().rejected("records")
    )
    assert rows(
        errors_df, "record_index", "fault", "record_id", "missing_keys", "first_index"
    ) == [
        (1, "duplicate_id", 3, None, 0),
        (4, "duplicate_id", None, None, 3),
        (5, "duplicate_id", 3, None, 0),
        (5, "missing_keys", 3, "category,price", None),
        *(
            (index, "missing_keys", None, "id,title,category,price", None)
            for index in (6, 7)
        ),
    ]


def test_saved_runs_from_recorded_responses_can_be_read_back(
    spark, messy_dir, tmp_path
):
    outcomes_df = run_extraction(
        spark, RecordedPageSource(f"{messy_dir}/api_responses.parquet"), tmp_path
    )
    saved_counts = rows(
        outcomes_df.filter("resource_name = 'carts' AND outcome = 'saved'"),
        *RECORD_COUNT_COLUMNS,
    )
    snapshot = SnapshotStore(spark, tmp_path, "carts").current()
    assert rows(snapshot.read().groupBy("run_id").count()) == saved_counts
    assert rows(snapshot.read("collections"), *RECORD_COUNT_COLUMNS) == saved_counts

    (run_id, product_count), *_ = rows(
        outcomes_df.filter("resource_name = 'products' AND outcome = 'saved'"),
        *RECORD_COUNT_COLUMNS,
    )
    assert (
        read_extracted_run(spark, tmp_path, run_id)["products"].rows.count()
        == product_count
    )


def test_retry_policy_uses_exponential_backoff():
    assert RetryPolicy().waits() == [0, 1, 2, 4]


def test_unreachable_url_is_treated_as_network_error(tmp_path):
    assert http_get((tmp_path / "absent").as_uri(), 1) == (None, None)


def test_unknown_resource_raises(extract):
    with pytest.raises(ValueError, match="Unknown resources"):
        extract("coupons")
