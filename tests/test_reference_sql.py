"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import importlib
import os

import pytest

from sql_compare import assert_same, duck_connection

QUERIES = {
    "malthouse.plans.layers": [
        "bronze_to_silver", "silver_to_gold", "measure_total", "table_shape", "column_profile",
        "sort_desc", "top_k", "preview",
    ],
    "malthouse.plans.history": [
        "daily_snapshot_stats", "snapshot_changes", "first_and_last_seen", "field_change_counts",
        "brewery_history_scd2", "conflicting_id_payloads", "late_landed_batches", "silver_current_upsert",
        "duplicate_rows_removed", "gold_change_between_days", "silver_change_feed", "silver_expectations",
        "silver_partition_refresh", "type_transitions",
    ],
    "malthouse.plans.ingest": ["page_plan", "bad_page_responses", "fetch_reconciliation", "page_overlap_records", "fetch_run_times"],
    "malthouse.plans.reports": [
        "coordinate_cleaning_report", "unparseable_coordinates", "text_normalization_loss",
        "normalized_city_collisions", "colocated_breweries", "silver_partition_sizes",
        "count_rollup_country_state", "top_cities_per_country", "type_share_by_country",
        "country_bounding_boxes", "missing_coordinate_estimates", "duplicate_listing_clusters", "swapped_coordinates",
        "nearest_breweries",
    ],
    "malthouse.plans.streams": ["streaming_gold_counts", "streaming_late_cutoff_counts", "streaming_file_validation"],
    "malthouse.plans.bronze": ["date_partitioned_bronze_write"],
    "malthouse.plans.refresh": ["gated_refresh"],
    "malthouse.plans.service": ["service_refresh"],
    "malthouse.plans.records": ["json_scan", "conform_types", "mirror_agreement"],
    "malthouse.plans.rebuild": ["landed_json_to_silver"],
    "malthouse.plans.repair": ["bronze_repair"],
    "malthouse.plans.failover": ["mirror_failover"],
    "malthouse.plans.growth": ["silver_daily_append", "load_report"],
}
CASES = [(m, q) for m, names in QUERIES.items() for q in names]
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duck_connection(os.path.join(data_root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("module,name", CASES)
def test_query_matches_reference_sql(spark, data_root, connections, module, name, scale):
    mod = importlib.import_module(module)
    sql = getattr(mod, name.upper() + "_SQL")
    tables = os.path.join(data_root, scale)
    assert_same(getattr(mod, name)(spark, tables), connections[scale], sql)
