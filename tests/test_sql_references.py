"""Each job with a SQL statement of its result must agree with DuckDB running that SQL.

Runs on the smallest scale and on a copy of the tables with NULLs, repeated
rows and repeated keys.
"""

import importlib
import os

import pytest

from tests.oracle import compare

JOBS = {
    "tabpredict.plans.firm": [
        "firm_panel_complete", "firm_exit_labels", "firm_fast_growth_labels", "fast_growth_by_year",
        "firm_sales_growth", "firm_age_new", "firm_ratio_features", "drop_constant_flags", "ceo_age_impute",
        "labor_avg_impute", "industry_category", "fixed_asset_turnover", "growth_sample", "exit_by_industry",
        "exit_rate_by_year", "drop_sparse_columns", "firm_cohort_survival",
        "industry_sales_flows"],
    "tabpredict.plans.profiling": [
        "missing_profile", "numeric_summary", "describe_column", "frequency_table", "crosstab", "range_violations",
        "duplicate_report"],
    "tabpredict.plans.wage": [
        "wage_sample_extract", "wage_state_tiers", "wage_features", "distinct_counts", "state_wage_floor_gap",
        "wage_by_education", "repeat_interviews", "wage_age_curve", "sex_wage_gap"],
    "tabpredict.plans.listing": [
        "listing_features", "sample_funnel", "price_histogram", "box_stats", "listing_price_change",
        "trend_fit", "standardize_features", "listing_turnover", "snapshot_drift",
        "amenity_price_premium"],
    "tabpredict.streaming.ingest": [
        "wage_sample_stream", "listing_scrape_stream", "listing_latest_state", "firm_panel_upsert",
        "wage_quarantine_report"],
    "tabpredict.sources.tables": ["csv_round_trip"],
}
CASES = [(m, n) for m, names in JOBS.items() for n in names]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_job_matches_sql(spark, module, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    mod = importlib.import_module(module)
    job = getattr(mod, name)
    sql = getattr(mod, name.upper() + "_SQL")
    problems = compare(job(spark, folder), sql, folder)
    assert not problems, "\n".join(problems)
