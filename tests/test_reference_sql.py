"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

from tests.compare import assert_same
from tillroll.plans import baskets, cleaning, reports, segments, warehouse

CASES = [
    (cleaning.clean_lines, cleaning.CLEAN_LINES_SQL),
    (cleaning.time_anchors, cleaning.TIME_ANCHORS_SQL),
    (cleaning.history_future_split, cleaning.HISTORY_FUTURE_SPLIT_SQL),
    (cleaning.cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL),
    (cleaning.duplicate_count, cleaning.DUPLICATE_COUNT_SQL),
    (cleaning.missing_values, cleaning.MISSING_VALUES_SQL),
    (cleaning.table_shape, cleaning.TABLE_SHAPE_SQL),
    (cleaning.describe_line_numbers, cleaning.DESCRIBE_LINE_NUMBERS_SQL),
    (cleaning.describe_rfm, cleaning.DESCRIBE_RFM_SQL),
    (cleaning.dataset_profile, cleaning.DATASET_PROFILE_SQL),
    (warehouse.dim_customer, warehouse.DIM_CUSTOMER_SQL),
    (warehouse.dim_product, warehouse.DIM_PRODUCT_SQL),
    (warehouse.dim_time, warehouse.DIM_TIME_SQL),
    (warehouse.fact_sales, warehouse.FACT_SALES_SQL),
    (warehouse.customer_rfm, warehouse.CUSTOMER_RFM_SQL),
    (warehouse.rfm_as_of_split, warehouse.RFM_AS_OF_SPLIT_SQL),
    (warehouse.future_spend, warehouse.FUTURE_SPEND_SQL),
    (warehouse.clv_dataset, warehouse.CLV_DATASET_SQL),
    (warehouse.customer_items, warehouse.CUSTOMER_ITEMS_SQL),
    (warehouse.fact_preview, warehouse.FACT_PREVIEW_SQL),
    (reports.star_monthly_revenue, reports.STAR_MONTHLY_REVENUE_SQL),
    (reports.star_top_countries, reports.STAR_TOP_COUNTRIES_SQL),
    (reports.star_top_products, reports.STAR_TOP_PRODUCTS_SQL),
    (reports.star_quarter_by_country, reports.STAR_QUARTER_BY_COUNTRY_SQL),
    (reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    (reports.revenue_by_weekday, reports.REVENUE_BY_WEEKDAY_SQL),
    (reports.revenue_by_hour, reports.REVENUE_BY_HOUR_SQL),
    (reports.customer_kpis, reports.CUSTOMER_KPIS_SQL),
    (reports.country_share_of_top_ten, reports.COUNTRY_SHARE_OF_TOP_TEN_SQL),
    (reports.top_countries, reports.TOP_COUNTRIES_SQL),
    (reports.top_products, reports.TOP_PRODUCTS_SQL),
    (reports.customer_ids, reports.CUSTOMER_IDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same(job(spark, tables), tables, sql)


SEGMENT_CASES = [
    (segments.rfm_standardize, segments.RFM_STANDARDIZE_SQL),
    (segments.assign_segments, segments.ASSIGN_SEGMENTS_SQL),
    (segments.segment_sizes, segments.SEGMENT_SIZES_SQL),
    (segments.segment_profiles, segments.SEGMENT_PROFILES_SQL),
    (segments.silhouette_score, segments.SILHOUETTE_SCORE_SQL),
    (segments.calinski_harabasz_score, segments.CALINSKI_HARABASZ_SCORE_SQL),
    (segments.davies_bouldin_score, segments.DAVIES_BOULDIN_SCORE_SQL),
    (segments.probe_profiles, segments.PROBE_PROFILES_SQL),
    (segments.customer_vs_segment, segments.CUSTOMER_VS_SEGMENT_SQL),
    (segments.customer_position, segments.CUSTOMER_POSITION_SQL),
    (segments.segment_monthly_revenue, segments.SEGMENT_MONTHLY_REVENUE_SQL),
    (segments.rfm_histograms, segments.RFM_HISTOGRAMS_SQL),
    (segments.rfm_density_curves, segments.RFM_DENSITY_CURVES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SEGMENT_CASES, ids=[c[0].__name__ for c in SEGMENT_CASES])
def test_segment_job_matches_reference_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same(job(spark, tables), tables, sql)


BASKET_CASES = [
    (baskets.uk_baskets, baskets.UK_BASKETS_SQL),
    (baskets.market_item_sets, baskets.MARKET_ITEM_SETS_SQL),
    (baskets.purchase_preview, baskets.PURCHASE_PREVIEW_SQL),
    (baskets.recommend_from_saved_rules, baskets.RECOMMEND_FROM_SAVED_RULES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", BASKET_CASES, ids=[c[0].__name__ for c in BASKET_CASES])
def test_basket_job_matches_reference_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same(job(spark, tables), tables, sql)
