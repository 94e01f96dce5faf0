"""Batch jobs over the stored posting table against their reference SQL."""

from __future__ import annotations

import pytest

from hirescope.plans import analysis as A

from .conftest import assert_same, duck

CASES = [
    (A.scan_stored_postings, A.SCAN_STORED_POSTINGS_SQL),
    (A.null_counts, A.NULL_COUNTS_SQL),
    (A.duplicate_groups, A.DUPLICATE_GROUPS_SQL),
    (A.audit_stored_postings, A.AUDIT_STORED_POSTINGS_SQL),
    (A.drop_incomplete_postings, A.DROP_INCOMPLETE_POSTINGS_SQL),
    (A.deduplicate_postings, A.DEDUPLICATE_POSTINGS_SQL),
    (A.deduplicate_by_base_link, A.DEDUPLICATE_BY_BASE_LINK_SQL),
    (A.assign_content_id, A.ASSIGN_CONTENT_ID_SQL),
    (A.posted_date_parts, A.POSTED_DATE_PARTS_SQL),
    (A.prepare_analysis_postings, A.PREPARE_ANALYSIS_POSTINGS_SQL),
    (A.table_shape, A.TABLE_SHAPE_SQL),
    (A.count_distinct_companies, A.COUNT_DISTINCT_COMPANIES_SQL),
    (A.postings_by_company, A.POSTINGS_BY_COMPANY_SQL),
    (A.postings_by_title, A.POSTINGS_BY_TITLE_SQL),
    (A.postings_by_month, A.POSTINGS_BY_MONTH_SQL),
    (A.postings_by_day, A.POSTINGS_BY_DAY_SQL),
    (A.postings_by_year_month, A.POSTINGS_BY_YEAR_MONTH_SQL),
    (A.postings_by_posted_date, A.POSTINGS_BY_POSTED_DATE_SQL),
    (A.postings_by_weekday, A.POSTINGS_BY_WEEKDAY_SQL),
    (A.postings_by_category, A.POSTINGS_BY_CATEGORY_SQL),
    (A.category_by_month, A.CATEGORY_BY_MONTH_SQL),
    (A.top_companies, A.TOP_COMPANIES_SQL),
    (A.top_titles_per_category, A.TOP_TITLES_PER_CATEGORY_SQL),
    (A.top_companies_per_category, A.TOP_COMPANIES_PER_CATEGORY_SQL),
    (A.top_company_month_matrix, A.TOP_COMPANY_MONTH_MATRIX_SQL),
    (A.hiring_report, A.HIRING_REPORT_SQL),
    (A.classify_titles, A.CLASSIFY_TITLES_SQL),
    (A.posting_age_distribution, A.POSTING_AGE_DISTRIBUTION_SQL),
    (A.company_activity_span, A.COMPANY_ACTIVITY_SPAN_SQL),
    (A.postings_by_city, A.POSTINGS_BY_CITY_SQL),
    (A.sightings_vs_postings, A.SIGHTINGS_VS_POSTINGS_SQL),
    (A.daily_observed_postings, A.DAILY_OBSERVED_POSTINGS_SQL),
    (A.company_repost_rate, A.COMPANY_REPOST_RATE_SQL),
    (A.new_companies_by_month, A.NEW_COMPANIES_BY_MONTH_SQL),
    (A.repost_intervals, A.REPOST_INTERVALS_SQL),
    (A.company_postings_by_month, A.COMPANY_POSTINGS_BY_MONTH_SQL),
    (A.category_share_by_city, A.CATEGORY_SHARE_BY_CITY_SQL),
    (A.repost_gap_days, A.REPOST_GAP_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)
