"""Each job against a DuckDB statement of the same result, on small and odd tables."""

import pytest

from tests.helpers import assert_same_rows, data_dir, duck
from tillcraft.plans import basket_jobs as B
from tillcraft.plans import cleaning_jobs as C
from tillcraft.plans import sales_jobs as S

CASES = [
    (C.clean_transactions, C.CLEAN_TRANSACTIONS_SQL),
    (C.transaction_rejections, C.TRANSACTION_REJECTIONS_SQL),
    (C.dedup_transactions, C.DEDUP_TRANSACTIONS_SQL),
    (C.late_arrival_report, C.LATE_ARRIVAL_REPORT_SQL),
    (C.table_counts, C.TABLE_COUNTS_SQL),
    (C.load_retail_tables, C.LOAD_RETAIL_TABLES_SQL),
    (C.referential_integrity_check, C.REFERENTIAL_INTEGRITY_CHECK_SQL),
    (S.sales_master, S.SALES_MASTER_SQL),
    (S.sales_kpis, S.SALES_KPIS_SQL),
    (S.revenue_by_category, S.REVENUE_BY_CATEGORY_SQL),
    (S.revenue_by_city, S.REVENUE_BY_CITY_SQL),
    (S.revenue_by_persona, S.REVENUE_BY_PERSONA_SQL),
    (S.top_city, S.TOP_CITY_SQL),
    (S.top_persona, S.TOP_PERSONA_SQL),
    (S.city_category_quantity, S.CITY_CATEGORY_QUANTITY_SQL),
    (S.city_demand_index, S.CITY_DEMAND_INDEX_SQL),
    (S.age_histogram_by_persona, S.AGE_HISTOGRAM_BY_PERSONA_SQL),
    (S.monthly_revenue, S.MONTHLY_REVENUE_SQL),
    (S.discount_by_persona, S.DISCOUNT_BY_PERSONA_SQL),
    (S.weekday_revenue_share, S.WEEKDAY_REVENUE_SHARE_SQL),
    (S.seasonal_category_quantity, S.SEASONAL_CATEGORY_QUANTITY_SQL),
    (S.price_audit, S.PRICE_AUDIT_SQL),
    (S.eda_report, S.EDA_REPORT_SQL),
    (S.business_overview, S.BUSINESS_OVERVIEW_SQL),
    (B.item_labels, B.ITEM_LABELS_SQL),
    (B.purchases_with_labels, B.PURCHASES_WITH_LABELS_SQL),
    (B.sold_item_catalog, B.SOLD_ITEM_CATALOG_SQL),
    (B.customer_baskets, B.CUSTOMER_BASKETS_SQL),
    (B.item_pair_counts, B.ITEM_PAIR_COUNTS_SQL),
    (B.bought_together_report, B.BOUGHT_TOGETHER_REPORT_SQL),
    (B.recommend_for_items, B.RECOMMEND_FOR_ITEMS_SQL),
    (B.recommend_for_customers, B.RECOMMEND_FOR_CUSTOMERS_SQL),
    (B.recommendation_backtest, B.RECOMMENDATION_BACKTEST_SQL),
    (C.revenue_revisions, C.REVENUE_REVISIONS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duck(root), sql)
