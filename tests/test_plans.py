"""Plan checks: no Python in SQL-expressible jobs, pruned scans, partition invariance."""

import pytest

from tests.helpers import data_dir
from tillcraft.operators import cleaning, sales
from tillcraft.plans import basket_jobs, sales_jobs
from tillcraft.sources import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    sales_jobs.sales_kpis, sales_jobs.revenue_by_city, sales_jobs.city_category_quantity,
    
    basket_jobs.customer_baskets,
])
def test_sql_jobs_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_pair_counts_use_python_only_for_the_basket_matrix(spark):
    plan = _plan(basket_jobs.item_pair_counts(spark, data_dir("sf0.001")))
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan


def test_dimension_scans_are_pruned(spark):
    plan = _plan(sales_jobs.revenue_by_category(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<customer_id:bigint>" in plan
    assert "ReadSchema: struct<product_id:bigint,category:string>" in plan


def _window_partition_lists(plan: str) -> list[str]:
    """The partition-by list of every Window node in a plan string."""
    found = []
    for line in plan.splitlines():
        text = line.lstrip(" :+-*()0123456789")
        if not text.startswith("Window ["):
            continue
        depth, i = 0, len("Window ")
        while i < len(text):
            if text[i] == "[":
                depth += 1
            elif text[i] == "]":
                depth -= 1
                if depth == 0:
                    break
            i += 1
        rest = text[i + 1:].lstrip(", ")
        found.append(rest[1:rest.index("]")] if rest.startswith("[") else "")
    return found


def test_cleaning_is_partition_invariant(spark):
    tx = read_table(spark, data_dir("odd"), "transactions")
    a = cleaning.clean_transactions(tx)
    b = cleaning.clean_transactions(tx.repartition(11).sortWithinPartitions("loaded_at"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_metrics_are_partition_invariant(spark):
    root = data_dir("odd")
    valid = cleaning.clean_transactions(read_table(spark, root, "transactions"))
    shoppers, products = read_table(spark, root, "shoppers"), read_table(spark, root, "products")
    m1 = sales.sales_master(valid, shoppers, products)
    m2 = sales.sales_master(valid.repartition(5), shoppers.repartition(3), products.repartition(2))
    for f in (sales.sales_kpis, lambda m: sales.ranked_revenue(m, "city")):
        a, b = f(m1), f(m2)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
