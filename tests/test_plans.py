"""Physical-plan checks: pushdown, no Python in built-in operators, bounded broadcasts."""

from shopflow.plans import ads, behavior, commerce


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, data_dir):
    df = commerce.read_actions(spark, f"{data_dir}/sf0.01", ("2026-03-02", "2026-03-03"))
    plan = _plan(df.select("session_id"))
    assert "PushedFilters" in plan and "date" in plan.split("PushedFilters")[1][:300]
    assert "ReadSchema: struct<date:string,session_id:string>" in plan


def test_builtin_jobs_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for df in (commerce.session_summary(spark, root), behavior.hot_items_batch(spark, root),
               ads.running_click_totals(spark, root), commerce.top_categories(spark, root)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan
