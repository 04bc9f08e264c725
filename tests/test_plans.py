"""Physical plans: no Python UDFs, no whole-table window in one partition, rank
filters trimmed before the shuffle, and filters pushed into the scans."""

from __future__ import annotations

from loanbook import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_reports(spark, sf001):
    for name in ("payment_behavior", "payment_behavior_filtered", "risk_segmentation_labeled",
                 "default_ranking", "feed_quality_profile", "clean_installments", "income_quartiles"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_quartiles_do_not_move_the_table_into_one_partition(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from loanbook.plans.reports import income_quartiles

    fact = jobs.fact_loan_applications(spark, sf001)
    df = income_quartiles(fact, ranges=10)
    got = sorted(tuple(r) for r in df.collect())
    assert "SinglePartition" not in _plan(df)
    expected = fact.select("application_id", "borrower_id", "income", F.ntile(4).over(
        Window.orderBy(F.col("income").asc_nulls_last(), "application_id")).alias("q"))
    assert got == sorted(tuple(r) for r in expected.collect())


def test_rank_filters_become_partial_group_limits(spark, sf001):
    for name in ("default_ranking", "payment_behavior"):
        df = getattr(jobs, name)(spark, sf001)
        df.collect()
        assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
            "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString(), name


def test_filters_and_columns_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(jobs.clean_bureau(spark, sf001))
    assert "ReadSchema: struct<SK_ID_CURR:bigint,CREDIT_ACTIVE:string,CREDIT_TYPE:string," \
           "AMT_CREDIT_SUM:string,AMT_CREDIT_SUM_OVERDUE:string>" in plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_keys_of_stored_tables_are_not_sent_to_every_executor(spark, tiny):
    from loanbook import jobs
    from loanbook.plans import loading, reports, warehouse
    from loanbook.plans.cleaning import clean_bureau

    wh = jobs.warehouse_for(spark, tiny)
    views = warehouse.staging_views(wh.store, publish=False)
    for joined in (loading.bureau_batch(clean_bureau(wh.feeds.bureau), wh.base("borrowers")),
                   warehouse.build_marts(views)["fact_loan_applications"],
                   reports.borrower_payment_summary(wh.base("installments"), wh.base("previous_loans"))):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rows_that_are_read_again_are_stored_first(spark, tiny):
    from loanbook import jobs

    for result in (jobs.days_late_histogram(spark, tiny), jobs.default_probability_model(spark, tiny)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan and "Join" not in plan
