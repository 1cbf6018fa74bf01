"""Physical plans: built-in expressions only, and no nested-loop range join."""

import pytest

from staycast.plans import geo_jobs, model_jobs, panel_jobs, report_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [geo_jobs.coast_candidates, geo_jobs.nearest_coast])
def test_coast_join_is_an_equi_join(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


@pytest.mark.parametrize("job", [panel_jobs.weekly_booking_facts, panel_jobs.clean_panel,
                                 panel_jobs.booking_feed_validation, geo_jobs.elevation_replies_parsed,
                                 report_jobs.listing_correlations, report_jobs.blocked_days_by_month])
def test_no_python_in_the_plan(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_feed_merge_shuffles_slim_rows(spark, sf0001):
    text = plan_text(panel_jobs.confirmed_bookings(spark, sf0001))
    exchanges = [line for line in text.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert all("remarks" not in line for line in exchanges)
    assert "HashAggregate" in text


def test_panel_join_reuses_aggregate_partitioning(spark, sf0001):
    from staycast.sources.tables import Tables
    text = plan_text(panel_jobs.build_panel(Tables(spark, sf0001)))
    keyed = [line for line in text.split("\n")
             if "Exchange hashpartitioning(accommodation_code" in line]
    assert len(keyed) == 2
    assert "FullOuter" in text
    assert all("remarks" not in line for line in text.split("\n") if "Exchange" in line)


def test_drilldown_reads_one_accommodation(spark, sf0001):
    text = plan_text(report_jobs.property_drilldown(spark, sf0001))
    join = text.index("FullOuter")
    # both sides of the join are filtered below it
    assert text[join:].count("= DE-0000001-01)") >= 2


def test_training_rows_are_stored_by_country(spark, sf0001, tmp_path):
    from staycast.sources.tables import Tables
    rows = model_jobs.stored_training_rows(spark, Tables(spark, sf0001), str(tmp_path))
    again = model_jobs.stored_training_rows(spark, Tables(spark, sf0001), str(tmp_path))
    assert rows.count() == again.count() == model_jobs.weekly_feature_rows(spark, sf0001).count() > 0
    assert "PartitionFilters: [isnotnull(country" in plan_text(rows.filter("country = 'DE'"))
