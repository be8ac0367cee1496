"""Physical plans: filters and projections reach the Parquet scan, hot groups
are cut down before the shuffle, and relational jobs stay out of Python."""

from tablekit.plans import commits, names, passengers, readings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_name_pushes_filters_and_limits_groups_before_shuffle(spark, sf001):
    p = plan(names.top_female_name_per_state(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(gender), EqualTo(year,1945), EqualTo(gender,F)" in p
    assert "ReadSchema: struct<name:string,year:int,gender:string,state:string,count:int>" in p
    assert p.count("WindowGroupLimit") >= 2


def test_registered_sql_function_is_inlined_into_the_scan(spark, sf001):
    p = plan(names.male_names_in_war_years(spark, sf001))
    assert "PushedFilters: [IsNotNull(gender), IsNotNull(year), EqualTo(gender,M), IsNotNull(name), GreaterThanOrEqual(year," in p


def test_relational_jobs_do_not_call_python(spark, sf001):
    jobs = [names.top_female_name_per_state, names.longest_name_by_year, names.state_share_of_national_births,
            commits.commits_developers_cogroup, commits.largest_change_by_skill, readings.readings_without_outliers]
    for job in jobs:
        p = plan(job(spark, sf001))
        assert "EvalPython" not in p and "PythonUDF" not in p, job.__name__


def test_share_job_aggregates_before_joining(spark, sf001):
    p = plan(names.state_share_of_national_births(spark, sf001))
    assert "EqualTo(state,NY)" in p and "ReadSchema: struct<id:bigint,year:int,state:string,count:int>" in p
    assert p.index("HashAggregate") < p.index("Join") or "BroadcastHashJoin" in p


def test_commit_copies_are_removed_over_needed_columns_only(spark, sf001):
    p = plan(commits.commit_lines_by_author(spark, sf001))
    assert "ReadSchema: struct<commit_id:bigint,author:string,lines:int>" in p
    assert "skill" not in p


def test_top_per_decade_limits_groups_before_shuffle(spark, sf001):
    p = plan(names.top_names_by_decade(spark, sf001))
    assert "WindowGroupLimit" in p


def test_passengers_are_shuffled_once(spark, sf001):
    assert plan(passengers.passenger_split(spark, sf001)).count("Exchange hashpartitioning") == 1
