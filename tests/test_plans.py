"""Physical plans keep the properties the jobs rely on at scale."""

from reelhouse.plans import analyses, changes, runners
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_groups_before_the_shuffle_and_prunes_columns(spark):
    df = runners.run_title_genres(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    # a partial group limit sits below the exchange that feeds the final one
    assert plan.count("WindowGroupLimit") >= 2
    # long text columns never reach the de-duplication shuffle of a list job
    for line in plan.splitlines():
        if "Exchange hashpartitioning(_k0" in line:
            assert "description" not in line and "cast" not in line


def test_per_year_winner_and_upsert_winner_use_aggregates_not_windows(spark):
    star = runners.star_from_folder(spark, data_dir("sf0.001"))
    top = analyses.top_director_by_year(star)
    top.collect()
    # the only windows left are the de-duplication's, partitioned by its group keys
    assert "windowspecdefinition(year_added" not in plan_of(top)
    assert "partial_min(struct(neg" in plan_of(top)
    feed = runners.title_changes(spark, data_dir("sf0.001"))
    winners = changes.winning_changes(feed)
    assert "Window" not in plan_of(winners)


def test_approximate_counts_use_mergeable_sketches(spark):
    star = runners.star_from_folder(spark, data_dir("sf0.001"))
    plan = plan_of(analyses.approx_director_reach(star))
    assert "hll_sketch_agg" in plan.lower() or "HllSketchAgg" in plan


def test_no_job_builds_a_cartesian_product(spark):
    folder = data_dir("sf0.001")
    star = runners.star_from_folder(spark, folder)
    frames = [analyses.top_comedy_country(star), analyses.director_profile(star),
              analyses.genre_country_matrix(star), changes.late_changes(runners.title_changes(spark, folder)),
              runners.run_contract_report(spark, folder), runners.run_quality_report(spark, folder)]
    for df in frames:
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
