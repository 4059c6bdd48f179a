"""Physical plans: built-in expressions only, pruned scans and bounded top-k."""

from clickgraph.operators import serving, traffic
from clickgraph.plans import common, lookups


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_runs_without_python(spark, small_dir):
    text = plan_text(common.clicks(spark, small_dir))
    for node in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in text


def test_scan_is_pruned_and_filtered(spark, small_dir):
    text = plan_text(common.clicks(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,clickstream)]" in text
    assert "kafka_offset" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_global_top_k_does_not_sort_everything(spark, small_dir):
    counts = traffic.pair_counts(common.clicks(spark, small_dir))
    assert "TakeOrderedAndProject" in plan_text(traffic.top_pairs(counts))


def test_per_key_top_k_limits_before_the_shuffle(spark, small_dir):
    counts = traffic.pair_counts(common.clicks(spark, small_dir))
    df = serving.top_topics_per_source(counts)
    df._jdf.queryExecution().executedPlan()
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in logical


def test_lookup_query_plans(spark, small_dir):
    text = plan_text(lookups.lookup_answers_source(spark, small_dir))
    assert "BatchEvalPython" not in text
