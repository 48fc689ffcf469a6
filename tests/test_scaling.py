"""Tests for the query plan and partitioning properties needed to scale to large fleets."""

import re

import pytest
from pyspark.sql import functions as F

from spindlecast.ml import sampled_history
from spindlecast.ml.encoding import TREE_INPUT, FeatureEncoding
from spindlecast.operators import accuracy, drive_days, labels, skew, state, validation
from spindlecast.plans import (
    drive_state,
    files,
    forecasts,
    lifetimes,
    telemetry,
    training_data,
)
from spindlecast.plans import fleet as fleet_plans
from spindlecast.schema import LABEL, LABEL_COLUMNS, SERIAL
from spindlecast.sources.tables import load
from spindlecast.sources.workspace import session_settings
from tests.support import (
    assert_same_rows,
    day,
    collect_as_dict,
    collect_rows,
    sql,
    make_df,
)

ROWS = 24_000


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == ROWS
    return max(sizes) / ROWS


def count_largest_sort_rows(df):
    """Execute the DataFrame and return the largest input row count of any Sort node."""

    def get_children(node):
        return [node.children().apply(index) for index in range(node.children().size())]

    def count_output_rows(node):
        metric = node.metrics().get("numOutputRows")
        return (
            metric.get().value()
            if metric.isDefined()
            else sum(map(count_output_rows, get_children(node)))
        )

    def get_max_sort_rows(node):
        sort_rows = count_output_rows(node) if node.nodeName() == "Sort" else 0
        return max([sort_rows, *map(get_max_sort_rows, get_children(node))])

    static_plan_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.exchange.reuse": False,
    }
    with session_settings(df.sparkSession, static_plan_conf):
        df = df.select("*")
        df.collect()
    return get_max_sort_rows(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def long_histories(spark):
    """Telemetry for 120 drives over 200 days, with every 500th drive-day duplicated."""
    ids_df = spark.range(ROWS).union(spark.range(0, ROWS, 500))
    return ids_df.selectExpr(
        "date_add(DATE'2023-01-01', int(id DIV 120)) AS date",
        f"string(id % 120) AS {SERIAL}",
        "'HD1' AS model",
        "4L AS capacity_bytes",
        "0 AS failure",
        *(
            f"id DIV 120 AS smart_{smart_id}_raw"
            for smart_id in (5, 9, 187, 194, 197, 241)
        ),
    )


@pytest.fixture
def skewed(spark, monkeypatch):
    """Skewed data where half the rows are identical, with broadcast joins and AQE disabled."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, conf | {"spark.sql.shuffle.partitions": 16}):
        yield spark.range(ROWS, numPartitions=16).selectExpr(
            f"if(id % 2 = 0, 'hot', string(id)) AS {SERIAL}",
            "DATE'2023-01-01' AS date",
            "0 AS failure",
        )


def test_lookup_spreads_hot_key_across_partitions(skewed):
    joined_df = skew.look_up(skewed, skewed.groupBy(SERIAL).count(), SERIAL)
    assert largest_partition_share(joined_df.where("count > 0")) < 0.3


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    df = spark.range(50)
    small_df, large_df = (
        df.withColumn("text", F.repeat(F.lit("x"), size)) for size in (1, 1000)
    )
    assert "Broadcast" in physical_plan(skew.look_up(df, small_df, "id"))
    assert "Broadcast" not in physical_plan(skew.look_up(df, large_df, "id"))


def test_lookup_spreads_hot_key_from_single_input_partition(skewed):
    df = skewed.coalesce(1).withColumn("row_id", F.monotonically_increasing_id())
    joined_df = skew.look_up(df, skewed.groupBy(SERIAL).count(), SERIAL)
    assert largest_partition_share(joined_df.where("count > 0")) < 0.3


def test_outcome_join_spreads_hot_key_across_partitions(skewed):
    log_df = skewed.withColumnRenamed("date", "scored_on")
    failures_df = skewed.withColumn("failure_date", F.date_add("date", 3))
    assert (
        largest_partition_share(
            accuracy.with_outcomes(log_df, failures_df).where("actual_days = 3")
        )
        < 0.3
    )


def test_global_row_number_spreads_ties_across_partitions(skewed):
    numbered_df = skew.with_global_row_number(skewed, [SERIAL])
    assert largest_partition_share(numbered_df) < 0.3
    serials = collect_as_dict(numbered_df, "row_num", SERIAL)
    assert [serials[row_num] for row_num in range(1, ROWS + 1)] == sorted(
        serials.values()
    )


def test_validation_spreads_duplicates_across_partitions(skewed):
    validated_df = validation.with_verdicts(skewed).checkpoint()
    assert largest_partition_share(validated_df) < 0.3
    verdict_counts = collect_as_dict(
        validated_df.groupBy("verdict").count(), "verdict", "count"
    )
    assert verdict_counts == {"valid": ROWS // 2 + 1, "repeated": ROWS // 2 - 1}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (telemetry.validate_telemetry, telemetry.VALIDATE_TELEMETRY_SQL),
        (forecasts.forecast_backtest, forecasts.FORECAST_BACKTEST_SQL),
        (forecasts.attach_predictions, forecasts.ATTACH_PREDICTIONS_SQL),
    ],
    ids=["validation", "outcomes", "lookup"],
)
def test_skew_handling_preserves_results(
    spark, odd_fleet, monkeypatch, query, statement
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "_MIN_HOT_ROWS", 1)
    monkeypatch.setattr(skew, "_SAMPLE_SHARE", 1.0)
    assert_same_rows(
        collect_rows(query(spark, odd_fleet)), sql(odd_fleet, statement).fetchall()
    )


@pytest.mark.parametrize(
    "query",
    [
        drive_state.lifetime_label,
        drive_state.latest_smart_snapshot,
        fleet_plans.daily_fleet_movement,
        fleet_plans.drive_outcome_audit,
        fleet_plans.warning_signs_before_failure,
        forecasts.forecast_backtest,
        lifetimes.failure_spells,
        lifetimes.weibull_lifetime_fit,
        training_data.rolling_error_features,
    ],
)
def test_plans_use_partial_aggregation_without_cross_joins_or_python_udfs(
    spark, fleet, query
):
    plan = physical_plan(query(spark, fleet))
    assert "partial_" in plan
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)


@pytest.mark.parametrize(
    "query", [drive_state.lifetime_label, lifetimes.failure_spells]
)
def test_label_and_failure_spell_plans_prune_smart_columns(spark, fleet, query):
    assert "smart_" not in physical_plan(query(spark, fleet))


def test_worklist_applies_window_group_limit_before_shuffle(spark, fleet):
    plan = physical_plan(forecasts.replacement_worklist(spark, fleet))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_file_audit_plan_has_no_sort(spark, fleet):
    assert "Sort" not in physical_plan(files.daily_file_audit(spark, fleet))


def test_labels_hash_aggregate_raw_telemetry_without_sorting(spark, fleet):
    plan = physical_plan(
        labels.summarise_telemetry(load(spark, fleet, "drive_days"), ())
    )
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert (
        "HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle
    )


def test_latest_readings_avoid_full_sort(long_histories):
    latest_df = labels.get_latest_readings(long_histories)
    assert count_largest_sort_rows(latest_df) < ROWS / 100
    assert collect_as_dict(latest_df, SERIAL, "smart_9_raw") == {
        str(drive): 199 for drive in range(120)
    }


def test_saturated_bloom_filter_preserves_latest_readings(long_histories, monkeypatch):
    monkeypatch.setattr(skew, "_FILTER_WORDS", 1)
    latest_df = labels.get_latest_readings(long_histories)
    assert collect_as_dict(latest_df, SERIAL, "smart_9_raw") == {
        str(drive): 199 for drive in range(120)
    }


def test_state_update_avoids_full_sort(spark, long_histories):
    state_df = make_df(spark, LABEL_COLUMNS, [("0", "HD0", 8, 2010)])
    updated_df = state.update_state(state_df, long_histories)
    assert count_largest_sort_rows(updated_df) < ROWS / 10
    expected = {str(drive): 2199 for drive in range(120)} | {"0": 2210}
    assert collect_as_dict(updated_df, SERIAL, LABEL) == expected


def test_snapshots_avoid_full_sort(long_histories):
    snapshots_df = labels.build_snapshots(long_histories)
    assert count_largest_sort_rows(snapshots_df) < ROWS / 10
    assert set(collect_rows(snapshots_df.select(LABEL, "smart_9_raw"))) == {
        (1, 0),
        (91, 90),
        (181, 180),
    }


@pytest.mark.parametrize("filter_words", [1, 2**19])
def test_deduplication_keeps_max_reading_per_drive_day(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(skew, "_FILTER_WORDS", filter_words)
    rows_per_day = ["111", "121", "131", "141", "232", "322", "502"]
    counts = {
        (s, day(n)): int(c) for s in rows_per_day for n, c in enumerate(s) if c != "0"
    }
    rows = [
        (*key, 0, float(i or "nan"))
        for key, count in counts.items()
        for i in range(count)
    ]
    raw_df = make_df(spark, [SERIAL, "date", "failure", "smart_1_normalized"], rows)
    deduplicated_df = drive_days.deduplicate_drive_days(raw_df, ["smart_1_normalized"])
    assert_same_rows(
        collect_rows(deduplicated_df),
        [(*key, count - 1.0 or None) for key, count in counts.items()],
    )


def test_state_update_avoids_full_sort_of_hot_key(spark, long_histories):
    state_df = make_df(
        spark, [*LABEL_COLUMNS, "smart_9_raw"], [("hot", "HD0", 8, 10, 7)]
    )
    updated_df = state.update_state(
        state_df, long_histories.withColumn(SERIAL, F.lit("hot"))
    )
    assert count_largest_sort_rows(updated_df) < ROWS / 10
    assert collect_rows(updated_df.select(LABEL, "smart_9_raw")) == [(2209, 199)]


def test_training_table_avoids_full_sort(long_histories):
    training_df = labels.training_table(long_histories)
    assert count_largest_sort_rows(training_df) < ROWS / 10
    assert collect_rows(training_df.select(LABEL, "smart_9_raw")) == [(2199, 199)] * 120


def test_history_cross_validation_avoids_full_sort(long_histories, monkeypatch):
    sort_row_counts = []

    def measure_and_checkpoint(df):
        sort_row_counts.append(count_largest_sort_rows(df))
        return df.checkpoint()

    monkeypatch.setattr(sampled_history, "checkpointed", measure_and_checkpoint)
    assert (
        sampled_history.cross_validate_on_histories(
            long_histories, folds=2
        ).drives.count()
        == 120
    )
    assert max(sort_row_counts) < ROWS / 10


@pytest.mark.parametrize(
    "sql_type", ["double", "float", "bigint", "decimal(9, 1)", "string"]
)
def test_null_and_non_finite_readings_are_imputed_with_median(spark, sql_type):
    rows = [
        (value,) for value in ("-3", "5", "7", None, "NaN", "Infinity", "-Infinity")
    ]
    raw_df = make_df(spark, "load string", rows)
    feature_encoding = FeatureEncoding.fit(
        raw_df.selectExpr("double(load) AS load"), ["load"]
    )
    assert feature_encoding.numbers == {"load": (-3, 5, 7)}
    typed_df = raw_df.selectExpr(f"try_cast(load AS {sql_type}) AS load")
    encoded_rows = feature_encoding.transform(typed_df, [TREE_INPUT]).collect()
    assert sorted(row[TREE_INPUT][0] for row in encoded_rows) == [-3, 5, 5, 5, 5, 5, 7]
