"""Physical plans stay in the JVM, prune columns and never pair whole groups."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from roundlens import jobs
from roundlens.operators import features as FT
from roundlens.plans import snapshots as S
from roundlens.sources.scans import Telemetry
from roundlens.sources.schemas import SNAPSHOT_COLUMNS

SLOW_PATHS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.kill_snapshots, jobs.map_name_join, jobs.excluded_deaths, jobs.telemetry_quality_report,
     jobs.player_match_stats, jobs.empirical_win_rate_by_state, jobs.bomb_plant_rounds],
)
def test_no_python_or_pairwise_operators(spark, job):
    plan = plan_text(job(spark, scale_dir("sf0.001")))
    for op in SLOW_PATHS:
        assert op not in plan, f"{job.__name__} plans {op}"


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _tick_scans(df) -> list[str]:
    """The detail blocks of every scan of the player_ticks table."""
    blocks = formatted(df).split("\n\n")
    return [b for b in map(str.strip, blocks) if re.match(r"\(\d+\) Scan parquet", b) and "player_ticks.parquet" in b]


def test_round_clock_reads_only_its_columns_and_pushes_the_warmup_filter(spark):
    scans = _tick_scans(jobs.round_clock(spark, scale_dir("sf0.001")))
    assert scans
    for scan in scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        assert {f.split(":")[0] for f in schema.split(",")} == {
            "demo_file", "tick", "game_time", "round_start_time", "is_warmup_period"
        }
        assert "is_warmup_period" in re.search(r"PushedFilters: \[([^\]]*)\]", scan).group(1)


def test_kill_snapshots_never_reads_tick_positions_or_places(spark):
    scans = _tick_scans(jobs.kill_snapshots(spark, scale_dir("sf0.001")))
    assert scans
    for scan in scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        assert "last_place_name" not in schema and "X:" not in schema


def test_global_ranks_do_not_gather_rows_into_one_partition(spark):
    rows = spark.range(5000).select(
        (F.col("id") % 13).cast("string").alias("demo_file"),
        F.col("id").alias("tick"),
        (F.col("id") % 2).cast("int").alias("t_won_round"),
    )
    for df in (FT.train_val_split(rows), FT.stratified_folds(rows), FT.grouped_train_val_split(rows)):
        lines = plan_text(df).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # only the per-bucket row counts (at most 2^10 rows per group) meet in one task
                assert re.search(r"HashAggregate\(keys=\[_b#\d+L\], functions=\[count\(1\)\]", lines[i + 1])


def test_kept_keys_broadcast_only_under_the_bound(spark):
    folder = scale_dir("sf0.001")
    small = Telemetry(spark, folder)
    assert small.keys_fit_broadcast()
    assert "BroadcastHashJoin" in plan_text(small.deaths())
    tight = Telemetry(spark, folder, broadcast_key_bytes=0)
    assert not tight.keys_fit_broadcast()
    with_shuffle = S.kill_snapshots(tight)
    assert sorted(map(tuple, with_shuffle.collect())) == sorted(map(tuple, S.kill_snapshots(small).collect()))


def test_tick_rows_are_cut_to_death_keys_before_deduplication(spark):
    plan = plan_text(jobs.event_player_props(spark, scale_dir("sf0.001")))
    lines = plan.splitlines()
    distinct_at = [
        i for i, line in enumerate(lines)
        if "HashAggregate(keys=[" in line and "last_place_name" in line and "steamid" in line
    ]
    semi_at = [i for i, line in enumerate(lines) if "LeftSemi" in line and "steamid" in line]
    assert distinct_at and semi_at
    # the plan prints parents first: each de-duplication sits above a semi-join on the death keys
    assert min(semi_at) > min(distinct_at)


def test_event_tick_cut_and_whole_tick_table_agree(spark):
    tel = Telemetry(spark, scale_dir("sf0.001"))
    cut = S.snapshot_rows(tel, S.Timeline.build(tel)).select(*SNAPSHOT_COLUMNS).distinct()
    whole = S.snapshot_rows(tel, S.Timeline.build(tel, broadcast_key_bytes=-1)).select(*SNAPSHOT_COLUMNS).distinct()
    clock_plan = plan_text(S.Timeline.build(tel).clock).splitlines()
    assert any("LeftSemi" in line and "tick" in line for line in clock_plan)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, whole.collect()))
