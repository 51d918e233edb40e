"""Physical plans of the batch jobs: no Python in the hot path, no cartesian
or nested-loop joins, column pruning and filter pushdown at the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from eventide.plans import activity, orders, quality, readings, shards, socket, text, users
from tests.frames import data_dir

MODULES = (orders, socket, text, activity, readings, shards, quality, users)
JOBS = sorted(
    (m.__name__.rsplit(".", 1)[-1], name)
    for m in MODULES
    for name in dir(m)
    if not name.startswith("_") and callable(getattr(m, name)) and getattr(getattr(m, name), "__module__", "") == m.__name__
    and name not in {"feed", "parsed_records", "valid_records", "valid_copies", "timed_records", "tokens", "text_lines",
                     "parsed_orders", "valid_orders", "channel_lines", "appends", "readings", "lines_from_appends",
                     "current_names", "enrich_records", "normalized_province", "merge_current", "malformed_lines", "weekly_users",
                     "corrected_windows"}
)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[f"{m}.{n}" for m, n in JOBS])
def test_plan_has_no_python_and_no_pair_joins(spark, module, name):
    fn = getattr(dict((m.__name__.rsplit(".", 1)[-1], m) for m in MODULES)[module], name)
    plan = _plan(fn(spark, data_dir("sf0.001")))
    assert not re.search(r"EvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan)


def test_channel_filter_and_columns_reach_the_scan(spark):
    plan = _plan(socket.double_numbers(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(channel,numbers\)", plan)
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "line" in scan and "arrived_at" not in scan


def test_offsets_read_only_needed_columns(spark):
    plan = _plan(activity.partition_offset_summary(spark, data_dir("sf0.001")))
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "msg_value" not in scan and "msg_key" not in scan


@pytest.mark.parametrize("job", [activity.parse_activity_lines, activity.feed_ingest_resume])
def test_copies_are_dropped_without_sorting(spark, job):
    assert "SortAggregate" not in _plan(job(spark, data_dir("sf0.001")))


def test_heavy_hitters_scan_once(spark):
    plan = _plan(text.approx_heavy_hitter_words(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1
