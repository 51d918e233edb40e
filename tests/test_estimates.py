"""Approximate jobs stay within their stated error against exact answers,
and the fail-fast guard fails exactly when a guard line is present."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.plans import activity, orders, text
from tests.frames import data_dir, duck

SF = "sf0.01"
TOKENS = """
WITH split AS (
  SELECT line_id, arrived_at, CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks FROM text_lines
), tokens AS (SELECT arrived_at, unnest(toks) AS word FROM split)
"""


@pytest.fixture(scope="module")
def con():
    return duck(data_dir(SF))


def test_distinct_users_within_two_percent(spark, con):
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in con.execute(
            """
            WITH recs AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM activity_feed WHERE msg_value IS NOT NULL),
            f AS (SELECT kafka_ts, string_split(regexp_replace(msg_value, ',+$', ''), ',') AS f FROM recs)
            SELECT f[2] AS aid, CAST(timezone('UTC', kafka_ts) AS DATE) AS day, count(DISTINCT f[1])
            FROM f WHERE len(f) >= 5 AND regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL
            GROUP BY 1, 2"""
        ).fetchall()
    )
    got = activity.approx_distinct_users_per_activity(spark, data_dir(SF)).collect()
    assert len(got) == len(exact)
    for r in got:
        true = exact[(r.aid, r.day)]
        assert abs(r.users_estimate - true) <= (1 if true < 50 else 0.02 * true), (r, true)


def test_distinct_words_per_hour_within_two_percent(spark, con):
    exact = {
        r[0]: (r[1], r[2])
        for r in con.execute(TOKENS + """
            SELECT epoch_us(time_bucket(INTERVAL 1 HOUR, arrived_at)), count(*), count(DISTINCT word)
            FROM tokens WHERE word <> '' GROUP BY 1""").fetchall()
    }
    got = text.approx_distinct_words_per_hour(spark, data_dir(SF)).collect()
    assert len(got) == len(exact)
    for r in got:
        tokens, true = exact[int(r.hour_start.timestamp() * 1_000_000)]
        assert r.tokens == tokens
        assert abs(r.distinct_estimate - true) <= (1 if true < 50 else 0.02 * true)


def test_heavy_hitters_meet_the_bounds(spark, con):
    counts = dict(con.execute(TOKENS + "SELECT word, count(*) FROM tokens WHERE word <> '' GROUP BY word").fetchall())
    n = sum(counts.values())
    got = {r.word: r.counts_estimate for r in text.approx_heavy_hitter_words(spark, data_dir(SF)).collect()}
    for word, c in counts.items():
        if c >= 0.001 * n:
            assert word in got
    for word, est in got.items():
        assert counts[word] >= 0.0005 * n
        assert abs(est - counts[word]) <= 0.0001 * n


def test_spend_quantiles_within_one_percent_rank(spark, con):
    money = {}
    rows = con.execute("""
        WITH f AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM order_lines),
        t AS (SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS ms,
                     CASE WHEN regexp_full_match(f[4], ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')
                          THEN try_cast(trim(f[4]) AS DOUBLE) END AS m, len(f) AS nf FROM f)
        SELECT ms - (((ms % 3600000) + 3600000) % 3600000), m FROM t
        WHERE nf >= 4 AND ms IS NOT NULL AND m IS NOT NULL AND isfinite(m)""").fetchall()
    for hour, m in rows:
        money.setdefault(hour, []).append(m)
    from pyspark.sql import functions as F

    out = orders.approx_spend_quantiles(spark, data_dir(SF))
    got = out.withColumn("hour_start", F.unix_millis("hour_start")).collect()
    assert len(got) == len(money)
    for r in got:
        values = sorted(money[r.hour_start])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (q, v)
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_fail_fast_guard(spark, scratch):
    with pytest.raises(Exception, match="line_id="):
        text.stop_guard_fail_fast(spark, data_dir(SF)).collect()
    folder = os.path.join(scratch, "clean")
    os.makedirs(folder)
    table = pa.table({"line_id": pa.array([1, 2], pa.int64()),
                      "arrived_at": pa.array([0, 1], pa.timestamp("us", tz="UTC")),
                      "line": ["Stop here", " stop"]})
    pq.write_table(table, os.path.join(folder, "text_lines.parquet"))
    rows = text.stop_guard_fail_fast(spark, folder).collect()
    assert [(r.line_id, r.line) for r in rows] == [(1, "Stop here"), (2, " stop")]
