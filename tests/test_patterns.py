"""Series of pages, credit, level shifts and line shapes against plain Python.  All input is made up for the test."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from clicklens.operators import journeys, levels, sequences, shapes
from clicklens.operators.sessions import sessionize

START = datetime(2025, 11, 3)


def test_frequent_sequences_match_all_subsequences(spark):
    rng = random.Random(5)
    visits = [["/", "/f", "/t", "/"] + rng.choices(["/", "/f", "/t", "/m", "/rare%d" % i], k=rng.randrange(5)) for i in range(30)]
    visits += [rng.choices(["/", "/f", "/m"], k=rng.randrange(1, 7)) for _ in range(30)]
    rows = [(f"s{i}", step, page) for i, pages in enumerate(visits) for step, page in enumerate(pages, 1)]
    held = Counter(s for pages in visits for s in {c for k in range(1, len(pages) + 1) for c in combinations(pages, k)})
    frequent = {s: n for s, n in held.items() if n >= 6}

    def inside(short, long):
        rest = iter(long)
        return all(page in rest for page in short)

    want = {
        " ".join(s): (len(s), n, round(n / 60, 9)) for s, n in frequent.items()
        if len(s) >= 3 and not any(m == n and len(t) > len(s) and inside(s, t) for t, m in frequent.items())
    }
    found = sequences.frequent_page_sequences(spark.createDataFrame(rows, "session string, step int, page string"), min_support=0.1)
    assert len(want) > 5 and {r.pages: (r.length, r.sessions, round(r.support, 9)) for r in found.collect()} == want
    assert sequences.frequent_page_sequences(spark.createDataFrame(rows[:2], "session string, step int, page string")).count() == 0


def test_visits_are_read_once_for_all_series(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(row):
        seen.add(1)
        return row

    # One step comes twice, one page and one session are missing: these count as visits, but hold no series.
    visits = [("s1", "abc"), ("s2", "abc"), (None, "abc"), ("s3", "-ab")]
    rows = [(session, step, None if page == "-" else page) for session, pages in visits for step, page in enumerate(pages, 1)]
    rows.append(rows[0])
    hits = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "session string, step int, page string")
    assert [tuple(r) for r in sequences.frequent_page_sequences(hits).collect()] == [("a b c", 3, 2, 0.4)]
    assert seen.value == len(rows)


def test_credit_of_a_small_case_solved_by_hand(spark):
    """Journeys: a, b, converted; a, lost; b, converted; then b, lost."""
    visits = [("1", 0, "a.org", False), ("1", 1, "b.org", True), ("1", 2, "b.org", False), ("2", 0, "a.org", False), ("3", 0, "b.org", True)]
    rows = [
        (ip, START + timedelta(hours=hour), f"http://{site}/x", "/member.php?mod=register" if converts else "/t", "f", n)
        for n, (ip, hour, site, converts) in enumerate(visits)
    ]
    hits = spark.createDataFrame(rows, "ip string, ts timestamp_ntz, from_url string, request_url string, source_file string, line_no long")
    found = {r.source: tuple(r)[1:] for r in journeys.referer_credit(sessionize(hits)).collect()}
    # From the start, half go to a and half to b; half of a goes on to b, and 2/3 of b converts: P = 1/2.
    # Without a: 1/3. Without b: 0. Effects 1/3 and 1, so the two conversions split 1 to 3.
    assert found == {"a.org": (2, 0, 0.333333, 0.5), "b.org": (3, 2, 1.0, 1.5)}
    none = journeys.referer_credit(sessionize(hits.where("request_url = '/t'"))).collect()
    assert {(r.removal_effect, r.credit) for r in none} == {(0.0, 0.0)}
    assert journeys.referer_credit(sessionize(hits.limit(0))).count() == 0


def test_chances_match_a_solved_chain():
    random = np.random.default_rng(3)
    moves = random.integers(1, 20, (8, 9)).astype(float)
    source, target = np.divmod(np.arange(72), 9)
    target = np.where(target == 8, -1, target)
    target[target == 0] = -1
    converted = (np.arange(72) % 9 == 8).astype(float)
    chain = journeys.Chain(source, target, moves.ravel(), converted)
    share = moves / moves.sum(axis=1, keepdims=True)
    for removed in range(1, 8):
        inner = share[:, :8].copy()
        inner[:, [0, removed]] = 0
        assert math.isclose(np.linalg.solve(np.eye(8) - inner, share[:, 8])[0], chain.converting(np.array([removed]))[0], rel_tol=1e-9)


def plain_cuts(pvs, weights, penalty):
    """All ways to cut, best first."""
    hours, ways = len(pvs), []
    for mask in range(1 << (hours - 1)):
        begins = [0] + [i + 1 for i in range(hours - 1) if mask >> i & 1]
        score = -penalty * (len(begins) - 1)
        for a, b in zip(begins, begins[1:] + [hours], strict=True):
            y, w = sum(pvs[a:b]), sum(weights[a:b])
            score += y * math.log(y / w) if y else 0
        ways.append((-round(score, 6), len(begins), begins))
    return min(ways)[2]


def test_cuts_match_all_ways():
    rng = random.Random(2)
    for _ in range(30):
        pvs = [rng.choice([0, 3, 3, 40]) for _ in range(9)]
        weights = [rng.choice([0.1, 0.2]) for _ in pvs]
        assert levels.cut_points(np.array(pvs), np.array(weights), 5.0) == plain_cuts(pvs, weights, 5.0)


@pytest.mark.parametrize("shift", [None, 100])
def test_shifts_of_level_are_found_at_their_hour(spark, shift):
    daily = [100 + 80 * (8 <= hour <= 20) for hour in range(24)]
    hourly = [(START + timedelta(hours=h), daily[h % 24] // (2 if shift and h >= shift else 1)) for h in range(240)]
    rows = levels.traffic_level_shifts(spark.createDataFrame(hourly, "hour_start timestamp_ntz, pvs long")).orderBy("start_hour").collect()
    assert [r.start_hour for r in rows] == [START, *([START + timedelta(hours=shift)] if shift else [])]
    assert sum(r.pvs for r in rows) == sum(n for _, n in hourly) and rows[-1].end_hour == hourly[-1][0]
    assert rows[0].change is None and all(r.change < 0 for r in rows[1:])
    assert levels.traffic_level_shifts(spark.createDataFrame([], "hour_start timestamp_ntz, pvs long")).count() == 0


def test_shapes_keep_their_laws(spark):
    rng = random.Random(9)
    lines = [("short_line", f"worker {rng.randrange(99)} stopped with code {rng.choice('abc')}{rng.randrange(9)}") for _ in range(60)]
    lines += [("short_line", f"cache {rng.choice(['full', 'cold'])} for user {rng.choice(['ann', 'bob', 'cy'])} now") for _ in range(60)]
    lines += [("bad_time", "a  b "), ("bad_time", "a  b"), ("bad_time", ""), ("bad_time", "x"), ("bad_time", "y")]
    found = shapes.reject_line_shapes(spark.createDataFrame(lines, "reject_reason string, value string")).collect()
    assert {(r.reject_reason, r.shape): r.lines for r in found} == {
        ("short_line", "worker # stopped with code <*>"): 60, ("short_line", "cache <*> for user <*> now"): 60,
        ("bad_time", "a  b"): 2, ("bad_time", ""): 1, ("bad_time", "x"): 1, ("bad_time", "y"): 1,
    }


def test_shapes_that_could_merge_are_merged():
    rng = random.Random(1)
    words = [tuple(rng.choices("abc", k=6)) for _ in range(300)]
    merged = shapes.merged_shapes(words, [1] * len(words))
    assert sum(n for _, n in merged) == 300 and all(sum(w is not None for w in shape) >= 3 for shape, _ in merged)
    for (a, _), (b, _) in combinations(merged, 2):
        assert sum(x is not None and x == y for x, y in zip(a, b, strict=True)) < 3
