"""What comes next and how much goes on at once, against plain Python."""

import random
from datetime import datetime, timedelta

from spacetile.operators.timelines import next_events, peak_overlap

START = datetime(2009, 1, 1)


def test_next_events_equal_a_plain_search(spark):
    rng = random.Random(6)
    # Few distinct times, so that many are equal; place 0 holds most events over many hours.
    moment = lambda: START + timedelta(minutes=15 * rng.randrange(400))
    place = lambda: max(0, rng.randrange(-6, 4))
    events = [(place(), i, moment()) for i in range(300)]
    asking = [(place(), i, moment()) for i in range(400)] + [(99, 1000, START)]
    got = next_events(*[spark.createDataFrame(rows, "place long, id long, ts timestamp_ntz") for rows in (asking, events)], ["place"])
    want = []
    for where, own, ts in asking:
        later = sorted((t, i) for p, i, t in events if p == where and t >= ts and i != own)
        want.append((own, later[0][1], later[0][0]) if later else (own, None, None))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_peaks_on_built_rows(spark):
    at = lambda h: START + timedelta(hours=h)
    spans = [("a", at(0), at(2)), ("a", at(1), at(3)), ("a", at(2), at(5)),  # the first ends as the third starts
             ("b", at(0), at(30)), ("b", at(20), at(21)), ("b", at(20), at(22)), ("b", at(28), at(29)), ("b", at(28), at(29)),
             ("c", at(3), at(3)), ("c", at(4), at(1)), ("c", None, at(1)), ("d", at(1), at(2))]
    got = peak_overlap(spark.createDataFrame(spans, "zone string, starts timestamp_ntz, ends timestamp_ntz"), "zone")
    assert {tuple(r) for r in got.collect()} == {("a", 2, at(1)), ("b", 3, at(20)), ("d", 1, at(1))}


def test_peaks_equal_a_count_at_every_start(spark):
    rng = random.Random(7)
    spans = []
    for _ in range(500):
        begin = START + timedelta(minutes=rng.randrange(3000))
        spans.append((rng.choice("aaab"), begin, begin + timedelta(minutes=rng.randrange(-5, 400))))
    want = set()
    for zone in "ab":
        own = [(s, e) for z, s, e in spans if z == zone]
        counts = {s: sum(a <= s < b for a, b in own) for s, _ in own}
        most = max(counts.values())
        want.add((zone, most, min(s for s, n in counts.items() if n == most)))
    got = peak_overlap(spark.createDataFrame(spans, "zone string, starts timestamp_ntz, ends timestamp_ntz"), "zone")
    assert {tuple(r) for r in got.collect()} == want
