"""Written tables hold what their jobs return."""

from spacetile.plans import journeys


def test_every_trip_is_either_clean_or_set_aside(spark, sf001, scratch):
    journeys.save_clean_trips(spark, sf001, f"{scratch}/clean", f"{scratch}/aside")
    clean = [r.trip_id for r in spark.read.parquet(f"{scratch}/clean").collect()]
    aside = [(r.trip_id, r.reason) for r in spark.read.parquet(f"{scratch}/aside").collect()]
    feed = {r.trip_id for r in journeys.raw_trips(spark, sf001).select("trip_id").distinct().collect()}
    assert sorted(clean + [t for t, _ in aside]) == sorted(feed)
    assert all(reason for _, reason in aside)
