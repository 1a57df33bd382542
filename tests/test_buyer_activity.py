import datetime as dt

from saltmarsh.plans import buyer_activity
from saltmarsh.sources.order_book import read_table


def exact(orders, spans):
    """Distinct buyers of every span, counted day by day."""
    by_day = {}
    for day, buyer in orders:
        if day is not None:
            by_day.setdefault(day, set()).add(buyer)
    ago = lambda day, n: day - dt.timedelta(days=n)
    return {d: [len(set().union(*(by_day.get(ago(d, i), ()) for i in range(n)))) for n in spans] for d in by_day}


def check(rows, expected):
    assert len(rows) == len(expected)
    for day, *counts in rows:
        for got, true in zip(counts, expected[day]):
            assert abs(got - true) <= max(1, 0.05 * true)


def test_spans_against_exact_counts(spark, sf01, tmp_path):
    orders = [tuple(r) for r in read_table(spark, sf01, "purchase_orders").select("o_orderdate", "o_custkey").collect()]
    out = str(tmp_path / "daily")
    check(buyer_activity.active_buyers_by_day(spark, sf01, out).collect(), exact(orders, buyer_activity.SPANS.values()))
    # Other spans come from the stored days alone.
    other = buyer_activity.buyers_in_spans(spark.read.parquet(out), {"three": 3, "hundred": 100})
    check(other.collect(), exact(orders, (3, 100)))


def test_many_buyers_gaps_and_later_days(spark):
    # Made-up orders: 30,000 buyers on two days a week apart, half of them on both.
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 8), dt.date(2026, 1, 9)]
    orders = [(days[0], i) for i in range(20_000)] + [(days[1], i) for i in range(10_000, 30_000)] + [(None, 5), (days[2], 1), (days[2], 1)]
    spans = {"one": 1, "eight": 8}
    make = lambda rows: buyer_activity.buyers_in_spans(buyer_activity.daily_buyers(spark.createDataFrame(rows, "o_orderdate date, o_custkey long")), spans)
    whole = make(orders).orderBy("order_day").collect()
    check(whole, exact(orders, spans.values()))
    assert make([o for o in orders if o[0] != days[2]]).orderBy("order_day").collect() == whole[:2]
