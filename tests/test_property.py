"""Property: after any changes, the maintained summary equals a full rebuild.

The expected summary is computed in plain Python from the multiset of rows,
independently of Spark.  Rows are drawn from a tiny domain (made up for the
test) so that repeats, NULLs, moves between films and unmatched deletes are
frequent.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstats import schemas
from reelstats.plans.report_tables import ReportTables

from .helpers import rows_of

FILMS = [(1, "Alpha", 3, Decimal("2.99")), (2, "Beta", 5, Decimal("0.99")), (None, "Ghost", 4, Decimal("1.99"))]
GENRES = [(1, "Comedy"), (2, "Drama")]

detail_rows = st.builds(
    lambda f, g, rid, paid, days: (rid, 1, g[0], f[0], f[1], g[1], 2006, 90, "PG", f[3],
                                   paid, f[2], days),
    st.sampled_from(FILMS), st.sampled_from(GENRES), st.integers(1, 4),
    st.sampled_from([None, Decimal("0.99"), Decimal("2.99"), Decimal("4.99")]),
    st.sampled_from([None, -1, 0, 2, 3, 7]),
)
changes = st.lists(st.one_of(
    st.tuples(st.just("INSERT"), st.none(), detail_rows),
    st.tuples(st.just("DELETE"), detail_rows, st.none()),
    st.tuples(st.just("UPDATE"), detail_rows, detail_rows),
), max_size=12)


def _round_half_away(num: int, den: int) -> int:
    value = (Decimal(abs(num)) / Decimal(den)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return int(value) * (1 if num >= 0 else -1)


def expected_summary(rows: Counter) -> list[tuple]:
    groups: dict = {}
    for row, n in rows.items():
        if n <= 0:
            continue
        key = (row[3], row[4], row[5], row[11])
        groups.setdefault(key, []).extend([row] * n)
    out = []
    for (film, title, genre, duration), members in groups.items():
        rented = sum(1 for r in members if r[3] is not None)
        late_rows = [r for r in members if r[10] is not None and r[9] is not None and r[10] > r[9]]
        days = [r[12] for r in members if r[12] is not None]
        late_days = [r[12] - r[11] for r in late_rows if r[12] is not None and r[11] is not None]
        avg = Decimal(_round_half_away(sum(days), len(days))) if days else None
        avg_late = Decimal(_round_half_away(sum(late_days), len(late_days))) if late_days else Decimal(0)
        pct = (Decimal(_round_half_away(10000 * len(late_rows), rented)) / 100) if rented else Decimal(0)
        out.append((film, genre, title, duration, rented, len(late_rows), avg, avg_late,
                    pct.quantize(Decimal("0.01"))))
    return sorted((tuple(v.normalize() if isinstance(v, Decimal) else v for v in r) for r in out), key=repr)


def _apply_in_python(multiset: Counter, feed) -> Counter:
    """(multiset + after images) - before images, each before image removing at most one row."""
    out = Counter(multiset)
    for _, _, a in feed:
        if a is not None:
            out[a] += 1
    for _, b, _ in feed:
        if b is not None and out[b] > 0:
            out[b] -= 1
    return +out


def _feed_df(spark, feed, first_id):
    data = [(first_id + i, dt.datetime(2005, 8, 24), op, b, a) for i, (op, b, a) in enumerate(feed)]
    return spark.createDataFrame(data, schemas.CHANGES)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(base=st.lists(detail_rows, max_size=10), feed=changes, later=changes)
def test_maintained_summary_equals_full_rebuild(spark, tmp_path_factory, base, feed, later):
    """Two feeds applied one after the other, each as one multiset step."""
    tables = ReportTables(spark, str(tmp_path_factory.mktemp("prop")))
    tables.load_detail(spark.createDataFrame(base, schemas.DETAIL))
    tables.repair_summary()
    tables.apply_feed(_feed_df(spark, feed, 1))
    maintained = rows_of(tables.apply_feed(_feed_df(spark, later, 1000)))
    multiset = _apply_in_python(_apply_in_python(Counter(base), feed), later)
    assert maintained == expected_summary(multiset)
    assert Counter(tuple(r) for r in tables.detail().collect()) == multiset
    assert rows_of(tables.repair_summary()) == maintained


@pytest.mark.parametrize("num,den,expected", [(5, 2, 3), (-5, 2, -3), (9, 2, 5), (-1, 3, 0)])
def test_python_rounding_helper(num, den, expected):
    assert _round_half_away(num, den) == expected
