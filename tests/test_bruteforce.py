"""Silver orders and the order quarantine against a brute-force version.

Landings are drawn at random (made up for the test): few order ids so
duplicates are common, null-like tokens, unparseable and impossible times,
exact replayed copies, and positions in random order.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake import schemas
from orderlake.functions import NULL_TOKENS
from orderlake.plans import silver
from orderlake.sources import bronze

TIMES = ["2024-01-05 10:00:00", "2024-02-29 23:59:59", "2023-02-29 10:00:00",
         "31/12/2024 10:15:00", "unknown", "2024-1-05 10:00:00", "", "NA", None]
IDS = ["O1", "O2", "O3", "NA", "", None]
TEXT = ["North", "north", " North", "NaN", "n/a", None]


def _null(v):
    return None if v is None or v in NULL_TOKENS else v


def _parse(v):
    v = _null(v)
    if v is None or len(v) != 19:
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


row = st.tuples(st.sampled_from(IDS), st.sampled_from(TIMES), st.sampled_from(["C1", None, "null"]),
                st.sampled_from(TEXT), st.sampled_from(["Card", None, "None"]),
                st.sampled_from(["Completed", "Returned"]), st.integers(0, 3))


@st.composite
def landings(draw):
    rows = draw(st.lists(row, min_size=1, max_size=25))
    out, seq = [], 0
    for r in rows:
        seq += 1
        day = dt.date(2024, 1, 1) + dt.timedelta(days=r[6])
        base = (r[0], r[1], r[2], r[3], r[4], r[5], "EUR", day, seq)
        out.append(base)
        if draw(st.booleans()) and draw(st.booleans()):
            out.append(base)                      # an exact replayed copy
    return out


def brute_force(rows):
    valid = []
    for r in sorted(rows, key=lambda r: (r[7], r[8])):
        oid, ts, cust = _null(r[0]), _parse(r[1]), _null(r[2])
        if oid is None or ts is None or cust is None:
            continue
        valid.append((oid, ts, cust, _null(r[3]) or "Unknown", _null(r[4]) or "Unknown",
                      _null(r[5]), _null(r[6]), r[7]))
    first = {}
    for v in valid:
        first.setdefault(v[0], v)
    return sorted(first.values(), key=repr), len(rows) - len(first)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=landings())
def test_silver_orders_match_brute_force(spark, rows):
    raw = spark.createDataFrame(rows, schemas.RAW_ORDERS)
    b = bronze.land_bronze_orders(raw)
    got = sorted((tuple(r) for r in silver.silver_orders(b).collect()), key=repr)
    expected, dropped = brute_force(rows)
    assert got == expected
    assert silver.quarantine_bad_orders(b).count() == dropped


def test_hot_order_and_hot_copies(spark):
    # Made-up skewed landing: one order id on a third of the rows (many
    # positions, the first one invalid) and one row replayed as a third of
    # the rows; the rest are ordinary orders.
    day = dt.date(2024, 3, 1)
    rows, seq = [], 0
    for i in range(300):
        seq += 1
        cust = None if i == 0 else "C1"
        rows.append(("HOT", "2024-02-01 10:00:00", cust, "North", "Card", "Completed", "EUR",
                     day, seq))
    seq += 1
    copy = ("COPY", "2024-02-02 10:00:00", "C2", "South", "Cash", "Returned", "EUR", day, seq)
    rows.extend([copy] * 300)
    for i in range(300):
        seq += 1
        rows.append((f"O{i}", "2024-02-03 10:00:00", "C3", "East", "PayPal", "Completed", "EUR",
                     day, seq))
    raw = spark.createDataFrame(rows, schemas.RAW_ORDERS).repartition(6)
    b = bronze.land_bronze_orders(raw)
    got = sorted((tuple(r) for r in silver.silver_orders(b).collect()), key=repr)
    expected, dropped = brute_force(rows)
    assert got == expected and len(got) == 302
    reasons = {}
    for r in silver.quarantine_bad_orders(b).collect():
        reasons[r.reason] = reasons.get(r.reason, 0) + 1
    assert reasons == {"missing_customer_id": 1, "duplicate": 298 + 299}
    assert dropped == 598
