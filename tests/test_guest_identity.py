"""Guests against comparing every pair of bookings, and guest counts against exact ones. Names and contacts are made up."""

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from innsight.operators import guests
from innsight.plans import jobs
from innsight.sources.readers import read_table
from innsight.sources.schemas import WEB_BOOKINGS
from innsight.sources.store import materialized


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_guests(events):
    """guest_id of every booking, by comparing all pairs that share a contact."""
    booked = {e.event_id: e for e in events if e.action == "booked"}
    by_contact, name, guest = defaultdict(list), {}, {i: i for i in booked}
    for i, e in sorted(booked.items()):
        name[i] = re.sub(" +", " ", (e.guest_name or "").strip(" ").lower())
        digits = re.sub("[^0-9]", "", e.guest_phone or "")
        contacts = [("e", (e.guest_email or "").strip(" ").lower()), ("p", digits[-9:] if len(digits) >= 9 else "")]
        for contact in contacts:
            if name[i] and contact[1]:
                by_contact[contact].append(i)

    def top(i):
        while guest[i] != i:
            i = guest[i]
        return i

    for ids in by_contact.values():
        for n, i in enumerate(ids):
            for j in ids[:n]:
                if edits(name[i], name[j]) <= 2:
                    low, high = sorted((top(i), top(j)))
                    guest[high] = low
    return {i: top(i) for i in booked}


def plain_returns(events, guest):
    """(stays, returning stays, revenue, returning revenue, share) per hotel and month."""
    cancelled = {e.booking_id for e in events if e.action == "cancelled"}
    stays = {e.event_id: e for e in events if e.event_id in guest and e.action == "booked" and e.checkin_date and e.checkout_date and e.booking_id not in cancelled}
    by_guest, months = defaultdict(list), defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for i, e in stays.items():
        by_guest[guest[i]].append(e)
    for i, e in stays.items():
        back = any(o.checkout_date <= e.checkin_date and o.checkin_date < e.checkin_date for o in by_guest[guest[i]])
        month = months[e.hotel_id, e.checkin_date.replace(day=1)]
        amount = e.amount or Decimal(0)
        for place, value in enumerate((1, back, amount, amount * back)):
            month[place] += value
    cents = Decimal("0.01")
    return {
        key: (stays, returning, revenue.quantize(cents, ROUND_HALF_UP), of_it.quantize(cents, ROUND_HALF_UP),
              (Decimal(100 * returning) / stays).quantize(cents, ROUND_HALF_UP))
        for key, (stays, returning, revenue, of_it) in months.items()
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_guests_and_returns_equal_all_pairs(spark, data_root, folder):
    table = read_table(spark, f"{data_root}/{folder}", "web_bookings")
    events, found = table.collect(), guests.match_guests(table).persist()
    guest = plain_guests(events)
    assert {r.event_id: r.guest_id for r in found.collect()} == guest
    assert all(r.guest_events == list(guest.values()).count(r.guest_id) for r in found.collect())
    returns = {(r.hotel_id, r.month): tuple(r)[2:] for r in guests.returning_guests_monthly(table, found).collect()}
    assert returns == plain_returns(events, guest)


def bookings(spark, rows):
    """Booked events from (name, e-mail, phone), numbered from 1."""
    base = {"hotel_id": 1, "action": "booked"}
    data = [base | {"event_id": i, "booking_id": i, "guest_name": n, "guest_email": e, "guest_phone": p} for i, (n, e, p) in enumerate(rows, 1)]
    return spark.createDataFrame([tuple(d.get(f.name) for f in WEB_BOOKINGS.fields) for d in data], WEB_BOOKINGS)


def test_spellings_of_one_guest_are_joined_and_others_are_not(spark):
    table = bookings(spark, [
        ("Ada Lóvel", "ada@x.example", None),
        (" ADA  lovel", "Ada@X.example ", "+39 333 111-2222"),  # accent, case and spaces
        ("Ada Lovle", None, "0039333 1112222"),  # two letters changed places
        ("Bob Rossi", "agent@x.example", None),
        ("Rob Rosso", "agent@x.example", None),  # two letters replaced
        ("Eve Bianchi", "agent@x.example", None),
        ("Eve Bianchi", None, None),
        (None, "ada@x.example", None),
        ("Li", "agent@x.example", "12345678"),
        ("Al", "agent@x.example", "12345678"),  # short names are always close
    ])
    found = {r.event_id: r.guest_id for r in guests.match_guests(table).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9}
    assert guests.match_guests(table.limit(0)).count() == 0


def test_what_is_left_of_names_is_never_broadcast(spark):
    names = [("agent", i, f"Guest {i}") for i in (1, 2, 30)]
    stored = materialized(spark.createDataFrame(names, "contact string, node long, name string"), "names")
    pairs = guests.near_spellings(stored)
    assert re.search(r"SortMergeJoin \[contact#\w+, rest#\w+\]", pairs._jdf.queryExecution().executedPlan().toString())
    assert sorted(map(tuple, pairs.collect())) == [(1, 2), (1, 30), (2, 30)]


def test_long_chains_form_one_group(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 101), (200, 200)], "a long, b long")
    found = {r.id: r.group_id for r in guests.connected_groups(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 200}


def test_guest_counts_of_any_period_come_from_daily_summaries(spark, small_dir):
    fact = jobs.fact_reservations(spark, small_dir)
    names = defaultdict(set)
    for r in fact.where("is_cancelled = 0 AND checkin_date IS NOT NULL").select("hotel_id", "checkin_date", "guest_name").collect():
        names[r.hotel_id, r.checkin_date].add(r.guest_name)
    summaries = guests.guests_per_arrival_day(fact)
    found = guests.distinct_guests(summaries, (7, 30, 90, 365)).collect()
    assert {(r.hotel_id, r.arrival_day) for r in found} == set(names)
    for r in found:
        for days in (7, 30, 90, 365):
            dates = (r.arrival_day - dt.timedelta(days=back) for back in range(days))
            exact = len(set().union(*(names.get((r.hotel_id, d), ()) for d in dates)) - {None})
            assert abs(r[f"guests_{days}d"] - exact) <= max(2, 0.05 * exact)
