"""Room assignment keeps its laws on random made-up stays and outages."""

import datetime as dt
import random
from collections import Counter, defaultdict

from innsight.operators import rooms

DAY = dt.date(2025, 1, 1)
FACT = ("hotel_id long, source_system string, reservation_id string, reservation_status string, checkin_date date, checkout_date date, rooms_booked int")


def nights(first, last):
    return [first + dt.timedelta(days=i) for i in range((last - first).days)]


def test_no_room_is_used_twice_and_none_is_left_out_without_need(spark):
    rng, stays, outages = random.Random(6), [], []
    for hotel in (1, 2, 3):
        for number in range(400):
            arrival = DAY + dt.timedelta(days=rng.randrange(90))
            status = rng.choice(["Confirmed", "Option", "Confirmed", "Cancelled"])
            stays.append((hotel, "s", f"r{number}", status, arrival, arrival + dt.timedelta(days=rng.randrange(6)), rng.randrange(4)))
    for number in range(30):
        first = DAY + dt.timedelta(days=rng.randrange(90))
        last = rng.choice([None, first + dt.timedelta(days=rng.randrange(-1, 9))])
        outages += [(number, 2, rng.randrange(1, 25), "blocked", first, last)] * 2
    units = {1: 200, 2: 24}
    found = rooms.assign_rooms(
        spark.createDataFrame(stays, FACT),
        spark.createDataFrame(list(units.items()), "hotel_id long, total_units int"),
        spark.createDataFrame(outages, "outage_id long, hotel_id long, room_number int, reason string, first_day date, last_day date"),
    ).collect()
    assert len(found) == sum(r[6] for r in stays if r[3] != "Cancelled" and r[5] > r[4])

    used, guests = defaultdict(Counter), Counter()
    for _, hotel, room, _, first, last in set(outages):
        for night in nights(first, (last or dt.date(2025, 6, 1)) + dt.timedelta(days=1)):
            used[hotel, night][room] = -1000
    for r in found:
        for night in nights(r.checkin_date, r.checkout_date):
            guests[r.hotel_id, night] += 1
            if r.room_number is not None:
                used[r.hotel_id, night][r.room_number] += 1
    assert all(count in (1, -1000) for night in used.values() for count in night.values())
    for r in found:
        if r.room_number is None:
            busy = set().union(*(used[r.hotel_id, night] for night in nights(r.checkin_date, r.checkout_date)))
            assert busy >= set(range(1, units.get(r.hotel_id, 0) + 1))
    busiest = max(count for (hotel, _), count in guests.items() if hotel == 1)
    assert max(r.room_number for r in found if r.hotel_id == 1) == busiest < 200
    assert any(r.room_number is None for r in found if r.hotel_id == 2)
