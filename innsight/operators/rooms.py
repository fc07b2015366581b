"""Give every booked room a physical room for the whole stay."""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = (
    "hotel_id long, source_system string, reservation_id string, room_index int, checkin_date date, checkout_date date, room_number int"
)


class Hotel:
    """The rooms of one hotel while its stays pass by in order of arrival."""

    def __init__(self, rooms: int):
        self.free = list(range(1, rooms + 1))
        self.taken: list[tuple[date, int]] = []
        self.out: dict[int, list[tuple[date, date]]] = {}

    def take_out(self, room: int, first: date, last: date | None) -> None:
        self.out.setdefault(room, []).append((first, last or date.max))

    def assign(self, arrival: date, departure: date) -> int | None:
        """The lowest room that is neither taken nor out on any night of the stay."""
        while self.taken and self.taken[0][0] <= arrival:
            insort(self.free, heapq.heappop(self.taken)[1])
        last_night = departure - timedelta(days=1)
        for place, room in enumerate(self.free):
            if all(last < arrival or first > last_night for first, last in self.out.get(room, ())):
                del self.free[place]
                heapq.heappush(self.taken, (departure, room))
                return room
        return None


def _assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outages of a hotel come first, then its stays by arrival; a hotel may run over several batches."""
    hotel_id, hotel = None, None
    for batch in batches:
        stays, rooms = [], []
        columns = ("hotel_id", "total_units", "outage_room", "checkin_date", "checkout_date")
        for row, (current, units, outage, first, last) in enumerate(zip(*(batch[c].to_pylist() for c in columns))):
            if hotel is None or current != hotel_id:
                hotel_id, hotel = current, Hotel(units or 0)
            if outage is not None:
                hotel.take_out(outage, first, last)
            else:
                stays.append(row)
                rooms.append(hotel.assign(first, last))
        names = ["hotel_id", "source_system", "reservation_id", "room_index", "checkin_date", "checkout_date"]
        kept = batch.select(names).take(pa.array(stays, pa.int64()))
        yield pa.record_batch([*kept.columns, pa.array(rooms, pa.int32())], names=[*names, "room_number"])


def assign_rooms(fact: DataFrame, dim_hotel: DataFrame, outages: DataFrame) -> DataFrame:
    """One row per booked room: the physical room that it keeps for the whole stay, NULL if none is left.

    Stays are served in order of arrival and take the lowest room that is free on
    all of their nights. Without outages this never needs more rooms than guests
    of the busiest night. An outage, whatever its reason, takes its room out from
    its first through its last day. A hotel's stays stream through one task,
    which holds its rooms and outages only.
    """
    stays = fact.where("reservation_status IN ('Confirmed', 'Option') AND checkout_date > checkin_date AND rooms_booked > 0").select(
        "hotel_id", "source_system", "reservation_id", F.explode(F.sequence(F.lit(1), "rooms_booked")).alias("room_index"),
        "checkin_date", "checkout_date",
    )
    closed = outages.where("last_day IS NULL OR last_day >= first_day").select(
        "hotel_id", F.col("room_number").alias("outage_room"), F.col("first_day").alias("checkin_date"), F.col("last_day").alias("checkout_date")
    )
    rows = stays.unionByName(closed.distinct(), allowMissingColumns=True).join(dim_hotel.select("hotel_id", "total_units"), "hotel_id", "left")
    in_order = rows.repartition("hotel_id").sortWithinPartitions(
        "hotel_id", F.col("outage_room").isNull(), "checkin_date", "checkout_date", "source_system", "reservation_id", "room_index"
    )
    return in_order.mapInArrow(_assign, _SCHEMA)
