"""Guests: one person behind several spellings, how many there were in any period, and who came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import month_start
from innsight.functions.money import MONEY, ratio_or_zero, round_money
from innsight.functions.text import is_blank
from innsight.sources.store import materialized

# Sketches of 2**14 registers miss the true number by 0.8% on average; small numbers are exact.
SKETCH_SIZE = 14
PERIODS = (7, 30, 365)


def guests_per_arrival_day(fact: DataFrame) -> DataFrame:
    """A summary of the guest names of each hotel and arrival day; cancelled stays do not count."""
    arrivals = fact.where("is_cancelled = 0 AND checkin_date IS NOT NULL")
    return arrivals.groupBy("hotel_id", F.col("checkin_date").alias("arrival_day")).agg(
        F.hll_sketch_agg("guest_name", F.lit(SKETCH_SIZE)).alias("guests")
    )


def distinct_guests(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Different guests of each hotel in the ``periods`` (in days) that end with each arrival day.

    Only the daily summaries are read. They can be united over any period, and a
    guest who arrived on several of its days counts once.
    """
    def count(days: int) -> F.Column:
        window = Window.partitionBy("hotel_id").orderBy(F.unix_date("arrival_day")).rangeBetween(1 - days, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("guests").over(window)).alias(f"guests_{days}d")

    return summaries.select("hotel_id", "arrival_day", *map(count, periods))


def near_spellings(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``node`` whose names share a ``contact`` and differ by at most two edits.

    Two such names become equal when up to two characters are left out of each.
    Every name is therefore listed under all that can be left of it, and only
    names that meet there are compared: a contact shared by very many guests
    costs no more than its number of names.
    """
    several = F.count(F.lit(1)).over(Window.partitionBy("contact")) > 1
    names = names.withColumn("several", several).where("several").drop("several")

    def without_one(text: F.Column) -> F.Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

    one = without_one(F.col("name"))
    two = F.flatten(F.transform(one, lambda rest: F.transform(without_one(rest), lambda x: F.xxhash64(x))))
    left = F.concat(F.array(F.xxhash64("name")), F.transform(one, lambda x: F.xxhash64(x)), two)
    # A name has over a hundred rests, which Spark's size estimates leave out. So the number of tasks is
    # fixed before they are listed, and the hint keeps them from being broadcast.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = names.repartition(tasks, "node").select(F.xxhash64("contact").alias("contact"), F.explode(F.array_distinct(left)).alias("rest"), "node")
    met = listed.hint("merge").join(listed.withColumnRenamed("node", "b"), ["contact", "rest"]).where("node < b").select(F.col("node").alias("a"), "b").distinct()
    # A node is one booking, so it has one name, whichever contacts it is listed under.
    spelled = names.select("node", "name").distinct()
    both = met.join(spelled.toDF("a", "name"), "a").join(spelled.toDF("b", "other_name"), "b")
    return both.where(F.levenshtein("name", "other_name", 2) >= 0).select("a", "b")


def connected_groups(edges: DataFrame) -> DataFrame:
    """``group_id``, the smallest id that is reached from each ``id`` over ``edges`` (a, b).

    Every id takes the smallest label around it and then its label's own label, so
    labels travel twice as far in each turn. Both tables grow with the input, so
    neither is broadcast.
    """
    both = materialized(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = materialized(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("group_id")), "labels")
    while True:
        around = both.hint("merge").join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("group_id").alias("lowest"))
        lower = labels.hint("merge").join(around, F.col("id") == F.col("a")).select("id", "group_id", F.least("group_id", "lowest").alias("lower"))
        ahead = labels.select(F.col("id").alias("lower"), F.col("group_id").alias("next"))
        moved = materialized(lower.hint("merge").join(ahead, "lower").select("id", F.least("lower", "next").alias("now"), "group_id"), "labels")
        labels = moved.select("id", F.col("now").alias("group_id"))
        if moved.where("now != group_id").isEmpty():
            return labels


def match_guests(events: DataFrame) -> DataFrame:
    """The guest behind each website booking: ``guest_id`` is the smallest ``event_id`` of one person's bookings.

    Bookings belong together if they share an e-mail address or phone number and
    their names are at most two edits apart, directly or through others. Case
    and spacing do not matter. A shared contact alone proves nothing, since
    travel agents book for many guests.
    """
    digits = F.regexp_replace("guest_phone", "[^0-9]", "")
    booked = events.where("action = 'booked'").dropDuplicates(["event_id"]).select(
        "event_id", "hotel_id", "booking_id",
        F.regexp_replace(F.lower(F.trim("guest_name")), " +", " ").alias("name"),
        F.lower(F.trim("guest_email")).alias("email"),
        F.when(F.length(digits) >= 9, F.right(digits, F.lit(9))).alias("phone"),
    )
    contacts = F.array(F.concat(F.lit("e-mail "), F.nullif("email", F.lit(""))), F.concat(F.lit("phone "), "phone"))
    reached = booked.where(~is_blank("name")).select("event_id", "name", F.explode(F.array_compact(contacts)).alias("contact"))
    spellings = materialized(reached.groupBy("contact", "name").agg(F.min("event_id").alias("node")), "spellings")
    same = reached.join(spellings, ["contact", "name"]).select(F.col("event_id").alias("a"), F.col("node").alias("b"))
    groups = connected_groups(same.union(near_spellings(spellings)))
    guests = booked.join(groups, F.col("event_id") == F.col("id"), "left").select(
        "event_id", "hotel_id", "booking_id", F.coalesce("group_id", "event_id").alias("guest_id")
    )
    sizes = guests.groupBy("guest_id").agg(F.count(F.lit(1)).alias("guest_events"))
    return guests.join(sizes, "guest_id").select("event_id", "hotel_id", "booking_id", "guest_id", "guest_events")


def returning_guests_monthly(events: DataFrame, guests: DataFrame) -> DataFrame:
    """Stays and revenue per hotel and arrival month, and how much of them comes from guests who stayed before.

    Cancelled bookings and those without dates are no stays. An earlier stay, at
    any hotel, has to be over by the new arrival: the same nights booked twice
    are no return.
    """
    cancelled = events.where("action = 'cancelled'").select("booking_id").distinct()
    booked = events.where("action = 'booked' AND checkin_date IS NOT NULL AND checkout_date IS NOT NULL")
    stays = (
        booked.dropDuplicates(["event_id"])
        .select("event_id", "booking_id", "hotel_id", "checkin_date", "checkout_date", "amount")
        .join(cancelled, "booking_id", "left_anti")
        .join(guests.select("event_id", "guest_id"), "event_id")
    )
    earlier = Window.partitionBy("guest_id").orderBy(F.unix_date("checkin_date")).rangeBetween(Window.unboundedPreceding, -1)
    returning = F.coalesce(F.min("checkout_date").over(earlier) <= F.col("checkin_date"), F.lit(False))
    zero = F.lit(0).cast("decimal(18,6)")
    sums = stays.withColumn("returning", returning).groupBy("hotel_id", month_start("checkin_date").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if("returning").alias("returning_stays"),
        F.sum(F.coalesce("amount", zero)).alias("revenue"),
        F.sum(F.when(F.col("returning"), F.coalesce("amount", zero)).otherwise(zero)).alias("returning_revenue"),
    )
    return sums.select(
        "hotel_id", "month", "stays", "returning_stays", round_money("revenue").cast(MONEY).alias("revenue"),
        round_money("returning_revenue").cast(MONEY).alias("returning_revenue"),
        ratio_or_zero(F.col("returning_stays") * 100, "stays", num_scale=0).alias("returning_share_pct"),
    )
