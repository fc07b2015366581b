"""Staging: from raw PMS exports and the second PMS feed to one row per reservation.

The main PMS lands a CSV export per hotel and day. A reservation appears on
several typed lines (``ROOM`` per room, ``CITY_TAX_ROOM``, ``EXTRA``, ``TOTAL``)
and is re-exported whenever it changes, so the current reservation is the set
of lines of its latest export. The second PMS already delivers the staging
layout, one row per version.

Plan shape: the export collapse shuffles the typed lines once, by
``(hotel_id, reservation_id)``; the per-version aggregate and the choice of
the latest version run on that one partitioning, so Spark adds no further
exchange. The second feed needs one aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import utc_day
from innsight.functions.parse import (
    day_first_date,
    decimal_comma_amount,
    is_plain_decimal_comma,
    leading_integer,
)
from innsight.functions.text import blank_to_null, default_label, is_blank
from innsight.sources.schemas import STAGING, STAGING_COLUMNS

ROOM, CITY_TAX, EXTRA, TOTAL = "ROOM", "CITY_TAX_ROOM", "EXTRA", "TOTAL"
KNOWN_ROW_TYPES = [ROOM, CITY_TAX, EXTRA, TOTAL]
# Source label stamped on reservations loaded from the main PMS export (a parameter of the loaders).
DEFAULT_EXPORT_SOURCE = "WuBook"


def typed_export_lines(raw: DataFrame) -> DataFrame:
    """Rename, clean and type every export line; one row per input row.

    Ids, status and row type are kept exactly as exported. Dates are read day
    first by position, amounts with a decimal comma, counts as leading integers.
    """
    return raw.select(
        "hotel_id",
        "export_file",
        "file_line",
        "exported_at",
        F.col("code").alias("reservation_id"),
        F.col("status").alias("reservation_status"),
        day_first_date("created").alias("booking_date"),
        day_first_date("cancellation").alias("cancellation_date"),
        day_first_date("date_from").alias("checkin_date"),
        day_first_date("date_to").alias("checkout_date"),
        default_label("agency", "Direct").alias("channel_raw"),
        blank_to_null("board").alias("board_code"),
        blank_to_null("policy").alias("policy_name"),
        F.col("row_type"),
        decimal_comma_amount("price").alias("price_amount"),
        decimal_comma_amount("paid").alias("paid_amount"),
        leading_integer("nights").alias("stay_nights"),
        decimal_comma_amount("room_daily_price").alias("room_daily_price"),
        blank_to_null("type_code").alias("room_type_code"),
        blank_to_null("type_name").alias("room_type_name"),
        blank_to_null("room_name").alias("room_name"),
        leading_integer("adults", null_as_zero=True).alias("adults"),
        leading_integer("teens", null_as_zero=True).alias("teens"),
        leading_integer("children", null_as_zero=True).alias("children"),
        blank_to_null("booker").alias("guest_name"),
        blank_to_null("country").alias("guest_country"),
        blank_to_null("tags").alias("tags"),
    )


def _lines_of(row_type: str) -> F.Column:
    """The version's distinct lines of one row type (from the ``_lines`` set)."""
    return F.filter("_lines", lambda x: x["row_type"] == F.lit(row_type))


def _count_of(row_type: str) -> F.Column:
    return F.array_size(_lines_of(row_type)).cast("int")


def _sum_of(row_type: str, field: str, dtype: str) -> F.Column:
    """Sum of one field over the version's distinct lines of a row type; NULLs add nothing, none gives 0."""
    zero = F.lit(0).cast(dtype)
    return F.aggregate(
        _lines_of(row_type), zero, lambda acc, x: (acc + F.coalesce(x[field].cast(dtype), zero)).cast(dtype)
    )


def _distinct_list(c: str) -> F.Column:
    joined = F.array_join(F.array_sort(F.collect_set(F.when(F.col("row_type") == ROOM, F.col(c)))), ",")
    return F.nullif(joined, F.lit(""))


def current_export_lines(typed: DataFrame) -> DataFrame:
    """Lines the loader uses: one copy of each line, valid id, latest export of each reservation."""
    lines = typed.where(~is_blank("reservation_id")).repartition("hotel_id", "reservation_id").dropDuplicates(
        ["hotel_id", "reservation_id", "export_file", "file_line"]
    )
    w = Window.partitionBy("hotel_id", "reservation_id")
    latest = lines.withColumn("_latest", F.max("exported_at").over(w))
    return latest.where(F.col("exported_at") == F.col("_latest")).drop("_latest")


HEADER_FIELDS = [
    "reservation_status", "booking_date", "cancellation_date", "checkin_date", "checkout_date", "channel_raw",
    "board_code", "policy_name", "stay_nights", "room_daily_price", "paid_amount", "guest_name", "guest_country", "tags",
]


def _version_lines(typed: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Header fields, room lists and the set of distinct lines (``_lines``) of each exported version.

    One aggregate, which a stream can keep in its state too. Maxima are
    insensitive to repeated lines, and the amounts and counts are taken over the
    *set* of distinct line tuples, so landing a file twice changes nothing.
    """
    keys = ["hotel_id", "reservation_id", *(extra_keys or [])]
    lines = typed.where(~is_blank("reservation_id")).repartition("hotel_id", "reservation_id")
    line_tuple = F.struct("export_file", "file_line", "row_type", "price_amount", "adults", "teens", "children")
    return lines.groupBy(*keys, F.col("exported_at").alias("version_ts")).agg(
        *[F.max(c).alias(c) for c in HEADER_FIELDS],
        F.collect_set(line_tuple).alias("_lines"),
        _distinct_list("room_type_code").alias("room_type_code_list"),
        _distinct_list("room_type_name").alias("room_type_name_list"),
        _distinct_list("room_name").alias("room_name_list"),
    )


def _line_totals(versions: DataFrame) -> DataFrame:
    """Replace each version's ``_lines`` by their counts and amounts."""
    amount = "decimal(18,6)"
    return versions.select(
        *[c for c in versions.columns if c != "_lines"],
        _count_of(ROOM).alias("rooms_booked"),
        _sum_of(ROOM, "adults", "int").alias("adults"),
        _sum_of(ROOM, "teens", "int").alias("teens"),
        _sum_of(ROOM, "children", "int").alias("children"),
        _sum_of(ROOM, "price_amount", amount).alias("room_revenue"),
        _sum_of(CITY_TAX, "price_amount", amount).alias("city_tax_amount"),
        _sum_of(EXTRA, "price_amount", amount).alias("extras_amount"),
        _sum_of(TOTAL, "price_amount", amount).alias("total_amount"),
    )


def export_versions(typed: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per exported version (``version_ts``) of each reservation, and per ``extra_keys`` if given."""
    return _line_totals(_version_lines(typed, extra_keys))


def collapse_export(
    typed: DataFrame,
    source_system: str = DEFAULT_EXPORT_SOURCE,
    keep_version: bool = False,
    extra_keys: list[str] | None = None,
) -> DataFrame:
    """Collapse typed export lines to one staging row per (hotel, reservation).

    Identical lines count once, blank ids are dropped and only the lines of the
    reservation's latest export are used. Header fields are the maximum over
    those lines (strings in binary order); rooms, guests and room revenue come
    from ``ROOM`` lines; tax, extras and total sum their own line types.
    With ``keep_version`` the export time of the chosen version is kept as
    ``version_ts``. ``extra_keys`` (columns of ``typed``) split the collapse
    further, e.g. by export day to get each day's last version.

    Plan: one exchange by (hotel, reservation). Each version (export time) is
    aggregated once, without a separate de-duplication pass. Every
    output column is its own aggregate, so a consumer that needs only a few of
    them lets Catalyst prune the rest, down to the columns parsed and scanned.
    The latest version per key is then picked with ``max_by`` over the version
    rows, and only its lines are added up.
    """
    current = _line_totals(_latest(_version_lines(typed, extra_keys), extra_keys))
    return _export_staging(current, source_system, keep_version, extra_keys)


def _latest(versions: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """The row of each reservation's latest version."""
    keys = ["hotel_id", "reservation_id", *(extra_keys or [])]
    values = [c for c in versions.columns if c not in keys and c != "version_ts"]
    return versions.groupBy(*keys).agg(
        F.max("version_ts").alias("version_ts"),
        *[F.max_by(c, "version_ts").alias(c) for c in values],
    )


def latest_versions(
    versions: DataFrame,
    source_system: str = DEFAULT_EXPORT_SOURCE,
    keep_version: bool = False,
    extra_keys: list[str] | None = None,
) -> DataFrame:
    """The staging row of each reservation's latest version among ``export_versions``."""
    return _export_staging(_latest(versions, extra_keys), source_system, keep_version, extra_keys)


def _export_staging(current: DataFrame, source_system: str, keep_version: bool, extra_keys: list[str] | None) -> DataFrame:
    """Collapsed export rows in the staging layout."""
    out = current.select(
        "*",
        F.lit(source_system).alias("source_system"),
        F.lit(None).cast("string").alias("segment_raw"),
        F.lit(None).cast("string").alias("rate_plan"),
        (F.col("adults") + F.col("teens") + F.col("children")).cast("int").alias("guest_count"),
    )
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING.fields]
    if keep_version:
        cols.append(F.col("version_ts"))
    return out.select(*cols, *(extra_keys or []))


def to_staging(df: DataFrame, keep_version: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Select the staging columns in order with their declared types."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING.fields]
    if keep_version:
        cols.append(F.col("version_ts"))
    return df.select(*cols, *(extra or []))


def current_staged_reservations(
    staged: DataFrame, keep_version: bool = False, extra_keys: list[str] | None = None
) -> DataFrame:
    """Current row of each reservation of the second PMS feed.

    ``source_system`` is trimmed of spaces; blank ids are dropped; the row with
    the latest ``updated_at`` per (hotel, source, id) wins, and per ``extra_keys``
    if given. Rows sharing a key and ``updated_at`` are identical copies. One
    aggregate with a map-side partial step, so repeated versions shrink before
    the exchange; every column is its own aggregate, so unused ones are neither
    shuffled nor read.
    """
    df = staged.withColumn("source_system", F.trim("source_system")).where(~is_blank("reservation_id"))
    keys = ["hotel_id", "source_system", "reservation_id", *(extra_keys or [])]
    rest = [c for c in STAGING_COLUMNS if c not in keys]
    current = df.groupBy(*keys).agg(
        F.max("updated_at").alias("version_ts"), *[F.max_by(c, "updated_at").alias(c) for c in rest]
    )
    return to_staging(current, keep_version, extra_keys)


def stg_reservations(export_stg: DataFrame, staged_stg: DataFrame) -> DataFrame:
    """Source-neutral staging: the union of both PMS's current reservations."""
    return export_stg.unionByName(staged_stg)


def export_quarantine(raw: DataFrame) -> DataFrame:
    """Export lines the loader cannot use or must guess at, with their reasons.

    Reasons, in order: ``blank_code``, ``unknown_row_type``, ``bad_date`` (a
    non-blank booking, arrival or departure date that does not read as a real
    date) and ``bad_amount`` (a non-blank price that is not one plain number).
    """
    # Rows equal in (export_file, file_line) are whole copies, so a distinct over
    # the columns used here (a hash aggregate) keeps one of each.
    lines = raw.select(
        "export_file", "file_line", "hotel_id", "exported_at", "code", "row_type", "created", "date_from", "date_to",
        "price",
    ).distinct()

    def bad_date(c: str) -> F.Column:
        return ~is_blank(c) & day_first_date(c).isNull()

    reasons = F.array_compact(
        F.array(
            F.when(is_blank("code"), F.lit("blank_code")),
            F.when(~F.coalesce(F.col("row_type").isin(KNOWN_ROW_TYPES), F.lit(False)), F.lit("unknown_row_type")),
            F.when(bad_date("created") | bad_date("date_from") | bad_date("date_to"), F.lit("bad_date")),
            F.when(~is_blank("price") & ~is_plain_decimal_comma("price"), F.lit("bad_amount")),
        )
    )
    return (
        lines.select("export_file", "file_line", "hotel_id", "exported_at", "code", "row_type", reasons.alias("r"))
        .where(F.size("r") > 0)
        .select(
            "export_file", "file_line", "hotel_id", "exported_at", "code", "row_type",
            F.array_join("r", ",").alias("reasons"),
        )
    )


def duplicate_export_files(raw: DataFrame) -> DataFrame:
    """Export files landed more than once: some line occurs on several rows.

    Two aggregations with map-side partial steps, so a very large file is
    pre-counted in every task rather than sent whole to one.
    """
    per_line = raw.groupBy("export_file", "file_line").agg(
        F.count(F.lit(1)).alias("copies"), F.max("hotel_id").alias("hotel_id")
    )
    per_file = per_line.groupBy("export_file").agg(
        F.max("hotel_id").alias("hotel_id"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("copies").alias("total_rows"),
        F.max("copies").alias("max_copies"),
    )
    return per_file.where(F.col("max_copies") > 1).select(
        "export_file", "hotel_id", "distinct_lines", F.col("total_rows").cast("long"), "max_copies"
    )


def export_data_quality(raw: DataFrame, export_stg: DataFrame) -> DataFrame:
    """Per-hotel counts of dirty cases in the PMS export, for source monitoring."""
    line_counts = (
        raw.select("hotel_id", "export_file", "file_line", "code")
        .distinct()
        .groupBy("hotel_id")
        .agg(F.sum(F.when(is_blank("code"), 1).otherwise(0)).cast("long").alias("blank_code_lines"))
    )
    both = F.col("checkin_date").isNotNull() & F.col("checkout_date").isNotNull()
    nights = F.datediff("checkout_date", "checkin_date")

    def count_if(cond) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    res_counts = export_stg.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("reservations"),
        count_if(F.col("checkin_date").isNull() | F.col("checkout_date").isNull()).alias("missing_dates"),
        count_if(both & (F.col("checkout_date") <= F.col("checkin_date"))).alias("non_positive_stays"),
        count_if(F.col("booking_date") > F.col("checkin_date")).alias("booked_after_arrival"),
        count_if(both & (F.col("stay_nights").isNull() | (F.col("stay_nights") != nights))).alias("nights_mismatch"),
        count_if(F.col("rooms_booked") == 0).alias("no_room_line"),
        count_if(
            F.col("total_amount") != F.col("room_revenue") + F.col("city_tax_amount") + F.col("extras_amount")
        ).alias("total_mismatch"),
    )
    counts = ["reservations", "missing_dates", "non_positive_stays", "booked_after_arrival",
              "nights_mismatch", "no_room_line", "total_mismatch"]
    joined = line_counts.join(res_counts, "hotel_id", "left")
    return joined.select(
        "hotel_id",
        F.coalesce("reservations", F.lit(0)).cast("long").alias("reservations"),
        "blank_code_lines",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts[1:]],
    )


def reservation_id_collisions(stg: DataFrame) -> DataFrame:
    """Reservation ids used under more than one (hotel, source) pair.

    Staging has one row per (hotel, source, id), so the pair count is a plain
    row count.
    """
    return (
        stg.groupBy("reservation_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_distinct("hotel_id").alias("hotels"),
            F.count_distinct("source_system").alias("sources"),
        )
        .where(F.col("pairs") >= 2)
    )


def export_total_reconciliation(export_stg: DataFrame) -> DataFrame:
    """Exported reservations whose TOTAL differs from rooms + city tax + extras."""
    parts = F.col("room_revenue") + F.col("city_tax_amount") + F.col("extras_amount")
    return export_stg.where(F.col("total_amount") != parts).select(
        "hotel_id", "reservation_id", "room_revenue", "city_tax_amount", "extras_amount", "total_amount",
        (F.col("total_amount") - parts).cast("decimal(18,6)").alias("difference"),
    )


def export_day(c="exported_at") -> F.Column:
    """UTC day of an export time."""
    return utc_day(c)
