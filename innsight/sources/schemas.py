"""Declared schemas of the inputs and of the staging layout.

Inputs are read with these schemas (one cast per field), so a source that
drifts fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampType()
_AMOUNT = T.DecimalType(18, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 23 text columns of the PMS reservation export, in file order, with the
# column names used after landing. Every value is kept as text.
EXPORT_TEXT_COLUMNS = [
    "code", "status", "created", "cancellation", "date_from", "date_to", "agency", "board",
    "policy", "row_type", "price", "paid", "nights", "room_daily_price", "type_code",
    "type_name", "room_name", "adults", "teens", "children", "booker", "country", "tags",
]

# Header names as the PMS writes them in its CSV file, in the same order.
EXPORT_CSV_HEADERS = [
    "Code", "Status", "Created", "Cancellation", "From", "To", "Agency", "Board",
    "Policy", "Row Type", "Price", "Paid", "Nights", "Room daily price", "Type Code",
    "Type Name", "Room Name", "Adults", "Teens", "Children", "Booker", "Country", "Tags",
]

PMS_EXPORT_LINES = _schema(
    ("hotel_id", _L), ("export_file", _S), ("file_line", _I), ("exported_at", _TS),
    *[(c, _S) for c in EXPORT_TEXT_COLUMNS],
)

# The source-neutral staging layout: one row per reservation.
STAGING = _schema(
    ("hotel_id", _L), ("source_system", _S), ("reservation_id", _S), ("reservation_status", _S),
    ("booking_date", _D), ("cancellation_date", _D), ("checkin_date", _D), ("checkout_date", _D),
    ("channel_raw", _S), ("segment_raw", _S), ("rate_plan", _S), ("board_code", _S), ("policy_name", _S),
    ("rooms_booked", _I), ("stay_nights", _I), ("room_daily_price", _AMOUNT),
    ("adults", _I), ("teens", _I), ("children", _I), ("guest_count", _I),
    ("room_revenue", _AMOUNT), ("city_tax_amount", _AMOUNT), ("extras_amount", _AMOUNT),
    ("total_amount", _AMOUNT), ("paid_amount", _AMOUNT),
    ("guest_name", _S), ("guest_country", _S), ("room_type_code_list", _S), ("room_type_name_list", _S),
    ("room_name_list", _S), ("tags", _S),
)
STAGING_COLUMNS = STAGING.fieldNames()

# Second PMS feed: the staging layout plus the change timestamp.
STAGED_RESERVATIONS = T.StructType(STAGING.fields + [T.StructField("updated_at", _TS, True)])

COMPETITOR_RATES = _schema(
    ("shopper_date", _S), ("stay_date", _S), ("hotel_id", _L), ("competitor_name", _S),
    ("room_type_raw", _S), ("board_raw", _S), ("cancellation_policy_raw", _S),
    ("price_amount", _AMOUNT), ("currency_code", _S), ("availability_status", _S), ("source_name", _S),
)

HOTEL_MASTER = _schema(
    ("hotel_id", _L), ("hotel_name", _S), ("hotel_code", _S), ("property_type", _S), ("city", _S),
    ("region", _S), ("country", _S), ("pms_name", _S), ("channel_manager_name", _S),
    ("total_units", _I), ("currency_code", _S), ("is_active", _I), ("go_live_date", _D), ("notes", _S),
)

INVENTORY_DAILY = _schema(
    ("inventory_date", _D), ("inventory_date_key", _I), ("hotel_id", _L), ("hotel_name", _S),
    ("total_units", _I), ("ooo_units", _I), ("blocked_units", _I), ("closed_units", _I),
    ("maintenance_units", _I), ("available_units", _I), ("is_open", _I),
)
INVENTORY_COLUMNS = INVENTORY_DAILY.fieldNames()

CHANNEL_MAP = _schema(("agency_label", _S), ("channel_name", _S), ("channel_group", _S))
SEGMENT_MAP = _schema(("segment_code", _S), ("segment_name", _S), ("segment_group", _S))

ROOM_OUTAGES = _schema(
    ("outage_id", _L), ("hotel_id", _L), ("room_number", _I), ("reason", _S), ("first_day", _D), ("last_day", _D),
)
PUBLISHED_RATES = _schema(("hotel_id", _L), ("stay_date", _D), ("published_at", _TS), ("price_amount", _AMOUNT))
ROOM_TYPE_MAP = _schema(("room_type_label", _S), ("room_type_code", _S))
BOARD_MAP = _schema(("board_label", _S), ("board_code", _S))

WEB_BOOKINGS = _schema(
    ("event_id", _L), ("hotel_id", _L), ("booking_id", _L), ("action", _S), ("event_at", _TS), ("received_at", _TS),
    ("checkin_date", _D), ("checkout_date", _D), ("rooms", _I), ("amount", _AMOUNT),
    ("guest_name", _S), ("guest_email", _S), ("guest_phone", _S),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "pms_export_lines": PMS_EXPORT_LINES,
    "staged_reservations": STAGED_RESERVATIONS,
    "competitor_rates": COMPETITOR_RATES,
    "hotel_master": HOTEL_MASTER,
    "inventory_daily": INVENTORY_DAILY,
    "channel_map": CHANNEL_MAP,
    "segment_map": SEGMENT_MAP,
    "room_outages": ROOM_OUTAGES,
    "published_rates": PUBLISHED_RATES,
    "room_type_map": ROOM_TYPE_MAP,
    "board_map": BOARD_MAP,
    "web_bookings": WEB_BOOKINGS,
}
