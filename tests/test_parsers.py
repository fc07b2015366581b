import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from innsight.functions import dates, money, parse


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_day_first_dates(spark):
    got = one_col(
        spark,
        ["05/03/2025", "05.03.2025 14:30", "5/3/2025", "31/02/2025", "05/03/25", " 05/03/2025", "", "   ", None,
         "2025-03-05", "29/02/2024", "29/02/2025"],
        parse.day_first_date,
    )
    d = dt.date
    assert got == [d(2025, 3, 5), d(2025, 3, 5), None, None, None, None, None, None, None, None, d(2024, 2, 29), None]


def test_decimal_comma_amounts(spark):
    got = one_col(spark, ["120,50", "1.234,56", "99 EUR", "99,00 EUR", "n/a", "", None, "-12,5", "7"],
                  parse.decimal_comma_amount)
    assert got == [Decimal("120.5"), Decimal("1.234"), Decimal("99"), Decimal("99"), Decimal("0"), Decimal("0"),
                   None, Decimal("-12.5"), Decimal("7")]


def test_leading_integers(spark):
    assert one_col(spark, ["3", "3.7", "3.0", "x", "", None], parse.leading_integer) == [3, 3, 3, 0, 0, None]
    assert one_col(spark, ["2", None, ""], lambda c: parse.leading_integer(c, null_as_zero=True)) == [2, 0, 0]


def test_plain_decimal_check(spark):
    got = one_col(spark, ["120,50", "-9,9", "1.234,56", "99,00 EUR", "n/a", "12"], parse.is_plain_decimal_comma)
    assert got == [True, True, False, False, False, True]


def test_iso_prefix_dates(spark):
    got = one_col(spark, ["2025-03-05", "2025-03-05T10:00:00", "2025-03-05 23:30:00+02:00", "junk", "", None,
                          "2025-02-30"], parse.iso_prefix_date)
    d = dt.date(2025, 3, 5)
    assert got == [d, d, d, None, None, None, None]


def test_week_number_is_monday_based(spark):
    values = [dt.date(2024, 1, 1), dt.date(2024, 12, 30), dt.date(2025, 1, 1), dt.date(2025, 1, 6)]
    assert one_col(spark, values, dates.week_of_year_monday, "date") == [1, 53, 0, 1]


def test_week_number_matches_strftime_over_years(spark):
    df = spark.range(0, 3000).select(F.date_add(F.lit(dt.date(2023, 1, 1)), F.col("id").cast("int")).alias("d"))
    rows = df.select("d", dates.week_of_year_monday("d").alias("w")).collect()
    assert all(int(r.d.strftime("%W")) == r.w for r in rows)


def test_days_to_arrival_truncates_toward_zero(spark):
    as_of = dates.as_utc_epoch_seconds("2025-03-08T12:00:00")
    values = [dt.date(2025, 3, d) for d in (6, 7, 8, 9, 10)]  # -2.5, -1.5, -0.5, 0.5, 1.5 days
    assert one_col(spark, values, lambda c: dates.days_from_instant(as_of, c), "date") == [-2, -1, 0, 0, 1]


@pytest.mark.parametrize(
    "num,den,expected",
    [("400.00", 3, "133.33"), ("200.00", 3, "66.67"), ("0.05", 2, "0.03"), ("-0.05", 2, "-0.03"),
     ("0.00", 5, "0.00"), ("1.00", 0, None)],
)
def test_exact_ratio_rounds_half_away_from_zero(spark, num, den, expected):
    df = spark.createDataFrame([(Decimal(num), den)], "n decimal(18,2), d int")
    got = df.select(money.ratio("n", "d")).first()[0]
    assert got == (Decimal(expected) if expected is not None else None)


def test_exact_mean_of_large_group(spark):
    # Values whose mean lies just below a half cent: 4 x 0.01 and 1 x 0.00 over 8 rows -> 0.005 exactly.
    df = spark.createDataFrame([(Decimal("0.01"),)] * 4 + [(Decimal("0.00"),)] * 4, "v decimal(18,2)")
    assert df.agg(money.mean("v")).first()[0] == Decimal("0.01")
