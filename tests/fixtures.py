"""Small hand-made rental tables whose reports were worked out by hand.

All names, ids and amounts are made up for the tests.  The window is
2005-05-24 to 2005-08-23.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from reelstats import schemas

T0 = dt.datetime(2005, 1, 1)


def ts(month, day, h=0, m=0, s=0):
    return dt.datetime(2005, month, day, h, m, s)


CATEGORY = [(1, "Comedy", T0), (2, "Drama", T0), (3, "Unused", T0)]
FILM = [
    (1, "Alpha", None, 2006, 3, D("2.99"), 90, D("9.99"), "PG", [], T0),
    (2, "Beta", None, 2006, 5, D("0.99"), 100, D("9.99"), "R", [], T0),
    (3, "Gamma", None, 2006, 4, D("4.99"), 80, D("9.99"), "G", [], T0),
    (4, "Delta", None, 2006, 3, D("2.99"), 70, D("9.99"), "NC-17", [], T0),
]
FILM_CATEGORY = [(1, 1, T0), (2, 2, T0), (3, 1, T0), (3, 2, T0)]
INVENTORY = [(10, 1, 1, T0), (11, 1, 2, T0), (20, 2, 1, T0), (30, 3, 2, T0), (40, 4, 1, T0)]
# rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
RENTAL = [
    (1, ts(6, 1), 10, 1, ts(6, 3, 12), 1, T0),        # tie at 12:00 rounds up
    (2, ts(6, 1), 11, 2, ts(6, 7, 11, 59, 59), 1, T0),  # just under the tie; late
    (3, ts(6, 10), 10, 3, None, 1, T0),               # not returned
    (4, ts(6, 20), 10, 4, ts(6, 22), 1, T0),          # unpaid
    (5, ts(5, 22), 20, 5, ts(5, 24), 1, T0),          # lower bound, two payments
    (6, ts(8, 20), 20, 6, ts(8, 23), 1, T0),          # upper bound, early but late by money
    (7, ts(8, 20), 20, 7, ts(8, 23, 0, 0, 1), 1, T0),  # one second past the window
    (8, ts(7, 1), 30, 8, ts(7, 8), 1, T0),            # two genres, overdue but not late
    (9, ts(7, 1), 40, 9, ts(7, 2), 1, T0),            # film without a genre
    (10, ts(5, 20), 20, 10, ts(5, 23, 23, 59, 59), 1, T0),  # one second before the window
]
# payment_id, customer_id, staff_id, rental_id, amount, payment_date
PAYMENT = [
    (1, 1, 1, 1, D("2.99"), T0), (2, 2, 1, 2, D("5.99"), T0), (3, 3, 1, 3, D("2.99"), T0),
    (4, 5, 1, 5, D("0.99"), T0), (5, 5, 1, 5, D("3.99"), T0), (6, 6, 1, 6, D("1.99"), T0),
    (7, 7, 1, 7, D("0.99"), T0), (8, 8, 1, 8, D("4.99"), T0), (9, 9, 1, 9, D("2.99"), T0),
    (10, 10, 1, 10, D("0.99"), T0),
]

EXPECTED_SUMMARY = [
    (1, "Comedy", "Alpha", 3, 2, 1, D(5), D(3), D("50.00")),
    (2, "Drama", "Beta", 5, 3, 2, D(2), D(-3), D("66.67")),
    (3, "Comedy", "Gamma", 4, 1, 0, D(7), D(0), D("0.00")),
    (3, "Drama", "Gamma", 4, 1, 0, D(7), D(0), D("0.00")),
]


def write_tables(spark, folder: str, changes: list | None = None) -> str:
    data = {"category": CATEGORY, "film": FILM, "film_category": FILM_CATEGORY,
            "inventory": INVENTORY, "rental": RENTAL, "payment": PAYMENT,
            "detail_changes": changes or []}
    for name, rows in data.items():
        df = spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def detail_row(rental_id, store_id, category_id, film_id, title, genre, rate, paid, duration, days,
               year=2006, length=90, rating="PG"):
    return (rental_id, store_id, category_id, film_id, title, genre, year, length, rating,
            D(rate), D(paid), duration, days)
