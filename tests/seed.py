"""A seed-shaped database: 3 hotels, 45 rooms, 30 guests, bookings, stays, lines and payments.

Names, passports and contacts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tables import make_tables

NOW = dt.datetime(2026, 1, 31, 12, 0)

# Service id and quantity ordered during stay i, for bookings 1-30.
LINES = [(1, 2), (2, 1), (1, 1), (1, 2), (2, 1), (3, 1), (4, 2), (2, 1), (3, 1), (1, 2),
         (4, 1), (6, 1), (1, 2), (2, 1), (3, 1), (1, 2), (4, 1), (3, 1), (4, 2), (2, 1),
         (1, 1), (5, 2), (1, 1), (3, 1), (4, 2), (2, 1), (3, 1), (7, 2), (3, 1), (2, 1)]
# Amount paid for booking i, in hundreds, for bookings 1-30.
PAID = [344, 270, 195, 344, 274, 220, 424, 274, 374, 435,
        274, 220, 424, 274, 224, 435, 424, 224, 424, 274,
        374, 424, 285, 224, 424, 220, 374, 184, 274, 144]
# Nightly price in thousands per hotel (rows) and room type (columns).
PRICES = [[8, 12, 25], [5, 8, 15], [4, 7, 12]]


def seed_tables(spark):
    day0 = dt.date(2026, 1, 1)
    rooms = []
    for r in range(1, 46):
        hotel, room_type = (r - 1) // 15 + 1, ((r - 1) % 15) // 5 + 1
        rooms.append((r, hotel, room_type, str(100 * room_type + (r - 1) % 5 + 1), room_type, 1))
    reservations, stays, lines, payments = [], [], [], []
    for i in range(1, 31):
        start = day0 + dt.timedelta(days=(i - 1) % 10)
        end = start + dt.timedelta(days=4)
        reservations.append((i, (i - 1) // 10 + 1, i, i, start, end, NOW))
        stays.append((i, i, dt.datetime.combine(start, dt.time(14)), dt.datetime.combine(end, dt.time(12))))
        service, qty = LINES[i - 1]
        lines.append((i, i, service, dt.datetime.combine(day0 + dt.timedelta(days=i), dt.time(10)), qty))
        payments.append((i, i, NOW, D(PAID[i - 1] * 100), 1 + i % 3))
    return make_tables(
        spark,
        room_statuses=[(1, "free"), (2, "occupied"), (3, "cleaning"), (4, "repair")],
        payment_methods=[(1, "cash"), (2, "card"), (3, "transfer")],
        hotels=[(h, f"Hotel {h}", f"Street {h}", f"+7 900 000 00 0{h}", f"h{h}@example.org", 6 - h, 20,
                 (55.0 + h, 37.0 + h, 4326)) for h in (1, 2, 3)],
        room_types=[(1, "comfort", 2), (2, "junior suite", 2), (3, "suite", 4)],
        hotel_room_prices=[(h, k, D(PRICES[h - 1][k - 1] * 1000)) for h in (1, 2, 3) for k in (1, 2, 3)],
        rooms=rooms,
        guests=[(g, f"First{g}", f"Last{g}", f"4500 {g:06d}", f"+7 911 000 {g:04d}", f"g{g}@example.org")
                for g in range(1, 31)],
        reservations=reservations,
        check_info=stays,
        services=[(1, "breakfast", D(1200)), (2, "pool", D(2000)), (3, "minibar", D(3500)), (4, "spa", D(1500)),
                  (5, "tennis", D(500)), (6, "snack", D(100)), (7, "macramé", D(2500))],
        guest_services=lines,
        payments=payments,
    )
