"""A hand-worked shop, small enough to check every number by hand.

Everything here is made up for the tests. Categories are two real shop
categories; A stands for 'Komputery' and B for 'Sprzęt RTV'.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

A = "Komputery"
B = "Sprzęt RTV"

PRODUCTS = [
    # product_id, category_path, price, user_rating
    (1, f"Root;{A};x", 10.0, 4.0),
    (2, f"Root;{A};y", 100.0, 2.0),
    (3, f"Root;{A};y", 1.0, 5.0),
    (4, f"{B};z", 250.0, 3.0),
    (5, f"{B};z", 1.0, 1.0),
    (6, B, 40.0, 3.0),
    (7, B, 60.0, 5.0),
]

SESSIONS = [
    # session_id, user_id, day, products viewed in order
    (1, 1, dt.date(2021, 1, 1), [1, 1, 2, 1, 2, 3, 1, 2, 1]),
    (2, 2, dt.date(2021, 1, 2), [4, 4, 5, 4, 2, 4, 6, 4, 5]),
    (3, 3, dt.date(2021, 1, 4), [1, 2, 1, 1, 2, 1, 3, 2]),
]

USERS = [(1, "Ala Kot", "Lipnica", "ul. Polna 1"), (2, "Jan Nowak", "Dębogóra", "ul. Leśna 2"),
         (3, "Ewa Lis", "Lipnica", "ul. Krótka 3")]


def events_rows():
    rows, event_id = [], 0
    for session_id, user_id, day, products in SESSIONS:
        for i, product_id in enumerate(products):
            event_id += 1
            ts = dt.datetime.combine(day, dt.time(12, 0)) + dt.timedelta(minutes=i)
            rows.append((event_id, session_id, ts, user_id, product_id, "VIEW_PRODUCT", 0, None))
    return rows


def write_tables(folder: str) -> str:
    """Write the four shop tables as Parquet files into `folder`."""
    os.makedirs(folder, exist_ok=True)
    ev = events_rows()
    cols = list(zip(*ev))
    pq.write_table(
        pa.table(
            {
                "event_id": pa.array(cols[0], pa.int64()),
                "session_id": pa.array(cols[1], pa.int64()),
                "timestamp": pa.array(cols[2], pa.timestamp("us")),
                "user_id": pa.array(cols[3], pa.int64()),
                "product_id": pa.array(cols[4], pa.int64()),
                "event_type": pa.array(cols[5], pa.string()),
                "offered_discount": pa.array(cols[6], pa.int32()),
                "purchase_id": pa.array(cols[7], pa.int64()),
            }
        ),
        os.path.join(folder, "session_events.parquet"),
    )
    listed = dt.datetime(2020, 1, 1)
    pq.write_table(
        pa.table(
            {
                "product_id": pa.array([p[0] for p in PRODUCTS], pa.int64()),
                "product_name": pa.array([f"Produkt {p[0]}" for p in PRODUCTS], pa.string()),
                "category_path": pa.array([p[1] for p in PRODUCTS], pa.string()),
                "price": pa.array([p[2] for p in PRODUCTS], pa.float64()),
                "user_rating": pa.array([p[3] for p in PRODUCTS], pa.float64()),
                "listed_at": pa.array([listed] * len(PRODUCTS), pa.timestamp("us")),
            }
        ),
        os.path.join(folder, "catalog.parquet"),
    )
    pq.write_table(
        pa.table(
            {
                "user_id": pa.array([u[0] for u in USERS], pa.int64()),
                "name": pa.array([u[1] for u in USERS], pa.string()),
                "city": pa.array([u[2] for u in USERS], pa.string()),
                "street": pa.array([u[3] for u in USERS], pa.string()),
            }
        ),
        os.path.join(folder, "shop_users.parquet"),
    )
    write_requests(folder, [])
    return folder


def write_requests(folder: str, requests) -> None:
    """requests: (request_id, user_id, category_path, model) rows of text parameters."""
    received = dt.datetime(2021, 2, 1)
    pq.write_table(
        pa.table(
            {
                "request_id": pa.array([r[0] for r in requests], pa.int64()),
                "received_at": pa.array([received + dt.timedelta(seconds=r[0]) for r in requests],
                                        pa.timestamp("us")),
                "user_id": pa.array([r[1] for r in requests], pa.string()),
                "category_path": pa.array([r[2] for r in requests], pa.string()),
                "model": pa.array([r[3] for r in requests], pa.string()),
            }
        ),
        os.path.join(folder, "rec_requests.parquet"),
    )
