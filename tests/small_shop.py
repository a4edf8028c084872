"""A retail dataset small enough to verify by hand, in its state before the 22 August run."""

from tests.support import august, deliver, make_fact_row, create_facts_df
from tillhouse.schemas import CUSTOMERS, EVENTS, ORDERS, PRODUCTS
from tillhouse.segmentation.features import Scaler
from tillhouse.segmentation.model import SegmentModel
from tillhouse.sources.warehouse import Warehouse

PROCESS_DATE = august(22)
LOGICAL_DATE = august(23)

# The centroids differ only in spend: 0, 300 and -15.
SPEND_MODEL = SegmentModel(
    Scaler(means=(0.0,) * 7, scales=(1.0,) * 7),
    tuple((0.0, 0.0, 0.0, spend, 0.0, 0.0, 0.0) for spend in (0.0, 300.0, -15.0)),
)

ORDER_LINES = [
    "100,1,10,2026-08-22,2,100.00,10.00,card",
    "100,1,10,2026-08-22,2,100.00,10.00,card",
    "101,1,11,2026-08-22,1,20.00,,cash",
    "102,2,10,2026-08-21,1,100.00,150.00,card",
    "103,9,99,2026-08-22,3,10.00,0.00,cash",
    "104,2,10,2026-08-22,,100.00,5.00,card",
    "105,,10,2026-08-22,0,100.00,0.00,card",
    "106,1,,not-a-date,1,-5.00,0.00,cash",
    ",1,10,2026-08-22,1,100.00,0.00,card",
]
STORED_FACTS = [
    make_fact_row(90, 1, price="100"),
    make_fact_row(100, 1, price="100"),
    make_fact_row(101, 2, 11, quantity=2, price="20"),
]


def write_landing_files(warehouse: Warehouse) -> None:
    customers = [
        "1,C1,30,Pune,2026-01-01",
        *["2,C2,45,Delhi,2026-06-01"] * 2,
        "3,C3,,Goa,2026-08-01",
        ",CX,50,Agra,",
    ]
    products = [
        "10,Kettle,Home,Kitchen,100,55",
        "11,Cable,Tech,Parts,20,",
        "12,Lamp,Home,Light,50,30",
    ]
    deliver(warehouse, CUSTOMERS, august(20), "7,Gone,70,Agra,2025-01-01")
    deliver(warehouse, CUSTOMERS, august(21), *customers)
    deliver(
        warehouse,
        CUSTOMERS,
        august(23),
        "1,C1,31,Pune,2026-01-01",
        "9,Newcomer,20,Goa,2026-08-22",
    )
    deliver(warehouse, PRODUCTS, PROCESS_DATE, *products)
    deliver(
        warehouse,
        EVENTS,
        august(21),
        "1,1,10,view,2026-08-21 09:00:00,app",
        ",,,view,,",
    )
    deliver(
        warehouse,
        EVENTS,
        PROCESS_DATE,
        "1,1,10,view,2026-08-21 09:00:00,app",
        "2,,,search,,",
        ",,,search,,",
    )
    deliver(warehouse, ORDERS, PROCESS_DATE, *ORDER_LINES)


def seed_warehouse(warehouse: Warehouse) -> Warehouse:
    write_landing_files(warehouse)
    warehouse.fact_orders.replace(create_facts_df(warehouse.spark, STORED_FACTS))
    return warehouse
