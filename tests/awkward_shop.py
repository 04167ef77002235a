"""A small edge-case dataset with ties, nulls, duplicates, orphan keys and malformed values.

All names, contact details and corrupted strings are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from starmart import tables

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp_ntz": pa.timestamp("us"),
}

PRODUCT_IDS = [1] * 6 + [-3, 0, *range(2, 22), 2**62]
CUSTOMER_IDS = [1] * 6 + [-8, 0, *range(2, 30), 2**63 - 1]
ORDER_IDS = [7] * 25 + [-(2**63), -1, *range(60), 2**63 - 1]
NAMES = [
    "Mesa",
    "mesa",
    "Mesa ",
    "",
    ' a "b", c\\',
    "dos\nlíneas",
    "🌿" * 37,
    "e\u0301" * 18,
    "～",
]
PLACES = [
    None,
    "",
    "Norte",
    "norte",
    "Norte ",
    "Ñ",
    "N\u0303",
    "Sur",
    "Este",
    "🌍",
    "～",
    "Z",
]
PERSON_NAMES = [None, "", "Ana", "\tLuz\u00a0", " Paz  Sol ", "\u2003"]
EMAILS = [
    None,
    "",
    "nobody",
    "a@shop.test",
    " A@SHOP.test ",
    "é@shop.test",
    "É@shop.test",
]
PHONES = [None, None, "", "n/a", "+0 555-01", "055501", "55502", "٥٥٥", "55503"]
INTEGERS = ["1", "2", "3", "-1", "0", " 7", "+7", "0007"] * 3 + [
    None,
    "",
    "7.0",
    "7 uds",
    "9" * 20,
]
AMOUNTS = ["2.675", "10", "-0.00005", " 1.25e+01 ", ".5", "5.", "1500000"] * 3
AMOUNTS += [None, "12,50", "1e15"]
MONEY = [Decimal(text) for text in "2.675 10 10 0 -10 0.005 999.5 1249999.99".split()]
DAYS = [
    20200101,
    20200229,
    20210101,
    20230131,
    20230401,
    20241230,
    20251231,
    20260630,
    20261231,
]
DAY_KEYS = DAYS * 3 + [
    20191231,
    20230229,
    20241301,
    20240100,
    20270101,
    0,
    -20240105,
    2**31 - 1,
]
DATE_STRINGS = [
    "2024-01-05",
    "20240105",
    "2020-02-29",
    " 2026-12-31 ",
    "+2023-05-01",
] * 4 + [
    "2024-1-5",
    "2023-02-29",
    "2019-12-31",
    "2024-01-05 10:00:00",
    "",
    "4315207401",
]
BAD_BODIES = [
    None,
    "",
    "[]",
    "<html>",
    '[{"id": 1',
    '{"id": 1}',
    "7",
    "null",
    '[{"id": 1}] x',
]


def write_edge_case_dataset(data_dir, seed=5):
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp():
        return datetime(2025, 12, 20) + timedelta(days=rng.randrange(24))

    def write(table, rows):
        rng.shuffle(rows)
        schema = pa.schema(
            (name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()
        )
        arrow_table = pa.Table.from_pylist(
            [dict(zip(table.columns, row)) for row in rows], schema
        )
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")

    def make_rows(count, *pools):
        return [(i * 3, *map(pick, pools)) for i in range(1, count + 1)]

    def sample_ids(ids):
        return [key for key in sorted(set(ids)) if key in (1, 7) or rng.random() < 0.8]

    def make_api_record(endpoint):
        if rng.random() < 0.1:
            return pick([7, None, "baja", [{"id": 1}], '{"id":1}'])
        pools = {
            "/productos": {
                "nombre": [*NAMES, None, 12],
                "ProductName": NAMES,
                "categoria": [*PLACES, True],
                "Category": PLACES,
                "precio": [1.5, 1.5, "2.00005", 3, None, "consultar", 1e15],
                "Price": [1.5, "3"],
                "stock": [4, "5", 7.0, None, 2**63],
                "Stock": [-1],
            },
            "/clientes": {
                "nombre_completo": PERSON_NAMES,
                "FirstName": PERSON_NAMES,
                "LastName": PERSON_NAMES,
                "email": EMAILS,
                "Email": EMAILS,
                "telefono": [*PHONES, 555],
                "Phone": PHONES,
                "City": PLACES,
                "pais": PLACES,
                "Country": PLACES,
            },
        }.get(endpoint, {})
        fields = {key: pick(pool) for key, pool in pools.items() if rng.random() < 0.7}
        return {
            "meta": {"id": 9},
            "id": pick([1, 1, 1, 2, "3", 4, 5, 40, 6.0, None]),
            **fields,
        }

    def make_api_response(response_id):
        endpoint = pick(["/productos", "/productos", "/clientes", "/clientes", "/"])
        valid_body = json.dumps(
            [make_api_record(endpoint) for _ in range(5)],
            ensure_ascii=pick([True, False]),
        )
        body = valid_body if rng.random() < 0.7 else pick(BAD_BODIES)
        return (
            response_id,
            endpoint,
            random_timestamp(),
            pick([200] * 6 + [299, 300, 500, None]),
            body,
        )

    products, customers, orders = (
        [*ids, None] for ids in (PRODUCT_IDS, CUSTOMER_IDS, ORDER_IDS)
    )
    statuses = ["Delivered", "Delivered", "Cancelled", "delivered", "", None]
    quantities = [1, 1, 2, 3, 0, -1]
    write(
        tables.RAW_CSV_PRODUCTS,
        make_rows(40, products, [*NAMES, None], PLACES, AMOUNTS, INTEGERS),
    )
    write(
        tables.RAW_CSV_CUSTOMERS,
        make_rows(
            50, customers, PERSON_NAMES, PERSON_NAMES, EMAILS, PHONES, PLACES, PLACES
        ),
    )
    write(
        tables.RAW_CSV_ORDERS,
        make_rows(90, orders, customers, [*DATE_STRINGS, None], statuses),
    )
    write(tables.RAW_CSV_LINES, make_rows(200, orders, products, INTEGERS, AMOUNTS))
    write(
        tables.DB_ORDERS,
        [
            (key, pick(CUSTOMER_IDS), pick(DATE_STRINGS), pick(statuses))
            for key in sample_ids(sample_ids(ORDER_IDS))
        ],
    )
    line_keys = sorted({(pick(ORDER_IDS), pick(PRODUCT_IDS)) for _ in range(150)})
    write(tables.DB_LINES, [(*key, pick(quantities), pick(MONEY)) for key in line_keys])
    write(tables.API_RESPONSES, [make_api_response(i * 7) for i in range(60)])
    write(
        tables.DIM_PRODUCT,
        [
            (
                key,
                pick(NAMES),
                pick(PLACES[:5]),
                pick([*MONEY, None]),
                pick([None, -4, 0, 90]),
            )
            + (random_timestamp(), None)
            for key in sample_ids(PRODUCT_IDS)
        ],
    )
    write(
        tables.DIM_CUSTOMER,
        [
            (
                key,
                *map(pick, (PERSON_NAMES, EMAILS, PHONES, PLACES[:3], PLACES)),
                None,
                random_timestamp(),
            )
            for key in sample_ids(CUSTOMER_IDS)
        ],
    )
    write(
        tables.DIM_CHANNEL,
        [(2, "Tienda Online", None, None), (9, "app móvil", "x" * 40, None)],
    )
    sales = make_rows(
        400, ORDER_IDS, PRODUCT_IDS, CUSTOMER_IDS, DAY_KEYS, quantities, MONEY
    )
    write(tables.SALES_FACT, sales)
    opinions = make_rows(
        200,
        [None, None, "", "a", "A", "b"],
        products,
        customers,
        [*DAY_KEYS, None],
        [2, 2, 2, 9, 9, 9, 3, None],
        [1, 2, 3, 4, 5] * 2 + [None, 0, 6],
        [
            None,
            " ",
            "\u00a0",
            "Llegó roto. Mal envío!",
            "MUY BIEN",
            "?",
            "largo " * 2000,
        ],
    )
    opinions = [(*opinion, random_timestamp()) for opinion in opinions]
    write(tables.OPINION_FEED, opinions + opinions[:30] + opinions[:5] * 10)
