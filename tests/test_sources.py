"""Source tests using real files, databases and URLs with synthetic valid and corrupt records."""

import csv
import io
import json
import random
import sqlite3
import urllib.error
import urllib.request
from contextlib import closing
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators.constraints import filter_valid, filter_rejected
from starmart.plans.export import export_orders
from starmart.plans.extraction import profile_source
from starmart.session import create_small_df
from starmart.sources.base import (
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    DataFrameSource,
    MissingFieldError,
    to_entity_records,
)
from starmart.sources.csv_files import CsvSource
from starmart.sources.csv_records import MalformedCsvError, open_export, read_records
from starmart.sources.database import DatabaseSource, open_database
from starmart.sources.rest import (
    RestSource,
    classify_responses,
    fetch_responses,
    parse_responses,
    make_requester,
)
from starmart.sources.sqlite import SqliteDatabase
from starmart.tables import API_RESPONSES, DB_LINES, DB_ORDERS
from tests.support import column, create_table_df, rows, source

ORDER_HEADER = "OrderID,CustomerID,OrderDate,Status\n"


def test_csv_maps_columns_by_name_and_preserves_values(spark, tmp_path):
    (tmp_path / "items.csv").write_bytes(
        (
            "\ufeffStock,price,Price,Category,ProductName,ProductID,\r\n"
            '3,x,1.5, Hogar ,"a ""b"", c\\",1,\r\n'
            '4,x,2,,"dos\nlíneas 🌿",2,,surplus\r\n'
            "\r\n"
            "7.0,x,N/D\r\n"
        ).encode()
    )
    records = CsvSource(str(tmp_path), {"productos": "items.csv"}).records(
        spark, PRODUCTS
    )
    assert rows(filter_valid(records), "arrival", *PRODUCTS.fields) == [
        (1, 1, 'a "b", c\\', " Hogar ", Decimal("1.5"), 3),
        (2, 2, "dos\nlíneas 🌿", "", Decimal(2), 4),
    ]
    [(reason, record)] = rows(filter_rejected(records), "reason", "record")
    assert reason == "id: unreadable; precio: unreadable; stock: unreadable"
    assert (
        json.loads(record).items()
        >= {"line_no": 3, "stock": "7.0", "product_id": None}.items()
    )


def test_csv_positions_follow_file_order_across_partitions(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "orders.csv").mkdir()
    for name, ids in {"a.csv": range(1, 21), "b.csv": range(21, 201)}.items():
        lines = "".join(f"{key},1,2024-01-05,ok\n" for key in ids)
        (tmp_path / "orders.csv" / name).write_text(ORDER_HEADER + lines)
    records = CsvSource(str(tmp_path)).records(spark, ORDERS)
    assert rows(records, "arrival", "id_pedido") == [(n, n) for n in range(1, 201)]


@pytest.mark.parametrize(
    "ends", [["\n"] * 5, ["\r\n"] * 5, ["\r\n", "\r\n", "\n", "\r", ""]]
)
@pytest.mark.parametrize("status", ["plain", "a\r\nb\nc\r"])
def test_csv_line_endings_delimit_records_unless_quoted(spark, tmp_path, ends, status):
    lines = [
        ORDER_HEADER.strip(),
        f'1,1,x,"{status}"',
        "2,1,x,B",
        '3,1,x,5" disk',
        "4,1,x,",
    ]
    (tmp_path / "orders.csv").write_bytes(
        "".join(map(str.__add__, lines, ends)).encode()
    )
    records = CsvSource(str(tmp_path)).records(spark, ORDERS)
    assert rows(records, "arrival", "id_pedido", "estado") == [
        (1, 1, status),
        (2, 2, "B"),
        (3, 3, '5" disk'),
        (4, 4, ""),
    ]


def test_partitioned_csv_read_matches_python_csv_reader(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    tokens = random.Random(1).choices(
        ["a", "é ", ",", ',"', '"', '""', "\n", "\r\n", "\r"], k=2_500
    )
    content = 'h\n"' + "long\n" * 100 + '"\n' + "".join(tokens) + 'x"x\n'
    (tmp_path / "soup.csv").write_bytes(content.encode())
    assert spark.read.text(str(tmp_path), lineSep="\n").rdd.getNumPartitions() > 20
    export = open_export(spark, str(tmp_path / "soup.csv"))
    header = export.header
    records = read_records(spark, export)
    expected = [
        cells for cells in csv.reader(io.StringIO(content, newline="")) if cells
    ]
    assert [(0, header), *rows(records, "record_no", "cells")] == list(
        enumerate(expected)
    )


def test_unterminated_quote_raises_malformed_csv_error(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(ORDER_HEADER + '1,1,x,"open\n2,1,x,ok\n')
    with pytest.raises(MalformedCsvError, match="inside a quoted cell"):
        CsvSource(str(tmp_path)).records(spark, ORDERS)


def test_missing_files_and_invalid_headers_return_empty_typed_dataframes(
    spark, tmp_path
):
    (tmp_path / "products.csv").write_text(
        "ProductID,ProductName,Category,Price\n1,a,b,1\n"
    )
    (tmp_path / "orders.csv").write_text(ORDER_HEADER.lower() + "1,1,2024-01-05,ok\n")
    (tmp_path / "customers.csv").write_text("")
    csv_source = CsvSource(str(tmp_path))
    assert rows(profile_source(spark, csv_source), "n_rows", "n_keys") == [(0, 0)] * 4
    assert (
        dict(csv_source.bundle(spark)["detalles"].dtypes).items()
        >= LINES.fields.items()
    )


def parse_api_body(spark, entity, body):
    responses = create_table_df(
        spark, API_RESPONSES, [(1, f"/{entity.name}", None, 200, body)]
    )
    return parse_responses(entity, responses.repartition(1))


def test_spanish_key_takes_precedence_even_if_null_and_duplicates_use_last_value(spark):
    body = """[{"id": 1, "categoria": null, "Category": "X", "precio": 99999999999999.9999},
               7, null, [{"id": 8}], {"ProductID": 3}, {"id": 4.0},
               {"id": 5, "id": "2", "Category": "X", "nombre": [1, true],
                "Stock": 7.0, "Price": 1e1}]"""
    records = parse_api_body(spark, PRODUCTS, body)
    assert rows(filter_valid(records), "arrival.posicion", *PRODUCTS.fields) == [
        (1, 1, "", None, Decimal("99999999999999.9999"), None),
        (7, 2, "[1,true]", "X", Decimal(10), None),
    ]
    assert column(filter_rejected(records), "arrival.posicion") == [5, 6]


def test_numbers_in_text_fields_preserve_original_format(spark):
    body = r"""[{"id": 1, "nombre": 1e400, "categoria": 12345678.50},
                {"id": 2, "nombre": {"precio":1234567890123456}, "categoria": [-0,2.50E+3,"1.0"]},
                {"id": 3, "nombre": "\"1.50\\", "categoria": -0.0, "Price": 1234567890123.45675}]"""
    assert rows(
        parse_api_body(spark, PRODUCTS, body), "id", "nombre", "categoria", "precio"
    ) == [
        (1, "1e400", "12345678.50", None),
        (2, '{"precio":1234567890123456}', '[-0,2.50E+3,"1.0"]', None),
        (3, '"1.50\\', "-0.0", Decimal("1234567890123.4568")),
    ]
    customers = parse_api_body(
        spark, CUSTOMERS, '[{"id": 1, "telefono": 34600123456.0}]'
    )
    assert column(customers, "telefono") == ["34600123456.0"]
    for malformed_body in (
        '[{"id": 1, 1.5: 2}]',
        '[{"id": 1, "a": 01.5}]',
        '[{"id": 1, "a": 1.}]',
    ):
        assert parse_api_body(spark, PRODUCTS, malformed_body).isEmpty()


@pytest.mark.parametrize(
    "failure, expected",
    [
        (
            urllib.error.HTTPError("", 503, "Busy", None, None),
            (503, None, "HTTP Error 503: Busy"),
        ),
        (TimeoutError("timed out"), (None, None, "TimeoutError: timed out")),
    ],
)
def test_http_error_or_timeout_returns_error_without_body(
    monkeypatch, failure, expected
):
    def mock_urlopen(url, timeout):
        assert (url, timeout) == ("https://shop.test/productos", 2.5)
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert make_requester(2.5)("https://shop.test/productos") == expected


def test_api_customer_names_are_concatenated_without_trimming(spark):
    body = """[{"id": 1, "FirstName": null, "LastName": "Sol", "email": "a", "Email": "b"},
               {"id": 2, "nombre_completo": null, "FirstName": "Ana", "EMAIL": "c"}]"""
    records = parse_api_body(spark, CUSTOMERS, body)
    assert rows(records, "id", "nombre_completo", "email") == [
        (1, " Sol", "a"),
        (2, None, None),
    ]


def test_each_url_is_fetched_once_and_errors_are_recorded(spark, tmp_path):
    bodies = {
        "list": '[{"é": 1}, null]'.encode(),
        "page": b"<html>",
        "one": b"{}",
        "raw": b"\xff",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    endpoints = [
        (n, name, (tmp_path / name).as_uri())
        for n, name in enumerate([*bodies, "gone"])
    ]
    responses = fetch_responses(
        create_small_df(
            spark, endpoints, "response_id int, endpoint string, url string"
        )
    )
    (tmp_path / "list").write_text("changed after the request")
    assert rows(classify_responses(responses).drop("response_id")) == [
        ("gone", "failed", None, 0, 0),
        ("list", "array", 17, 2, 1),
        ("one", "other", 2, 0, 0),
        ("page", "invalid", 6, 0, 0),
        ("raw", "failed", None, 0, 0),
    ]
    assert column(responses.filter("error IS NOT NULL"), "endpoint") == ["gone", "raw"]


def test_rest_source_preserves_page_order_and_skips_unreachable_endpoints(
    spark, tmp_path
):
    (tmp_path / "page1").write_text('[{"id": 1, "nombre": "old"}]')
    (tmp_path / "page2").write_text('[{"id": 1, "nombre": "new"}]')
    api = RestSource(f"{tmp_path.as_uri()}/", {"productos": ["page1", "/page2"]})
    products = api.records(spark, PRODUCTS)
    assert rows(products, "arrival.response_id", "nombre") == [(1, "old"), (2, "new")]
    assert api.records(spark, CUSTOMERS).isEmpty() and api.read(spark, ORDERS) is None


def test_sqlite_read_balances_partitions_with_skewed_ids(spark, tmp_path):
    ids = [-(2**63), -1, *range(500), 10**15, 2**63 - 1]
    path = tmp_path / "shop #1.db"
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            "CREATE TABLE pedidos (status, orderid INTEGER PRIMARY KEY, customerid, orderdate)"
        )
        connection.executemany("INSERT INTO pedidos VALUES (NULL, ?, 1, '')", zip(ids))
        connection.execute(
            "INSERT INTO pedidos VALUES ('ok', 777, 'nobody', '2024-01-05')"
        )
        connection.execute(
            "CREATE TABLE detalle_pedidos (OrderID, ProductID, Quantity)"
        )
    database = DatabaseSource(SqliteDatabase(str(path), bytes_per_task=4096))
    orders = database.records(spark, ORDERS)
    assert (
        max(column(orders.groupBy(F.spark_partition_id()).count(), "count"))
        < len(ids) / 3
    )
    assert rows(filter_valid(orders), *ORDERS.fields) == [
        (key, 1, "", None) for key in ids
    ]
    assert rows(filter_rejected(orders), "id_pedido", "reason") == [
        (777, "id_cliente: unreadable")
    ]
    assert (
        database.read(spark, LINES) is None and database.read(spark, PRODUCTS) is None
    )


def test_sqlite_requires_mounted_path(spark):
    with pytest.raises(ValueError, match="mounted"):
        SqliteDatabase("hdfs://cluster/shop.db").read(spark, DB_ORDERS)


def test_export_upserts_by_key_and_is_idempotent(spark, database):
    assert database.read(spark, DB_ORDERS) is None
    is_sqlite = isinstance(database, SqliteDatabase)
    max_amount = Decimal(f"{'9' * (11 if is_sqlite else 14)}.9999")
    long_status = "é" * 40_000
    database.upsert(
        {
            DB_ORDERS: create_table_df(
                spark, DB_ORDERS, [(1, 1, "a", "old"), (-(2**62), 2, "")]
            )
        }
    )
    csv_source = source(
        spark,
        "csv",
        pedidos=[
            (1, 5, "b", "first"),
            (1, 6, "007", None),
            (2**62, 7, "é", long_status),
        ],
        detalles=[
            (1, 1, 2, Decimal(1)),
            (1, 1, 5, max_amount),
            (9, 9, -1, Decimal("0.0001")),
        ],
    )
    for _ in range(2):
        export_orders(spark, csv_source, database)
    assert rows(database.read(spark, DB_ORDERS)) == [
        (-(2**62), 2, "", None),
        (1, 6, "007", None),
        (2**62, 7, "é", long_status),
    ]
    lines = DatabaseSource(database).records(spark, LINES)
    assert rows(lines, *LINES.fields) == [
        (1, 1, 5, max_amount),
        (9, 9, -1, Decimal("0.0001")),
    ]


def test_export_failure_on_second_table_leaves_both_tables_unchanged(spark, database):
    def upsert_order(status, quantity):
        orders = create_table_df(spark, DB_ORDERS, [(1, 1, "", status)])
        lines = create_table_df(spark, DB_LINES, [(1, 1, quantity, Decimal(1))])
        database.upsert({DB_ORDERS: orders, DB_LINES: lines})

    upsert_order("old", 1)
    with pytest.raises(Exception, match="(?i)null"):
        upsert_order("new", None)
    assert column(database.read(spark, DB_ORDERS), "status") == ["old"]
    assert column(database.read(spark, DB_LINES), "quantity") == [1]


def test_sqlite_compares_amounts_numerically_and_rejects_precision_loss(
    spark, tmp_path
):
    database = SqliteDatabase(str(tmp_path / "shop.db"))
    valid_lines = [(1, 1, 1, Decimal("9.5")), (1, 2, 1, Decimal("10.25"))]
    database.upsert({DB_LINES: create_table_df(spark, DB_LINES, valid_lines)})
    high_precision_lines = [(1, 3, 1, Decimal("99999999999999.9999"))]
    with pytest.raises(Exception, match="would round"):
        database.upsert(
            {DB_LINES: create_table_df(spark, DB_LINES, high_precision_lines)}
        )
    with closing(sqlite3.connect(database.location)) as connection:
        [max_amount] = connection.execute(
            "SELECT max(TotalPrice) FROM detalle_pedidos"
        ).fetchone()
    assert max_amount == 10.25


def test_parquet_read_fails_when_data_file_is_missing(spark, tmp_path):
    database = open_database(str(tmp_path))
    orders = create_table_df(spark, DB_ORDERS, [(key, 1, "") for key in range(9)])
    database.upsert({DB_ORDERS: orders.repartition(3)})
    next(tmp_path.rglob("part-*.parquet")).unlink()
    with pytest.raises(OSError, match="no longer has"):
        database.read(spark, DB_ORDERS)
    orders.write.parquet(str(tmp_path / f"{DB_LINES.name}.parquet"))
    assert database.read(spark, DB_LINES) is None


def test_custom_sources_apply_defaults_and_validate_types(spark):
    orders = [("1", 2, "x"), ("a", 2, "x")]
    orders_df = create_small_df(spark, orders, "id_pedido string, c int, fecha string")
    with pytest.raises(MissingFieldError, match="id_cliente"):
        to_entity_records(ORDERS, orders_df)
    records = to_entity_records(ORDERS, orders_df.withColumnRenamed("c", "id_cliente"))
    assert rows(records, *ORDERS.fields, "reason") == [
        (None, 2, "x", "", "id_pedido: unreadable"),
        (1, 2, "x", "", None),
    ]
    products = [(1, "a", "free"), (2, "b", None)]
    products_df = create_small_df(
        spark, products, "id int, nombre string, precio string"
    )
    assert rows(to_entity_records(PRODUCTS, products_df), "id", "stock", "reason") == [
        (1, None, "precio: unreadable"),
        (2, None, None),
    ]
    with pytest.raises(ValueError, match="products"):
        DataFrameSource("mine", {"products": products_df})
