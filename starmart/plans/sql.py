"""DuckDB reference queries for the expected load results, independent of the Spark code."""

from starmart.sources.sql import (
    API_CUSTOMER_RECORDS,
    API_OBJECTS,
    API_PRODUCT_RECORDS,
    CSV_CUSTOMER_RECORDS,
    CSV_LINE_RECORDS,
    CSV_ORDER_RECORDS,
    CSV_PRODUCT_RECORDS,
    DB_LINE_RECORDS,
    DB_ORDER_RECORDS,
    integer,
)


def latest_readable_sql(records: str, key: str) -> str:
    return f"""SELECT * EXCLUDE (line_no, readable) FROM ({records}) WHERE readable
               QUALIFY line_no = max(line_no) OVER (PARTITION BY {key})"""


def _latest_api_records_sql(records: str) -> str:
    return f"""SELECT DISTINCT ON (id) * EXCLUDE (response_id, posicion) FROM ({records})
               ORDER BY response_id DESC, posicion DESC"""


def _override_csv_sql(
    overrides: str, source_tag: str, csv_records: str, key: str
) -> str:
    return f"""
WITH winners AS ({overrides}), exported AS ({latest_readable_sql(csv_records, key)})
SELECT *, '{source_tag}' AS fuente FROM winners
UNION ALL SELECT *, 'csv' FROM exported ANTI JOIN winners USING ({key})
"""


def _upsert_sql(dimension: str, staged: str, condition: str = "true") -> str:
    return f"""
WITH batch AS (SELECT * EXCLUDE (fuente) FROM ({staged}) WHERE {condition})
SELECT * FROM {dimension} ANTI JOIN batch USING (id)
UNION ALL SELECT *, TIMESTAMP '2027-01-01', TIMESTAMP '2027-01-01' FROM batch
"""


CALENDAR = """
SELECT strftime(fecha, '%Y%m%d')::INTEGER AS id, fecha::DATE AS fecha,
       year(fecha)::INTEGER AS anio, month(fecha)::INTEGER AS mes,
       quarter(fecha)::INTEGER AS trimestre, week(fecha)::INTEGER AS semana,
       isodow(fecha)::INTEGER AS dia_semana,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(fecha)] AS nombre_mes,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(fecha)]
           AS nombre_dia
FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS days(fecha)
"""


def matched_lines_sql(orders: str, lines: str, products: str, customers: str) -> str:
    """Build a query that joins lines to their orders, with a flag for each foreign key check."""
    return f"""
SELECT l.*, id_producto AS producto_id, id_cliente AS cliente_id,
       {integer("replace(fecha, '-', '')")} AS day_key,
       id_producto IN (SELECT id FROM ({products})) AS has_product,
       id_cliente IN (SELECT id FROM ({customers})) AS has_customer,
       c.id IS NOT NULL AS has_day
FROM ({lines}) l JOIN ({orders}) USING (id_pedido)
LEFT JOIN (SELECT id FROM ({CALENDAR})) c ON c.id = {integer("replace(fecha, '-', '')")}
"""


def sales_fact_sql(matched_lines: str, order_by: str = "id_pedido, producto_id") -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {order_by}) AS id, id_pedido, producto_id, cliente_id,
       day_key::INTEGER AS fecha_id, cantidad, monto_total
FROM ({matched_lines}) WHERE has_product AND has_customer AND has_day
"""


STAGED_PRODUCTS = _override_csv_sql(
    _latest_api_records_sql(API_PRODUCT_RECORDS), "api", CSV_PRODUCT_RECORDS, "id"
)
STAGED_CUSTOMERS = _override_csv_sql(
    _latest_api_records_sql(API_CUSTOMER_RECORDS), "api", CSV_CUSTOMER_RECORDS, "id"
)
STAGED_ORDERS = _override_csv_sql(
    DB_ORDER_RECORDS, "db", CSV_ORDER_RECORDS, "id_pedido"
)
STAGED_LINES = _override_csv_sql(
    DB_LINE_RECORDS, "db", CSV_LINE_RECORDS, "id_pedido, id_producto"
)

UPSERTED_PRODUCTS = _upsert_sql("dim_producto", STAGED_PRODUCTS, "nombre IS NOT NULL")
UPSERTED_CUSTOMERS = _upsert_sql("dim_cliente", STAGED_CUSTOMERS)

_ALL_SOURCE_LINES = matched_lines_sql(
    STAGED_ORDERS, STAGED_LINES, UPSERTED_PRODUCTS, UPSERTED_CUSTOMERS
)
SALES_FROM_ALL_SOURCES = sales_fact_sql(_ALL_SOURCE_LINES)
_DATABASE_LINES = matched_lines_sql(
    DB_ORDER_RECORDS, DB_LINE_RECORDS, "FROM dim_producto", "FROM dim_cliente"
)
SALES_FROM_DATABASE = sales_fact_sql(_DATABASE_LINES)

MERGED_SALES = f"""
WITH fresh AS ({SALES_FROM_DATABASE})
SELECT * EXCLUDE (creado_en), false AS merged FROM hechos_ventas ANTI JOIN fresh USING (id_pedido)
UNION ALL
SELECT * REPLACE (id + (SELECT coalesce(max(id), 0) FROM hechos_ventas) AS id), true FROM fresh
"""

SALES_LOOKUP_RESULTS = f"""
WITH fact AS MATERIALIZED (SELECT * EXCLUDE (merged) FROM ({MERGED_SALES})),
largest AS (FROM fact ORDER BY monto_total DESC, id LIMIT 12)
SELECT 'dias' AS lookup, * FROM fact WHERE fecha_id BETWEEN 20260615 AND 20260715
UNION ALL SELECT 'productos', * FROM fact SEMI JOIN largest USING (producto_id)
UNION ALL SELECT 'clientes', * FROM fact SEMI JOIN largest USING (cliente_id)
UNION ALL SELECT 'pedidos', * FROM fact SEMI JOIN largest USING (id_pedido)
UNION ALL SELECT 'productos_2025', * FROM fact SEMI JOIN largest USING (producto_id)
          WHERE fecha_id BETWEEN 20250101 AND 20251231
"""


def _summary_sql(stage: str, sales: str, products: str, customers: str) -> str:
    return f"""
SELECT '{stage}' AS moment, strftime(fecha, '%Y-%m') AS periodo, categoria, pais,
       count(*) AS n_lines, sum(cantidad)::BIGINT AS units, sum(monto_total) AS revenue
FROM {sales} JOIN {products} p ON p.id = producto_id JOIN {customers} c ON c.id = cliente_id
JOIN ({CALENDAR}) d ON d.id = fecha_id
GROUP BY periodo, categoria, pais
"""


_LATE_LINES = matched_lines_sql(
    DB_ORDER_RECORDS, DB_LINE_RECORDS, "FROM products", "FROM customers"
)

RECOMPUTED_SUMMARIES = f"""
WITH products AS MATERIALIZED ({UPSERTED_PRODUCTS}),
customers AS MATERIALIZED ({UPSERTED_CUSTOMERS}),
delivered AS MATERIALIZED ({sales_fact_sql(_LATE_LINES)}),
backlog AS (FROM delivered WHERE fecha_id // 100 <> 202612),
halfway AS (FROM backlog UNION ALL BY NAME FROM hechos_ventas ANTI JOIN backlog USING (id_pedido)),
whole AS (FROM delivered UNION ALL BY NAME FROM hechos_ventas ANTI JOIN delivered USING (id_pedido))
{_summary_sql("start", "hechos_ventas", "dim_producto", "dim_cliente")}
UNION ALL {_summary_sql("dimensions", "hechos_ventas", "products", "customers")}
UNION ALL {_summary_sql("backlog", "halfway", "products", "customers")}
UNION ALL {_summary_sql("recent", "whole", "products", "customers")}
"""

_ALL_RECORDS = f"""
SELECT 'csv' AS fuente, 'productos' AS entidad, readable FROM ({CSV_PRODUCT_RECORDS})
UNION ALL SELECT 'csv', 'clientes', readable FROM ({CSV_CUSTOMER_RECORDS})
UNION ALL SELECT 'csv', 'pedidos', readable FROM ({CSV_ORDER_RECORDS})
UNION ALL SELECT 'csv', 'detalles', readable FROM ({CSV_LINE_RECORDS})
UNION ALL SELECT 'db', 'pedidos', true FROM pedidos
UNION ALL SELECT 'db', 'detalles', true FROM detalle_pedidos
UNION ALL SELECT 'api', endpoint[2:], id IS NOT NULL FROM ({API_OBJECTS})
          WHERE endpoint IN ('/productos', '/clientes')
"""

RECORDS_PER_SOURCE = f"""
WITH records AS ({_ALL_RECORDS}),
staged AS (SELECT fuente, 'productos' AS entidad FROM ({STAGED_PRODUCTS})
           UNION ALL SELECT fuente, 'clientes' FROM ({STAGED_CUSTOMERS})
           UNION ALL SELECT fuente, 'pedidos' FROM ({STAGED_ORDERS})
           UNION ALL SELECT fuente, 'detalles' FROM ({STAGED_LINES})),
grid AS (SELECT tag, unnest(['productos', 'clientes', 'pedidos', 'detalles']) AS kind
         FROM unnest(['csv', 'db', 'api']) AS tags(tag))
SELECT tag AS fuente, kind AS entidad,
       (SELECT count(*) FROM records WHERE (fuente, entidad) = (tag, kind) AND readable)
           AS n_extracted,
       (SELECT count(*) FROM records WHERE (fuente, entidad) = (tag, kind) AND NOT readable)
           AS n_rejected,
       (SELECT count(*) FROM staged WHERE (fuente, entidad) = (tag, kind)) AS n_staged
FROM grid
"""

STRICT_RUN_OUTCOME = f"""
WITH records AS ({_ALL_RECORDS}),
trusted AS (SELECT fuente, count_if(readable)::BIGINT AS n FROM records
            GROUP BY fuente HAVING (fuente != 'csv' OR bool_and(readable)) AND n > 0),
new_products AS (FROM ({STAGED_PRODUCTS}) SEMI JOIN trusted USING (fuente)),
new_customers AS (FROM ({STAGED_CUSTOMERS}) SEMI JOIN trusted USING (fuente)),
new_orders AS (FROM ({STAGED_ORDERS}) SEMI JOIN trusted USING (fuente)),
new_lines AS (FROM ({STAGED_LINES}) SEMI JOIN trusted USING (fuente)),
products AS ({_upsert_sql("dim_producto", "FROM new_products", "nombre IS NOT NULL")}),
customers AS ({_upsert_sql("dim_cliente", "FROM new_customers")}),
sold AS ({matched_lines_sql("FROM new_orders", "FROM new_lines", "FROM products", "FROM customers")}),
offence AS (SELECT (SELECT count(*) FROM new_products WHERE nombre IS NULL)
    + (SELECT count(*) FROM sold WHERE NOT (has_product AND has_customer AND has_day)) AS n),
run AS (SELECT n, n = 0 AND EXISTS (FROM trusted) AS ok FROM offence),
sizes(name, loaded, given) AS (VALUES
    ('dim_producto', (SELECT count(*) FROM products), (SELECT count(*) FROM dim_producto)),
    ('dim_cliente', (SELECT count(*) FROM customers), (SELECT count(*) FROM dim_cliente)),
    ('hechos_ventas', (SELECT count(*) FROM sold), (SELECT count(*) FROM hechos_ventas)))
SELECT fuente AS subject, if(n > 0, 'merged', 'skipped') AS outcome, coalesce(n, 0) AS n_rows
FROM unnest(['csv', 'db', 'api']) AS tags(fuente) LEFT JOIN trusted USING (fuente)
UNION ALL SELECT 'load', if(ok, 'committed', 'aborted'), n FROM run
UNION ALL SELECT name, if(ok, 'loaded', 'unchanged'), if(ok, loaded, given) FROM sizes, run
"""


def _unreadable_records_sql(entity: str, records: str, *fields: str) -> str:
    reasons = ", ".join(
        f"if({field} IS NULL, '{field}: unreadable', NULL)" for field in fields
    )
    return f"""SELECT 'extract csv', '{entity}', concat_ws('; ', {reasons})
               FROM ({records}) WHERE NOT readable"""


QUARANTINE_BY_REASON = f"""
SELECT step, entity, reason, count(*) AS n_rows
FROM (SELECT 'extract api', endpoint[2:], 'id: unreadable' FROM ({API_OBJECTS})
      WHERE id IS NULL AND endpoint IN ('/productos', '/clientes')
      UNION ALL {_unreadable_records_sql("productos", CSV_PRODUCT_RECORDS, "id", "precio", "stock")}
      UNION ALL {_unreadable_records_sql("clientes", CSV_CUSTOMER_RECORDS, "id")}
      UNION ALL {_unreadable_records_sql("pedidos", CSV_ORDER_RECORDS, "id_pedido", "id_cliente")}
      UNION ALL {_unreadable_records_sql("detalles", CSV_LINE_RECORDS,
                             "id_pedido", "id_producto", "cantidad", "monto_total")}
      UNION ALL SELECT 'load', 'dim_producto', 'nombre: not_null'
                FROM ({STAGED_PRODUCTS}) WHERE nombre IS NULL
      UNION ALL SELECT 'load', 'hechos_ventas', concat_ws('; ',
                    if(has_customer, NULL, 'cliente_id: foreign_key'),
                    if(has_day, NULL,
                       'fecha_id: ' || if(day_key IS NULL, 'not_null', 'foreign_key')),
                    if(has_product, NULL, 'producto_id: foreign_key'))
                FROM ({_ALL_SOURCE_LINES}) WHERE NOT (has_product AND has_customer AND has_day)
     ) AS entries(step, entity, reason)
GROUP BY ALL
"""

CALENDAR_WITH_LINES = f"""
SELECT *, (SELECT count(*) FROM hechos_ventas WHERE fecha_id = days.id) AS n_lines
FROM ({CALENDAR}) days
"""

SEEDED_CHANNELS = """
SELECT id, nombre, false AS added FROM dim_fuente
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dim_fuente) + row_number() OVER (ORDER BY place),
       nombre, true
FROM (VALUES (1, 'Encuesta Web'), (2, 'Tienda Online'), (3, 'Redes Sociales'), (4, 'App Móvil'))
     AS standard(place, nombre) ANTI JOIN dim_fuente USING (nombre)
"""

ACCEPTED_OPINIONS = f"""
SELECT *, ['negativo', 'negativo', 'neutro', 'positivo', 'positivo'][calificacion] AS sentimiento
FROM opiniones
WHERE producto_id IN (SELECT id FROM dim_producto) AND fuente_id IN (SELECT id FROM dim_fuente)
  AND fecha_id IN (SELECT id FROM ({CALENDAR}))
  AND (cliente_id IS NULL OR cliente_id IN (SELECT id FROM dim_cliente))
  AND (calificacion IS NULL OR calificacion BETWEEN 1 AND 5)
"""

APPENDED_OPINIONS = f"""
SELECT row_number() OVER (ORDER BY recibido_en >= TIMESTAMP '2026-01-01', opinion_no) AS id,
       producto_id, cliente_id, fecha_id, fuente_id, calificacion, sentimiento, comentario,
       id_externo
FROM ({ACCEPTED_OPINIONS})
"""

OPINION_LOOKUP_RESULTS = f"""
WITH fact AS MATERIALIZED ({APPENDED_OPINIONS}),
complaints AS (FROM fact WHERE sentimiento = 'negativo' ORDER BY id DESC LIMIT 12)
SELECT 'dias' AS lookup, * FROM fact WHERE fecha_id BETWEEN 20251215 AND 20260115
UNION ALL SELECT 'productos', * FROM fact SEMI JOIN complaints USING (producto_id)
UNION ALL SELECT 'clientes', * FROM fact SEMI JOIN complaints USING (cliente_id)
UNION ALL SELECT 'quejas_del_canal', * FROM fact
          WHERE sentimiento = 'negativo'
            AND fuente_id = (SELECT max_by(fuente_id, id) FROM complaints)
UNION ALL SELECT 'extremos_2025', * FROM fact
          WHERE fecha_id BETWEEN 20250101 AND 20251231 AND calificacion IN (1, 5)
"""

TABLES_AFTER_RELOAD = f"""
WITH stocked AS (SELECT EXISTS ({UPSERTED_PRODUCTS}))
SELECT 'hechos_ventas' AS tabla, (SELECT count(*) FROM hechos_ventas) AS filas_eliminadas,
       count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM ({SALES_FROM_ALL_SOURCES})
UNION ALL SELECT 'hechos_opiniones', 0, count(*), min(id), max(id)
          FROM range(1, 801) AS drawn(id) WHERE (FROM stocked)
UNION ALL SELECT 'dim_fuente', 0, count(*), min(id), max(id)
          FROM ({SEEDED_CHANNELS}) WHERE NOT added OR (FROM stocked)
"""

TABLES_AFTER_CLEARING = """
SELECT 'hechos_ventas' AS tabla, count(*) AS filas_eliminadas, 0::BIGINT AS n_rows
FROM hechos_ventas
UNION ALL SELECT 'hechos_opiniones', 0, 0
UNION ALL SELECT 'dim_producto', 0, count(*) FROM dim_producto
UNION ALL SELECT 'dim_cliente', 0, count(*) FROM dim_cliente
UNION ALL SELECT 'dim_fuente', 0, count(*) FROM dim_fuente
"""

_LATEST_ORDERS = latest_readable_sql(CSV_ORDER_RECORDS, "id_pedido")
_LATEST_LINES = latest_readable_sql(CSV_LINE_RECORDS, "id_pedido, id_producto")

DATABASE_AFTER_EXPORT = f"""
WITH heads(order_id, customer_id, order_date, status) AS ({_LATEST_ORDERS}),
lines(order_id, product_id, quantity, total_price) AS ({_LATEST_LINES})
SELECT tabla, order_id, product_id, customer_id, order_date, status, quantity, total_price
FROM (SELECT 'pedidos' AS tabla, *
      FROM (FROM heads UNION ALL FROM pedidos ANTI JOIN heads USING (order_id))
      UNION ALL BY NAME
      SELECT 'detalle_pedidos' AS tabla, *
      FROM (FROM lines UNION ALL FROM detalle_pedidos ANTI JOIN lines USING (order_id, product_id)))
"""

SALES_AFTER_REPLAY = f"""
WITH products AS ({UPSERTED_PRODUCTS}), customers AS ({UPSERTED_CUSTOMERS}),
days AS (SELECT strftime(day, '%Y%m%d')::INTEGER AS fecha_id, day::DATE AS day
         FROM range(DATE '2019-01-01', DATE '2031-01-01', INTERVAL 1 DAY) AS span(day)),
lines AS ({_DATABASE_LINES})
SELECT row_number() OVER (ORDER BY released, id_pedido, producto_id) AS id, id_pedido, producto_id,
       cliente_id, fecha_id, cantidad, monto_total, p.nombre AS producto,
       c.nombre_completo AS cliente, day AS fecha, released
FROM (SELECT *, NOT (has_product AND has_customer AND has_day) AS released FROM lines)
JOIN products p ON p.id = producto_id JOIN customers c ON c.id = cliente_id
JOIN days ON fecha_id = day_key
"""

REFRESH_REVENUE_BRIDGE = f"""
WITH fresh AS MATERIALIZED ({SALES_FROM_ALL_SOURCES}),
lines AS (SELECT id_pedido, fecha_id, monto_total, -1 AS side,
                 id_pedido IN (SELECT id_pedido FROM fresh) AS on_both FROM hechos_ventas
          UNION ALL SELECT id_pedido, fecha_id, monto_total, 1,
                           id_pedido IN (SELECT id_pedido FROM hechos_ventas) FROM fresh)
SELECT strftime(fecha, '%Y-%m') AS periodo,
       sum(if(side < 0, monto_total, 0)) AS revenue_before,
       sum(if(side > 0, monto_total, 0)) AS revenue_after,
       count(DISTINCT id_pedido) FILTER (side < 0 AND NOT on_both) AS orders_dropped,
       sum(if(side < 0 AND NOT on_both, monto_total, 0)) AS revenue_dropped,
       count(DISTINCT id_pedido) FILTER (side > 0 AND NOT on_both) AS orders_added,
       sum(if(side > 0 AND NOT on_both, monto_total, 0)) AS revenue_added,
       sum(if(on_both, if(side > 0, monto_total, -monto_total), 0)) AS revenue_restated
FROM lines LEFT JOIN ({CALENDAR}) c ON c.id = fecha_id
GROUP BY periodo
"""


def _export_totals_sql(
    table_name: str, source_sql: str, condition: str, measure: str, text_expr: str
) -> str:
    return f"""
SELECT '{table_name}' AS tabla, count(*) AS n_rows,
       (SELECT count(*) FROM ({source_sql})) - count(*) AS n_rejected, max(id)::BIGINT AS max_id,
       min({measure})::DECIMAL(18,4) AS lowest, max({measure})::DECIMAL(18,4) AS highest,
       sum({measure})::DECIMAL(38,4) AS total, sum(length({text_expr}))::BIGINT AS n_chars
FROM ({source_sql}) WHERE {condition}
"""


_DEDUPLICATED_CHANNEL_IDS = "(SELECT min(id) FROM dim_fuente GROUP BY nombre)"
_SALE_HAS_VALID_KEYS = f"""producto_id IN (SELECT id FROM dim_producto)
    AND cliente_id IN (SELECT id FROM dim_cliente) AND fecha_id IN (SELECT id FROM ({CALENDAR}))"""

EXPORTED_STAR_TOTALS = " UNION ALL ".join(
    [
        _export_totals_sql(
            "dim_producto", "FROM dim_producto", "true", "precio", "nombre"
        ),
        _export_totals_sql(
            "dim_cliente", "FROM dim_cliente", "true", "NULL::INT", "nombre_completo"
        ),
        _export_totals_sql("dim_fecha", CALENDAR, "true", "NULL::INT", "nombre_mes"),
        _export_totals_sql(
            "dim_fuente",
            "FROM dim_fuente",
            f"id IN {_DEDUPLICATED_CHANNEL_IDS}",
            "NULL::INT",
            "nombre",
        ),
        _export_totals_sql(
            "hechos_ventas",
            "FROM hechos_ventas",
            _SALE_HAS_VALID_KEYS,
            "monto_total",
            "NULL::TEXT",
        ),
        _export_totals_sql(
            "hechos_opiniones",
            APPENDED_OPINIONS,
            f"fuente_id IN {_DEDUPLICATED_CHANNEL_IDS}",
            "calificacion",
            "comentario",
        ),
    ]
)
