"""DuckDB reference queries for the checks and audits, independent of the Spark implementation."""

from starmart.plans.sql import (
    CALENDAR,
    STAGED_LINES,
    STAGED_ORDERS,
    UPSERTED_CUSTOMERS,
    UPSERTED_PRODUCTS,
    latest_readable_sql,
)
from starmart.sources.sql import CSV_LINE_RECORDS, CSV_ORDER_RECORDS, integer

_DATE_IDS = f"SELECT id FROM ({CALENDAR})"
_PRODUCT_IDS = "SELECT id FROM dim_producto"
_CUSTOMER_IDS = "SELECT id FROM dim_cliente"
_CHANNEL_IDS = "SELECT id FROM dim_fuente"

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabla, '{column}' AS columna, count(*) AS n_rows,
               count(*) FILTER ({column} IS NULL) AS n_null,
               count(*) FILTER (regexp_full_match({column}::VARCHAR, ' *')) AS n_blank,
               n_null = 0 AS passed
        FROM {table}"""
    for table, columns in {
        "products_csv": "product_id product_name",
        "customers_csv": "customer_id",
        "orders_csv": "order_id customer_id order_date",
        "order_details_csv": "order_id product_id quantity total_price",
        "opiniones": "producto_id fecha_id fuente_id",
    }.items()
    for column in columns.split()
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabla, {key_1} AS key_1, {key_2 or "NULL"}::BIGINT AS key_2,
               sum(n)::BIGINT AS n_rows, count(*) AS n_versions,
               min(low) AS first_line_no, max(high) AS last_line_no
        FROM (SELECT * EXCLUDE (line_no), count(*) AS n, min(line_no) AS low, max(line_no) AS high
              FROM {table} WHERE {key_1} IS NOT NULL AND {key_2 or key_1} IS NOT NULL GROUP BY ALL)
        GROUP BY key_1, key_2 HAVING n_rows > 1"""
    for table, key_1, key_2 in [
        ("products_csv", "product_id", None),
        ("customers_csv", "customer_id", None),
        ("orders_csv", "order_id", None),
        ("order_details_csv", "order_id", "product_id"),
    ]
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabla, '{column}' AS columna, {column}::BIGINT AS missing_id,
               count(*) AS n_rows
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({parent_ids_sql}) GROUP BY {column}"""
    for table, column, parent_ids_sql in [
        ("detalle_pedidos", "order_id", "SELECT order_id FROM pedidos"),
        ("detalle_pedidos", "product_id", _PRODUCT_IDS),
        ("pedidos", "customer_id", _CUSTOMER_IDS),
        ("hechos_ventas", "producto_id", _PRODUCT_IDS),
        ("hechos_ventas", "cliente_id", _CUSTOMER_IDS),
        ("hechos_ventas", "fecha_id", _DATE_IDS),
        ("opiniones", "producto_id", _PRODUCT_IDS),
        ("opiniones", "cliente_id", _CUSTOMER_IDS),
        ("opiniones", "fuente_id", _CHANNEL_IDS),
        ("opiniones", "fecha_id", _DATE_IDS),
    ]
)

OPINION_RULE_VIOLATIONS = " UNION ".join(
    f"""SELECT opinion_no, '{column}' AS columna, '{rule_type}' AS violation,
               {column}::BIGINT AS bad_value
        FROM opiniones WHERE {column} {violation_predicate} AND ({column} IS NULL) = {rule_type == "not_null"}"""
    for column, rule_type, violation_predicate in [
        ("producto_id", "not_null", "IS NULL"),
        ("fecha_id", "not_null", "IS NULL"),
        ("fuente_id", "not_null", "IS NULL"),
        ("producto_id", "foreign_key", f"NOT IN ({_PRODUCT_IDS})"),
        ("cliente_id", "foreign_key", f"NOT IN ({_CUSTOMER_IDS})"),
        ("fuente_id", "foreign_key", f"NOT IN ({_CHANNEL_IDS})"),
        ("fecha_id", "foreign_key", f"NOT IN ({_DATE_IDS})"),
        ("calificacion", "domain", "NOT BETWEEN 1 AND 5"),
    ]
)

DATE_VALIDATION_RESULTS = f"""
SELECT fecha, fecha_id,
       CASE WHEN fecha_id IS NULL THEN 'not_a_number'
            WHEN fecha_id IN ({_DATE_IDS}) THEN 'ok' ELSE 'not_in_calendar' END AS verdict, n_rows
FROM (SELECT fecha, {integer("replace(fecha, '-', '')")} AS fecha_id, count(*) AS n_rows
      FROM (SELECT order_date AS fecha FROM orders_csv UNION ALL SELECT order_date FROM pedidos)
      GROUP BY fecha)
"""

OVERRIDDEN_CSV_VALUES = f"""
WITH heads AS (FROM ({latest_readable_sql(CSV_ORDER_RECORDS, "id_pedido")})
               JOIN pedidos ON order_id = id_pedido),
lines AS (FROM ({latest_readable_sql(CSV_LINE_RECORDS, "id_pedido, id_producto")})
          JOIN detalle_pedidos ON order_id = id_pedido AND product_id = id_producto)
FROM (SELECT 'detalles' AS entidad, id_pedido, id_producto, 'quantity' AS columna,
             cantidad::VARCHAR AS csv_value, quantity::VARCHAR AS db_value FROM lines
      UNION ALL SELECT 'detalles', id_pedido, id_producto, 'total_price',
                       monto_total::VARCHAR, total_price::VARCHAR FROM lines
      UNION ALL SELECT 'pedidos', id_pedido, NULL, 'customer_id',
                       id_cliente::VARCHAR, customer_id::VARCHAR FROM heads
      UNION ALL SELECT 'pedidos', id_pedido, NULL, 'order_date', fecha, order_date FROM heads
      UNION ALL SELECT 'pedidos', id_pedido, NULL, 'status', estado, status FROM heads)
WHERE csv_value IS DISTINCT FROM db_value
"""

CHANGED_DIMENSION_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabla, id, '{column}' AS columna, was.{column}::VARCHAR AS old_value,
               loaded.{column}::VARCHAR AS new_value
        FROM {table} was JOIN ({upserted_sql}) loaded USING (id)
        WHERE was.{column} IS DISTINCT FROM loaded.{column}"""
    for table, upserted_sql, columns in [
        ("dim_producto", UPSERTED_PRODUCTS, "nombre categoria precio stock"),
        (
            "dim_cliente",
            UPSERTED_CUSTOMERS,
            "nombre_completo email telefono ciudad pais",
        ),
    ]
    for column in columns.split()
)

LABEL_VARIANTS = " UNION ALL ".join(
    rf"""SELECT '{column}' AS columna, label,
                first(label) OVER (PARTITION BY plain ORDER BY n_rows DESC, label) AS usual, n_rows
         FROM (SELECT {column} AS label, count(*) AS n_rows,
                      regexp_extract_all(strip_accents(lower(label)), '[\pL\pN]+') AS plain
               FROM {table} GROUP BY label)
         WHERE len(plain) > 0 QUALIFY label != usual"""
    for table, column in [
        ("dim_producto", "categoria"),
        ("dim_cliente", "pais"),
        ("dim_cliente", "ciudad"),
    ]
)

UNMATCHED_ORDERS = f"""
WITH heads AS ({STAGED_ORDERS}), lines AS ({STAGED_LINES})
SELECT id_pedido, 'lines_without_order' AS finding, count(*) AS n_lines,
       sum(cantidad)::BIGINT AS cantidad, sum(monto_total) AS monto_total
FROM lines ANTI JOIN heads USING (id_pedido) GROUP BY id_pedido
UNION ALL
SELECT id_pedido, 'order_without_lines', 0, 0, 0 FROM heads ANTI JOIN lines USING (id_pedido)
"""

DUPLICATE_LINE_TOTALS = f"""
SELECT id_producto, count(*) AS lines_all, sum(cantidad)::BIGINT AS units_all,
       sum(monto_total)::DOUBLE AS revenue_all, count(*) FILTER (is_last) AS lines_last,
       (sum(cantidad) FILTER (is_last))::BIGINT AS units_last,
       (sum(monto_total) FILTER (is_last))::DOUBLE AS revenue_last
FROM (SELECT *, line_no = max(line_no) OVER (PARTITION BY id_pedido, id_producto) AS is_last
      FROM ({CSV_LINE_RECORDS}) WHERE readable)
GROUP BY id_producto HAVING lines_all > lines_last
"""

LIST_PRICE_COMPARISON = """
SELECT producto_id, count(*) AS n_lines, count(*) FILTER (monto_total < listed) AS n_below,
       count(*) FILTER (monto_total > listed) AS n_above, sum(monto_total)::DOUBLE AS revenue,
       sum(listed)::DOUBLE AS list_revenue, sum(monto_total - listed)::DOUBLE AS gap
FROM (SELECT producto_id, monto_total, precio::DECIMAL(38,4) * cantidad AS listed
      FROM hechos_ventas JOIN dim_producto p ON p.id = producto_id WHERE precio IS NOT NULL)
GROUP BY producto_id
"""

FACT_DATABASE_RECONCILIATION = """
WITH loaded AS (SELECT id_pedido, producto_id, sum(cantidad)::BIGINT AS fact_cantidad,
                       sum(monto_total) AS fact_monto
                FROM hechos_ventas WHERE id_pedido IN (SELECT order_id FROM detalle_pedidos)
                GROUP BY ALL),
delivered AS (SELECT order_id AS id_pedido, product_id AS producto_id,
                     quantity AS source_cantidad, total_price AS source_monto
              FROM detalle_pedidos WHERE order_id IN (SELECT id_pedido FROM hechos_ventas))
SELECT id_pedido, producto_id,
       CASE WHEN fact_monto IS NULL THEN 'missing_in_fact'
            WHEN source_monto IS NULL THEN 'missing_in_source' ELSE 'different' END AS finding,
       fact_cantidad, source_cantidad, fact_monto, source_monto
FROM loaded FULL JOIN delivered USING (id_pedido, producto_id)
WHERE fact_cantidad IS DISTINCT FROM source_cantidad OR fact_monto IS DISTINCT FROM source_monto
"""
