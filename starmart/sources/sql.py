"""DuckDB reference queries for each source's expected output, independent of the Spark code."""


def integer(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')
                    THEN TRY_CAST(trim({expr}) AS BIGINT) END"""


def parse_money_sql(expr: str) -> str:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{number_pattern}')
                    THEN TRY_CAST(TRY_CAST(trim({expr}) AS DECIMAL(38,4)) AS DECIMAL(18,4)) END"""


def _json_field_sql(spanish_key: str, english_key: str, default: str = "NULL") -> str:
    return f"""CASE WHEN json_exists(object, '$.{spanish_key}') THEN (object ->> '$.{spanish_key}')
                    WHEN json_exists(object, '$.{english_key}') THEN (object ->> '$.{english_key}')
                    ELSE {default} END"""


CSV_PRODUCT_RECORDS = f"""
SELECT *, id IS NOT NULL AND precio IS NOT NULL AND stock IS NOT NULL AS readable
FROM (SELECT line_no, product_id AS id, coalesce(product_name, '') AS nombre,
             coalesce(category, '') AS categoria, {parse_money_sql("price")} AS precio,
             {integer("stock")} AS stock
      FROM products_csv)
"""

CSV_CUSTOMER_RECORDS = r"""
SELECT line_no, customer_id AS id,
       regexp_replace(concat(first_name, ' ', last_name),
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS nombre_completo,
       coalesce(email, '') AS email, coalesce(phone, '') AS telefono,
       coalesce(city, '') AS ciudad, coalesce(country, '') AS pais,
       customer_id IS NOT NULL AS readable
FROM customers_csv
"""

CSV_ORDER_RECORDS = """
SELECT line_no, order_id AS id_pedido, customer_id AS id_cliente,
       coalesce(order_date, '') AS fecha, coalesce(status, '') AS estado,
       order_id IS NOT NULL AND customer_id IS NOT NULL AS readable
FROM orders_csv
"""

CSV_LINE_RECORDS = f"""
SELECT line_no, order_id AS id_pedido, product_id AS id_producto,
       {integer("quantity")} AS cantidad, {parse_money_sql("total_price")} AS monto_total,
       id_pedido IS NOT NULL AND id_producto IS NOT NULL
           AND cantidad IS NOT NULL AND monto_total IS NOT NULL AS readable
FROM order_details_csv
"""

DB_ORDER_RECORDS = """
SELECT order_id AS id_pedido, customer_id AS id_cliente, order_date AS fecha, status AS estado
FROM pedidos
"""

DB_LINE_RECORDS = """
SELECT order_id AS id_pedido, product_id AS id_producto, quantity AS cantidad,
       total_price AS monto_total
FROM detalle_pedidos
"""

DATABASE_RECORDS = f"""
SELECT entidad, id_pedido, id_producto, id_cliente, fecha, estado, cantidad, monto_total,
       'db' AS fuente
FROM (SELECT 'pedidos' AS entidad, * FROM ({DB_ORDER_RECORDS})
      UNION ALL BY NAME SELECT 'detalles' AS entidad, * FROM ({DB_LINE_RECORDS}))
"""

API_OBJECTS = f"""
SELECT endpoint, response_id, posicion::INTEGER AS posicion, object,
       {integer("(object ->> '$.id')")} AS id
FROM (SELECT endpoint, response_id, unnest(elements) AS object,
             generate_subscripts(elements, 1) AS posicion
      FROM (SELECT *, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS elements
            FROM api_responses WHERE http_status BETWEEN 200 AND 299))
WHERE json_type(object) = 'OBJECT'
"""

API_PRODUCT_RECORDS = f"""
SELECT response_id, posicion, id, {_json_field_sql("nombre", "ProductName", "''")} AS nombre,
       {_json_field_sql("categoria", "Category")} AS categoria,
       {parse_money_sql(_json_field_sql("precio", "Price"))} AS precio, {integer(_json_field_sql("stock", "Stock"))} AS stock
FROM ({API_OBJECTS}) WHERE endpoint = '/productos' AND id IS NOT NULL
"""

API_CUSTOMER_RECORDS = f"""
SELECT response_id, posicion, id,
       if(json_exists(object, '$.nombre_completo'), object ->> '$.nombre_completo',
          concat(object ->> '$.FirstName', ' ', object ->> '$.LastName')) AS nombre_completo,
       {_json_field_sql("email", "Email")} AS email, {_json_field_sql("telefono", "Phone")} AS telefono,
       {_json_field_sql("ciudad", "City")} AS ciudad, {_json_field_sql("pais", "Country")} AS pais
FROM ({API_OBJECTS}) WHERE endpoint = '/clientes' AND id IS NOT NULL
"""
