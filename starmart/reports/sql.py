"""DuckDB reference queries that define the reports independently of the Spark implementation."""

from starmart.plans.sql import (
    ACCEPTED_OPINIONS,
    APPENDED_OPINIONS,
    CALENDAR,
    STAGED_PRODUCTS,
)


def rounded_ratio_sql(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL for a ratio rounded half away from zero to `scale` decimal places.

    Uses integer arithmetic because DuckDB performs decimal division in doubles.
    """
    numerator = f"(({dividend})::DECIMAL(33,4) * 10000)::HUGEINT * {10**scale}"
    denominator = f"nullif({divisor}, 0)::HUGEINT * 10000"
    quotient = f"sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator}))"
    return f"(({quotient})::DECIMAL(30,0) * {10**-scale})"


def _display_cells_sql(
    report_name: str, query: str, order_by: str, n_rows: int, columns: str
) -> str:
    column_names = columns.split()
    text_exprs = ", ".join(
        f"coalesce({column}::VARCHAR, '')" for column in column_names
    )
    return f"""
SELECT '{report_name}' AS reporte, place::INTEGER AS posicion, columna,
       if(length(whole) > 36, whole[:34] || '…', whole) AS texto
FROM (SELECT place, unnest({column_names}) AS columna, unnest([{text_exprs}]) AS whole
      FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS place FROM ({query}))
      WHERE place <= {n_rows})
"""


DATED_SALES = f"""
SELECT s.*, d.* EXCLUDE (id), strftime(fecha, '%Y-%m') AS periodo
FROM hechos_ventas s JOIN ({CALENDAR}) d ON d.id = fecha_id
"""

_EXACT_KPIS = f"""
SELECT count(DISTINCT id_pedido) AS total_pedidos, sum(cantidad)::BIGINT AS total_cantidad,
       sum(monto_total) AS total_monto, {rounded_ratio_sql("total_monto", "1000000", 2)} AS monto_millones,
       {rounded_ratio_sql("total_monto", "total_pedidos", 2)} AS ticket_promedio
FROM hechos_ventas
"""

KPIS = f"""
SELECT total_pedidos, total_cantidad, COLUMNS('monto|ticket')::DOUBLE FROM ({_EXACT_KPIS})
"""

MONTHLY_UNITS = f"""
SELECT periodo, concat_ws(' ', nombre_mes, anio) AS etiqueta, sum(cantidad)::BIGINT AS cant
FROM ({DATED_SALES}) WHERE anio >= 2023 GROUP BY ALL ORDER BY periodo LIMIT 18
"""

TOP_COUNTRIES = """
SELECT (row_number() OVER (ORDER BY sum(cantidad) DESC, pais NULLS FIRST))::INTEGER AS posicion,
       pais, sum(cantidad)::BIGINT AS cant
FROM hechos_ventas JOIN dim_cliente c ON c.id = cliente_id GROUP BY pais QUALIFY posicion <= 10
"""

_EXACT_CATEGORY_REVENUE = """
SELECT (row_number() OVER (ORDER BY sum(monto_total) DESC, categoria NULLS FIRST))::INTEGER
           AS posicion, categoria, sum(monto_total) AS total
FROM hechos_ventas JOIN dim_producto p ON p.id = producto_id GROUP BY categoria
"""

CATEGORY_REVENUE = (
    f"SELECT * REPLACE (total::DOUBLE AS total) FROM ({_EXACT_CATEGORY_REVENUE})"
)

TOP_PRODUCT_NAMES = """
SELECT (row_number() OVER (ORDER BY sum(cantidad) DESC, nombre))::INTEGER AS posicion,
       nombre, sum(cantidad)::BIGINT AS cant
FROM hechos_ventas JOIN dim_producto p ON p.id = producto_id GROUP BY nombre QUALIFY posicion <= 15
"""

TOP_PRODUCTS = """
SELECT (row_number() OVER (ORDER BY round(sum(monto_total), 2) DESC, producto_id))::INTEGER
           AS posicion,
       producto_id, any_value(nombre) AS producto, count(*) AS total_lineas,
       sum(cantidad)::BIGINT AS unidades_vendidas,
       round(sum(monto_total), 2)::DOUBLE AS ingresos_totales
FROM hechos_ventas JOIN dim_producto p ON p.id = producto_id
GROUP BY producto_id QUALIFY posicion <= 12
"""

TOP_PRODUCTS_IN_EACH_COUNTRY = """
SELECT pais,
       (row_number() OVER (PARTITION BY pais ORDER BY sum(monto_total) DESC, producto_id))::INTEGER
           AS posicion,
       producto_id, any_value(nombre) AS producto, sum(cantidad)::BIGINT AS units,
       sum(monto_total)::DOUBLE AS revenue
FROM hechos_ventas JOIN dim_producto p ON p.id = producto_id JOIN dim_cliente c ON c.id = cliente_id
GROUP BY pais, producto_id QUALIFY posicion <= 12
"""

FLAT_SALES = f"""
SELECT s.id, id_pedido, nombre AS producto, nombre_completo AS cliente, fecha, cantidad, monto_total
FROM ({DATED_SALES}) s, dim_producto p, dim_cliente c WHERE p.id = producto_id AND c.id = cliente_id
"""

REVENUE_BY_STATUS = """
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (SELECT status AS estado, count(DISTINCT order_id) AS n_orders, count(product_id) AS n_lines,
             coalesce(sum(quantity), 0)::BIGINT AS units,
             coalesce(sum(total_price), 0)::DOUBLE AS revenue
      FROM pedidos LEFT JOIN detalle_pedidos USING (order_id) GROUP BY status)
"""

CALENDAR_ROLLUP = f"""
SELECT CASE WHEN fecha_id IS NOT NULL THEN 'day' WHEN mes IS NOT NULL THEN 'month'
            WHEN trimestre IS NOT NULL THEN 'quarter' WHEN anio IS NOT NULL THEN 'year'
            ELSE 'total' END AS grain,
       anio, trimestre, mes, fecha_id, count(*) AS n_lines, count(DISTINCT id_pedido) AS n_orders,
       count(DISTINCT cliente_id) AS n_customers, sum(cantidad)::BIGINT AS units,
       sum(monto_total)::DOUBLE AS revenue
FROM ({DATED_SALES}) GROUP BY ROLLUP (anio, trimestre, mes, fecha_id) HAVING n_lines > 0
"""

GEOGRAPHY_ROLLUP = """
SELECT *, revenue / nullif(CASE grain
           WHEN 'city' THEN max(revenue) FILTER (grain = 'country') OVER (PARTITION BY pais)
           WHEN 'country' THEN max(revenue) FILTER (grain = 'total') OVER () END, 0) AS parent_share
FROM (SELECT CASE grouping(pais, ciudad) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END
                 AS grain,
             pais, ciudad, count(DISTINCT cliente_id) AS n_customers,
             count(DISTINCT id_pedido) AS n_orders, sum(cantidad)::BIGINT AS units,
             sum(monto_total)::DOUBLE AS revenue
      FROM hechos_ventas JOIN dim_cliente c ON c.id = cliente_id
      GROUP BY ROLLUP (pais, ciudad) HAVING count(*) > 0)
"""

CATEGORY_GROWTH = f"""
WITH sold AS (SELECT categoria, date_trunc('month', fecha) AS start, sum(monto_total) AS amount
              FROM ({DATED_SALES}) JOIN dim_producto p ON p.id = producto_id GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
           FROM sold),
filled AS (SELECT categoria, start, sum(amount) AS amount
           FROM (FROM sold UNION ALL SELECT DISTINCT categoria, months.start, 0 FROM sold, months)
           GROUP BY ALL)
SELECT categoria, year(start)::INTEGER AS anio, month(start)::INTEGER AS mes,
       amount::DOUBLE AS revenue,
       (sum(amount) OVER (PARTITION BY categoria, anio ORDER BY start))::DOUBLE AS revenue_ytd,
       amount / nullif(greatest(lag(amount, 1) OVER history, 0), 0) - 1 AS growth_mom,
       amount / nullif(greatest(lag(amount, 12) OVER history, 0), 0) - 1 AS growth_yoy
FROM filled WINDOW history AS (PARTITION BY categoria ORDER BY start)
"""

SENTIMENT_SUMMARY = f"""
SELECT (row_number() OVER (ORDER BY n DESC, sentimiento NULLS FIRST))::INTEGER AS posicion,
       sentimiento, n AS total_opiniones, {rounded_ratio_sql("points", "n", 2)}::DOUBLE AS calif_promedio,
       {rounded_ratio_sql("100 * n", "n_all", 1)}::DOUBLE AS porcentaje
FROM (SELECT sentimiento, count(*) AS n, sum(calificacion) AS points, sum(n) OVER () AS n_all
      FROM ({ACCEPTED_OPINIONS}) GROUP BY sentimiento)
"""


def _flat_opinions_sql(opinions_query: str, id_column: str) -> str:
    return f"""
SELECT o.{id_column}, p.nombre AS producto, fecha, f.nombre AS fuente, calificacion, sentimiento,
       comentario
FROM ({opinions_query}) o, dim_producto p, dim_fuente f, ({CALENDAR}) d
WHERE p.id = producto_id AND f.id = fuente_id AND d.id = fecha_id
"""


FLAT_OPINIONS = _flat_opinions_sql(ACCEPTED_OPINIONS, "opinion_no")

RATED_OPINIONS = "SELECT DISTINCT * FROM opiniones WHERE calificacion BETWEEN 1 AND 5"

MONTHLY_CHANNEL_SUMMARY = f"""
SELECT nombre AS fuente, strftime(fecha, '%Y-%m') AS periodo,
       count(*) FILTER (calificacion >= 4) AS positivo,
       count(*) FILTER (calificacion = 3) AS neutro,
       count(*) FILTER (calificacion <= 2) AS negativo, count(*) - count(cliente_id) AS n_anonymous,
       avg(calificacion) AS mean_rating, avg(sign(calificacion - 3)) AS net_sentiment
FROM ({RATED_OPINIONS}), dim_fuente f, ({CALENDAR}) d WHERE f.id = fuente_id AND d.id = fecha_id
GROUP BY ALL
"""

SALES_AND_RATINGS = f"""
SELECT p.id AS producto_id, nombre, sold.*, said.*
FROM dim_producto p,
     LATERAL (SELECT count(*) AS n_lines, coalesce(sum(cantidad), 0)::BIGINT AS units,
                     coalesce(sum(monto_total), 0)::DOUBLE AS revenue
              FROM hechos_ventas WHERE producto_id = p.id) sold,
     LATERAL (SELECT count(*) AS n_opinions, avg(calificacion) AS mean_rating,
                     avg((calificacion <= 2)::INTEGER) AS negative_share
              FROM ({RATED_OPINIONS}) WHERE producto_id = p.id) said
"""

VERIFIED_PURCHASES = f"""
SELECT DISTINCT ON (opinion_no) opinion_no, s.id IS NOT NULL AS verified, s.id AS sale_id,
       id_pedido, (d.fecha - s.fecha)::INTEGER AS days_after
FROM opiniones o LEFT JOIN ({CALENDAR}) d ON d.id = o.fecha_id
LEFT JOIN (FROM ({DATED_SALES}) WHERE cantidad > 0) s
       ON s.cliente_id = o.cliente_id AND s.producto_id = o.producto_id AND s.fecha <= d.fecha
ORDER BY s.fecha DESC, s.id DESC
"""

BEST_WEEKS = f"""
SELECT (row_number() OVER (ORDER BY sum(monto_total) DESC, anio, semana))::INTEGER AS posicion,
       anio, semana, count(DISTINCT id_pedido) AS n_orders, sum(monto_total)::DOUBLE AS revenue
FROM ({DATED_SALES}) GROUP BY anio, semana QUALIFY posicion <= 14
"""

DASHBOARD_PANELS = f"""
WITH kpis AS ({_EXACT_KPIS}),
bars(panel, posicion, etiqueta, amount) AS (
    SELECT 'kpi', unnest([1, 2, 3, 4]), unnest(['pedidos', 'cantidad', 'millones', 'ticket']),
           unnest([total_pedidos, total_cantidad, monto_millones, ticket_promedio]) FROM kpis
    UNION ALL SELECT 'mes', rank() OVER (ORDER BY periodo), etiqueta, cant FROM ({MONTHLY_UNITS})
    UNION ALL SELECT 'pais', * FROM ({TOP_COUNTRIES})
    UNION ALL SELECT 'categoria', * FROM ({_EXACT_CATEGORY_REVENUE})
    UNION ALL SELECT 'producto', * FROM ({TOP_PRODUCT_NAMES}))
SELECT panel, posicion::INTEGER AS posicion, etiqueta, amount::DOUBLE AS valor,
       CASE WHEN panel = 'kpi' AND posicion = 3 THEN printf('$%,.2fM', valor)
            WHEN panel = 'kpi' AND posicion = 4 THEN printf('$%,.2f', valor)
            ELSE printf('%,d', round(amount)::BIGINT) END AS texto
FROM bars
"""

_DATE_COLUMNS = "id fecha anio mes trimestre nombre_mes nombre_dia"
_PRODUCT_COLUMNS = "id nombre categoria precio stock"
_SALES_COLUMNS = "id id_pedido producto_id cliente_id fecha_id cantidad monto_total"

DIMENSION_REPORT_CELLS = " UNION ALL ".join(
    [
        _display_cells_sql(
            "staging_productos", STAGED_PRODUCTS, "id", 12, f"{_PRODUCT_COLUMNS} fuente"
        ),
        _display_cells_sql("dim_fecha", CALENDAR, "id", 10, _DATE_COLUMNS),
        _display_cells_sql(
            "dim_producto", "FROM dim_producto", "id", 12, _PRODUCT_COLUMNS
        ),
        _display_cells_sql(
            "dim_cliente",
            "FROM dim_cliente",
            "id",
            12,
            "id nombre_completo email ciudad pais",
        ),
        _display_cells_sql(
            "hechos_ventas", "FROM hechos_ventas", "id", 12, _SALES_COLUMNS
        ),
    ]
)

FACT_REPORT_CELLS = " UNION ALL ".join(
    [
        _display_cells_sql(
            "hechos_ventas", "FROM hechos_ventas", "id", 14, _SALES_COLUMNS
        ),
        _display_cells_sql(
            "hechos_ventas_join",
            FLAT_SALES,
            "id",
            12,
            "id_pedido producto cliente fecha cantidad monto_total",
        ),
        _display_cells_sql(
            "hechos_opiniones",
            APPENDED_OPINIONS,
            "id",
            14,
            "id producto_id cliente_id fecha_id fuente_id calificacion sentimiento id_externo",
        ),
        _display_cells_sql(
            "hechos_opiniones_join",
            _flat_opinions_sql(APPENDED_OPINIONS, "id"),
            "id",
            12,
            "producto fecha fuente calificacion sentimiento comentario",
        ),
        _display_cells_sql(
            "dim_fuente", "FROM dim_fuente", "id", 14, "id nombre descripcion"
        ),
        _display_cells_sql(
            "resumen_sentimientos",
            f"""SELECT * REPLACE (printf('%.2f', calif_promedio) AS calif_promedio,
                                  printf('%.1f', porcentaje) AS porcentaje)
                FROM ({SENTIMENT_SUMMARY})""",
            "posicion",
            4,
            "sentimiento total_opiniones calif_promedio porcentaje",
        ),
        _display_cells_sql(
            "resumen_ventas_producto",
            f"""SELECT * REPLACE (printf('%.2f', ingresos_totales) AS ingresos_totales)
                FROM ({TOP_PRODUCTS})""",
            "posicion",
            12,
            "producto total_lineas unidades_vendidas ingresos_totales",
        ),
    ]
)
