"""Brute-force DuckDB reference queries that define the expected results of the exact analyses."""

from starmart.reports.sql import DATED_SALES, rounded_ratio_sql
from starmart.sources.sql import API_PRODUCT_RECORDS

BUYING_PROFILES = f"""
SELECT cliente_id, (max(max(fecha)) OVER () - max(fecha))::INTEGER AS recency_days,
       count(DISTINCT id_pedido) AS n_orders, sum(monto_total)::DOUBLE AS revenue
FROM ({DATED_SALES}) GROUP BY cliente_id
"""

RFM_SCORES = f"""
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INTEGER AS m_score
FROM (SELECT *, count(*) OVER () AS n FROM ({BUYING_PROFILES}))
"""

COHORT_RETENTION = f"""
WITH lines AS (SELECT *, min(periodo) OVER buyer AS cohort,
                      date_diff('month', min(fecha) OVER buyer, fecha)::INTEGER AS months_later
               FROM ({DATED_SALES}) WINDOW buyer AS (PARTITION BY cliente_id)),
sizes AS (SELECT cohort, count(DISTINCT cliente_id) AS cohort_size FROM lines GROUP BY cohort)
SELECT cohort, months_later, count(DISTINCT cliente_id) AS n_active, cohort_size,
       n_active / cohort_size AS retention, sum(monto_total)::DOUBLE AS revenue
FROM lines JOIN sizes USING (cohort) GROUP BY cohort, months_later, cohort_size
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE contacts AS (
    SELECT id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM dim_cliente WHERE email LIKE '%@%'
    UNION ALL
    SELECT id, regexp_replace(telefono, '[^0-9]', '', 'g')
    FROM dim_cliente WHERE regexp_matches(telefono, '[0-9]')),
spokes AS (SELECT id, min(id) OVER (PARTITION BY contact) AS hub FROM contacts),
links(a, b) AS (SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes),
reach(id, origin) AS (SELECT id, id FROM dim_cliente
                      UNION SELECT b, origin FROM reach JOIN links ON a = id WHERE origin < b)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY id
"""

REVENUE_PARETO = f"""
SELECT producto_id, row_number() OVER ranking AS posicion, amount::DOUBLE AS revenue,
       amount / sum(amount) OVER () AS revenue_share,
       sum(amount) OVER ranking / sum(amount) OVER () AS running_share,
       CASE WHEN amount >= 1000000 THEN {rounded_ratio_sql("amount", "1000000", 1)} || 'M'
            WHEN amount >= 1000 THEN {rounded_ratio_sql("amount", "1000", 0)} || 'k'
            ELSE floor(amount)::VARCHAR END AS revenue_label
FROM (SELECT producto_id, sum(monto_total) AS amount FROM hechos_ventas GROUP BY ALL)
WHERE amount > 0 WINDOW ranking AS (ORDER BY amount DESC, producto_id)
"""

DAYS_OF_COVER = f"""
WITH dated AS (SELECT *, max(fecha) OVER () - fecha AS age FROM ({DATED_SALES}))
SELECT p.id AS producto_id, stock,
       coalesce(sum(cantidad) FILTER (age < 90), 0)::BIGINT AS units_90d, max(fecha) AS last_sale,
       if(units_90d > 0, 90 * if(stock < 0, 0, stock)::DOUBLE / units_90d, NULL) AS days_of_cover
FROM dim_producto p LEFT JOIN dated ON dated.producto_id = p.id GROUP BY p.id, stock
"""

PRICE_HISTORY = f"""
WITH seen AS (SELECT id, response_id, arg_max(precio, posicion) AS precio
              FROM ({API_PRODUCT_RECORDS}) WHERE precio IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, precio IS DISTINCT FROM lag(precio) OVER (PARTITION BY id ORDER BY response_id)
                         AS changed FROM seen),
numbered AS (SELECT *, count_if(changed) OVER (PARTITION BY id ORDER BY response_id) AS run
             FROM marked)
SELECT id AS producto_id, run::INTEGER AS version_no, precio,
       arg_min(fetched_at, response_id) AS valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY run) AS valid_to, count(*) AS n_responses
FROM numbered JOIN api_responses USING (response_id) GROUP BY id, run, precio
"""

_COPURCHASE_CTES = """
members AS (SELECT DISTINCT id_pedido, producto_id FROM hechos_ventas),
links AS (SELECT a.producto_id, b.producto_id AS other_id, count(*) AS n_together
          FROM members a JOIN members b USING (id_pedido)
          WHERE a.producto_id != b.producto_id GROUP BY ALL)
"""

BOUGHT_TOGETHER = f"""
WITH {_COPURCHASE_CTES},
reach AS (SELECT producto_id AS id, count(*) AS n FROM members GROUP BY ALL)
SELECT producto_id,
       (row_number() OVER (PARTITION BY producto_id ORDER BY n_together DESC, other_id))::INTEGER
           AS posicion,
       other_id, n_together, n_together / own.n AS confidence,
       confidence / (other.n / (SELECT count(DISTINCT id_pedido) FROM members)) AS lift
FROM links JOIN reach own ON own.id = producto_id JOIN reach other ON other.id = other_id
QUALIFY posicion <= 5
"""

COPURCHASE_RANK = f"""
WITH RECURSIVE {_COPURCHASE_CTES},
nodes AS (SELECT producto_id, count(*) AS n_neighbours, sum(n_together) AS weight,
                 count(*) OVER () AS n_nodes FROM links GROUP BY producto_id),
scores(step, producto_id, score) AS (
    SELECT 0, producto_id, 1 / n_nodes FROM nodes
    UNION ALL
    SELECT step + 1, other_id, 0.15 / n_nodes + 0.85 * sum(score * n_together / weight)
    FROM scores JOIN nodes USING (producto_id) JOIN links USING (producto_id)
    WHERE step < 10 GROUP BY step, other_id, n_nodes)
SELECT producto_id, n_neighbours, score FROM scores JOIN nodes USING (producto_id) WHERE step = 10
"""

FREQUENT_SETS = """
WITH RECURSIVE members AS (SELECT DISTINCT id_pedido, producto_id FROM hechos_ventas),
all_orders AS (SELECT count(DISTINCT id_pedido) FROM members),
holdings(id_pedido, chosen) AS (
    SELECT id_pedido, [producto_id] FROM members
    UNION ALL
    SELECT id_pedido, list_append(chosen, producto_id) FROM holdings JOIN members USING (id_pedido)
    WHERE producto_id > chosen[-1]
    QUALIFY count(*) OVER (PARTITION BY chosen, producto_id)
            >= greatest(5, (FROM all_orders) / 1000))
SELECT array_to_string(chosen, ',') AS productos, len(chosen)::INTEGER AS n_products,
       count(*) AS n_orders, count(*) / (FROM all_orders) AS support
FROM holdings WHERE len(chosen) > 1 GROUP BY chosen
"""
