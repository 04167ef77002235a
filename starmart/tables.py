"""Names, schemas and keys of the tables that the jobs read and write.

Business tables keep their Spanish names, because reports and users' SQL depend on them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace


def parse_column_types(ddl: str) -> dict[str, str]:
    """Parse Spark DDL into an ordered column-to-type mapping. Types must not contain spaces."""
    return dict(column.split(" ") for column in re.split(r",\s+", ddl))


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema as Spark DDL, primary key and constraints.

    In addition to the key, `required` lists NOT NULL columns and `unique` lists UNIQUE columns.
    `references` maps each foreign key column to the table whose `id` it references.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = field(default=(), compare=False)
    unique: tuple[str, ...] = field(default=(), compare=False)
    references: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def types(self) -> dict[str, str]:
        return parse_column_types(self.ddl)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def with_columns(self, ddl: str) -> Table:
        """Return a copy with additional columns, which are read as null for existing rows."""
        return replace(self, ddl=f"{self.ddl}, {ddl}")


_PRODUCT_DDL = (
    "id bigint, nombre string, categoria string, precio decimal(18,4), stock bigint"
)
_CUSTOMER_DDL = "id bigint, nombre_completo string, email string, telefono string, ciudad string, pais string"
_ORDER_DDL = "id_pedido bigint, id_cliente bigint, fecha string, estado string"
_LINE_DDL = (
    "id_pedido bigint, id_producto bigint, cantidad bigint, monto_total decimal(18,4)"
)
_CREATED_AT_DDL = "creado_en timestamp_ntz"
_UPDATED_AT_DDL = "actualizado_en timestamp_ntz"

# Raw inputs: unparsed CSV fields, order database extracts, REST responses and the opinion feed.
RAW_CSV_PRODUCTS = Table(
    "products_csv",
    "line_no bigint, product_id bigint, product_name string, category string, price string, "
    "stock string",
)
RAW_CSV_CUSTOMERS = Table(
    "customers_csv",
    "line_no bigint, customer_id bigint, first_name string, last_name string, email string, "
    "phone string, city string, country string",
)
RAW_CSV_ORDERS = Table(
    "orders_csv",
    "line_no bigint, order_id bigint, customer_id bigint, order_date string, status string",
)
RAW_CSV_LINES = Table(
    "order_details_csv",
    "line_no bigint, order_id bigint, product_id bigint, quantity string, total_price string",
)
DB_ORDERS = Table(
    "pedidos",
    "order_id bigint, customer_id bigint, order_date string, status string",
    ("order_id",),
    required=("customer_id", "order_date"),
)
DB_LINES = Table(
    "detalle_pedidos",
    "order_id bigint, product_id bigint, quantity bigint, total_price decimal(18,4)",
    ("order_id", "product_id"),
    required=("quantity", "total_price"),
)
API_RESPONSES = Table(
    "api_responses",
    "response_id bigint, endpoint string, fetched_at timestamp_ntz, http_status int, body string",
)
OPINION_FEED = Table(
    "opiniones",
    "opinion_no bigint, id_externo string, producto_id bigint, cliente_id bigint, fecha_id int, "
    "fuente_id bigint, calificacion int, comentario string, recibido_en timestamp_ntz",
)

# Staging: one row per natural key, tagged with the source that supplied it.
STAGED_PRODUCTS = Table("staging_productos", f"{_PRODUCT_DDL}, fuente string", ("id",))
STAGED_CUSTOMERS = Table("staging_clientes", f"{_CUSTOMER_DDL}, fuente string", ("id",))
STAGED_ORDERS = Table("staging_pedidos", f"{_ORDER_DDL}, fuente string", ("id_pedido",))
STAGED_LINES = Table(
    "staging_detalles", f"{_LINE_DDL}, fuente string", ("id_pedido", "id_producto")
)

# Star schema: dimension and fact tables.
DIM_PRODUCT = Table(
    "dim_producto",
    f"{_PRODUCT_DDL}, {_CREATED_AT_DDL}, {_UPDATED_AT_DDL}",
    ("id",),
    required=("nombre",),
)
DIM_CUSTOMER = Table(
    "dim_cliente", f"{_CUSTOMER_DDL}, {_CREATED_AT_DDL}, {_UPDATED_AT_DDL}", ("id",)
)
DIM_DATE = Table(
    "dim_fecha",
    "id int, fecha date, anio int, mes int, trimestre int, semana int, dia_semana int, "
    "nombre_mes string, nombre_dia string",
    ("id",),
    required=("fecha", "anio", "mes", "trimestre", "semana"),
    unique=("fecha",),
)
DIM_CHANNEL = Table(
    "dim_fuente",
    f"id bigint, nombre string, descripcion string, {_CREATED_AT_DDL}",
    ("id",),
    required=("nombre",),
    unique=("nombre",),
)
_SALES_FOREIGN_KEYS = {
    "producto_id": DIM_PRODUCT.name,
    "cliente_id": DIM_CUSTOMER.name,
    "fecha_id": DIM_DATE.name,
}
SALES_FACT = Table(
    "hechos_ventas",
    "id bigint, id_pedido bigint, producto_id bigint, cliente_id bigint, fecha_id int, "
    f"cantidad bigint, monto_total decimal(18,4), {_CREATED_AT_DDL}",
    ("id",),
    required=(
        "id_pedido",
        "producto_id",
        "cliente_id",
        "fecha_id",
        "cantidad",
        "monto_total",
    ),
    references=_SALES_FOREIGN_KEYS,
)
OPINION_FACT = Table(
    "hechos_opiniones",
    "id bigint, producto_id bigint, cliente_id bigint, fecha_id int, fuente_id bigint, "
    f"calificacion int, sentimiento string, comentario string, id_externo string, {_CREATED_AT_DDL}",
    ("id",),
    required=("producto_id", "fecha_id", "fuente_id"),
    references={**_SALES_FOREIGN_KEYS, "fuente_id": DIM_CHANNEL.name},
)

# Operational tables: rejected records and the extraction audit log.
QUARANTINE = Table(
    "quarantine",
    "run_at timestamp_ntz, step string, entity string, reason string, record string",
)
EXTRACTION_AUDIT = Table(
    "extraction_audit",
    "run_at timestamp_ntz, fuente string, entidad string, n_extracted bigint, n_rejected bigint, "
    "n_staged bigint, problem string",
)

STAGING = (STAGED_PRODUCTS, STAGED_CUSTOMERS, STAGED_ORDERS, STAGED_LINES)
SALES_DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_DATE)
DIMENSIONS = (*SALES_DIMENSIONS, DIM_CHANNEL)
SALES_STAR = (*SALES_DIMENSIONS, SALES_FACT)
OPINION_STAR = (*DIMENSIONS, OPINION_FACT)
FACTS = (SALES_FACT, OPINION_FACT)
