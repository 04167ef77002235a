"""Read products and customers from a REST API that returns JSON arrays."""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions import json_text
from starmart.functions.numbers import parse_integer, parse_money
from starmart.functions.text import full_name
from starmart.session import create_small_df
from starmart.sources.base import PRODUCTS, Entity, Source, to_json_sql, parse_records
from starmart.storage.scratch import materialize

DEFAULT_TIMEOUT_SECONDS = 30.0

# Default endpoint for each entity that the API serves.
ENDPOINTS = {"productos": "/productos", "clientes": "/clientes"}

_PARSERS = {"bigint": parse_integer, "decimal(18,4)": parse_money, "string": F.expr}
_MAX_BUFFERED_RESPONSES = 256


@dataclass
class RestSource(Source):
    """Source backed by a live REST API.

    Attributes:
        base_url: URL prefix for all request paths.
        paths: Request paths by entity name, such as one per page, overriding the default endpoint.
        timeout: Request timeout in seconds.
        max_tasks: Maximum number of tasks that call the API concurrently for one entity.
    """

    base_url: str
    paths: Mapping[str, Sequence[str]] = field(default_factory=dict)
    timeout: float = DEFAULT_TIMEOUT_SECONDS
    max_tasks: int = 16
    tag: str = "api"
    tolerates_bad_records = True

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame | None:
        if entity.name not in ENDPOINTS:
            return None
        endpoint = ENDPOINTS[entity.name]
        rows = [
            (response_id, endpoint, f"{self.base_url.rstrip('/')}/{path.lstrip('/')}")
            for response_id, path in enumerate(
                self.paths.get(entity.name, [endpoint]), start=1
            )
        ]
        requests_df = create_small_df(
            spark, rows, "response_id bigint, endpoint string, url string"
        )
        n_tasks = max(min(len(rows), self.max_tasks), 1)
        return parse_responses(
            entity, fetch_responses(requests_df.repartition(n_tasks), self.timeout)
        )


def fetch_responses(
    requests_df: DataFrame,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    max_connections: int = 4,
) -> DataFrame:
    """GET each row's `url` on the executors and add `http_status`, `body` and `error`.

    There are no retries or pagination, and failures are recorded in `error` instead of raised.
    Responses are materialized, so reusing the result does not resend the requests. Each task
    makes up to `max_connections` concurrent requests.
    """
    fetch = make_requester(timeout)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_connections) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                    chunk = batch.slice(offset, _MAX_BUFFERED_RESPONSES)
                    statuses, bodies, errors = zip(
                        *pool.map(fetch, chunk["url"].to_pylist())
                    )
                    yield (
                        chunk.drop_columns("url")
                        .append_column("http_status", pa.array(statuses, pa.int32()))
                        .append_column("body", pa.array(bodies, pa.string()))
                        .append_column("error", pa.array(errors, pa.string()))
                    )

    schema = StructType(
        [column for column in requests_df.schema if column.name != "url"]
    )
    schema.add("http_status", "integer").add("body", "string").add("error", "string")
    return materialize(requests_df.mapInArrow(fetch_partition, schema), "responses")


def make_requester(
    timeout: float,
) -> Callable[[str], tuple[int | None, str | None, str | None]]:
    """Create a function that fetches a URL and returns (status, body, error).

    The function is nested so that it is serialized by value when sent to the executors.
    """

    def fetch(url: str) -> tuple[int | None, str | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status or 200, response.read().decode("utf-8"), None
        except urllib.error.HTTPError as error:
            return error.code, None, str(error)
        except Exception as error:
            return None, None, f"{type(error).__name__}: {error}"

    return fetch


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Classify each response as 'failed', 'invalid' JSON, an 'array' or some 'other' JSON value."""
    outcome = (
        F.when(F.expr("body IS NULL"), "failed")
        .when(F.expr("elements IS NOT NULL"), "array")
        .when(json_text.is_json("body"), "other")
        .otherwise("invalid")
    )
    return (
        responses_df.withColumn(
            "body", F.expr("if(http_status BETWEEN 200 AND 299, body, NULL)")
        )
        .withColumn("elements", json_text.parse_json_array("body"))
        .withColumn("outcome", outcome)
        .selectExpr(
            "response_id",
            "endpoint",
            "outcome",
            "bigint(octet_length(body)) AS n_bytes",
            "coalesce(array_size(elements), 0L) AS n_elements",
            "coalesce(array_size(filter(elements, e -> startswith(e, '{'))), 0L) AS n_objects",
        )
    )


def parse_responses(entity: Entity, responses_df: DataFrame) -> DataFrame:
    """Parse the JSON objects in the entity's successful responses into records, batch or streaming.

    Each field uses its Spanish key if present, even when null, and otherwise falls back to the
    English key. Only a missing or malformed `id` makes a record invalid. `arrival` is the struct
    (response_id, posicion), where posicion is the 1-based position among all array elements.
    """
    responses_df = responses_df.filter(f"endpoint = '{ENDPOINTS[entity.name]}'")
    if entity is PRODUCTS:
        raw_df = explode_json_objects(responses_df).withColumns(
            {
                "id": _get_json_field("id"),
                "nombre": _get_json_field("nombre", "ProductName", default=F.lit("")),
                "categoria": _get_json_field("categoria", "Category"),
                "precio": _get_json_field("precio", "Price"),
                "stock": _get_json_field("stock", "Stock"),
            }
        )
    else:
        name_columns = {
            "first": _get_json_field("FirstName"),
            "last": _get_json_field("LastName"),
        }
        fallback_name = full_name("first", "last", strip=False)
        objects_df = explode_json_objects(responses_df).withColumns(name_columns)
        raw_df = objects_df.withColumns(
            {
                "id": _get_json_field("id"),
                "nombre_completo": _get_json_field(
                    "nombre_completo", default=fallback_name
                ),
                "email": _get_json_field("email", "Email"),
                "telefono": _get_json_field("telefono", "Phone"),
                "ciudad": _get_json_field("ciudad", "City"),
                "pais": _get_json_field("pais", "Country"),
            }
        )
    return parse_records(
        raw_df,
        {name: _PARSERS[dtype](name) for name, dtype in entity.fields.items()},
        required=["id"],
        arrival="struct(raw.response_id, raw.posicion)",
        record=to_json_sql("struct(raw.response_id, raw.posicion, raw.object)"),
    )


def explode_json_objects(responses_df: DataFrame) -> DataFrame:
    """Explode successful responses into one row per object, with its position, text and members."""
    elements = F.posexplode(json_text.parse_json_array("body")).alias("place", "object")
    return (
        responses_df.filter("http_status BETWEEN 200 AND 299")
        .select("response_id", json_text.preserve_number_literals("body").alias("body"))
        .select("response_id", elements)
        .filter("startswith(object, '{')")
        .selectExpr("response_id", "place + 1 AS posicion", "object")
        .withColumn("members", json_text.parse_json_object("object"))
    )


def _get_json_field(*keys: str, default: Column | None = None) -> Column:
    return json_text.get_member("members", keys, default)
