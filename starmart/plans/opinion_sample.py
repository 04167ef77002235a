"""Generate sample opinions for developing and testing reports before a real feed is connected."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import Years
from starmart.functions.text import SENTIMENTS, external_id, sentiment
from starmart.operators.ordering import number_rows
from starmart.plans.dimensions import seed_channels, with_audit_times
from starmart.plans.opinion_fact import open_opinion_star, store_opinions
from starmart.plans.options import LoadOptions
from starmart.session import run_concurrently
from starmart.storage.scratch import temporary_copies
from starmart.storage.warehouse import Snapshot, Transaction
from starmart.tables import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    OPINION_FACT,
)

log = logging.getLogger(__name__)

SAMPLE_COMMENTS = {
    "positivo": (
        "Lo uso a diario y sigue como nuevo.",
        "Acerté de lleno con este pedido.",
        "Ya he encargado otro para regalar.",
        "Se nota el cuidado en cada detalle.",
        "En casa estamos todos encantados.",
        "Listo para usar en cinco minutos.",
        "Vale cada céntimo.",
        "Es más bonito en persona.",
        "La tienda resolvió mis dudas enseguida.",
        "Ojalá lo hubiera encontrado antes.",
    ),
    "neutro": (
        "Me saca del apuro.",
        "Tiene cosas buenas y otras no tanto.",
        "Aún es pronto para opinar.",
        "Se parece mucho al que ya tenía.",
        "Un aprobado justo.",
        "Las instrucciones podrían ser más claras.",
    ),
    "negativo": (
        "He pedido la devolución.",
        "Faltaban piezas en la caja.",
        "Se ha quedado olvidado en un cajón.",
        "Nadie responde a mi reclamación.",
        "Las medidas no son las anunciadas.",
        "Dinero tirado.",
        "Se raya con solo mirarlo.",
    ),
}


@dataclass(frozen=True)
class OpinionSample:
    """Settings for sample generation. The same settings and dimensions produce the same rows."""

    size: int = 800
    seed: int = 42
    years: Years = Years(2021, 2025)
    anonymous_share: float = 0.05
    comments: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: SAMPLE_COMMENTS
    )


@temporary_copies()
def append_sample(
    transaction: Transaction, sample: OpinionSample, options: LoadOptions
) -> int:
    """Seed missing channels, append sample opinions and return the number appended.

    Adds no channels or opinions if there are no products or no calendar dates in `sample.years`.
    """
    open_opinion_star(transaction, options)
    keys = get_valid_keys(transaction, sample.years)
    if keys["producto_id"].isEmpty() or keys["fecha_id"].isEmpty():
        return 0
    seed_channels(transaction, options.run_at, options.allow_repeated_channels)
    opinions_df = generate_opinions(get_valid_keys(transaction, sample.years), sample)
    numbered_df = opinions_df.selectExpr(
        f"number + {transaction.highest_id(OPINION_FACT)} AS id", "*"
    )
    timestamped_df = with_audit_times(numbered_df, options.run_at)
    n_appended = store_opinions(transaction, timestamped_df, sample.size)
    log.info("Appended %d sample opinions", n_appended)
    return n_appended


def get_valid_keys(snapshot: Snapshot, years: Years) -> dict[str, DataFrame]:
    """Return the valid dimension ids for each foreign key column of the opinion fact table."""
    calendar_df = snapshot.read(DIM_DATE).filter(
        f"anio BETWEEN {years.first} AND {years.last}"
    )
    return {
        "producto_id": snapshot.read(DIM_PRODUCT).select("id"),
        "cliente_id": snapshot.read(DIM_CUSTOMER).select("id"),
        "fecha_id": calendar_df.select("id"),
        "fuente_id": snapshot.read(DIM_CHANNEL).select("id"),
    }


def generate_opinions(
    keys: Mapping[str, DataFrame], sample: OpinionSample
) -> DataFrame:
    """Sample each column independently and uniformly, with replacement; `number` starts at 1.

    Values are chosen by hashing the seed, column name and row number, so they do not depend on
    partitioning. Ids are looked up by joining on their sorted index and are never collected to
    the driver.
    """
    spark = keys["producto_id"].sparkSession

    def build_random_index_sql(column: str, n_choices: int | str) -> str:
        return f"pmod(xxhash64({sample.seed}L, '{column}', number), {n_choices})"

    def index_ids(column: str) -> tuple[DataFrame, int]:
        ids_df = number_rows(keys[column].toDF(column), [column], "place", after=-1)
        return ids_df, ids_df.count()

    opinions_df = spark.range(1, sample.size + 1).toDF("number")
    indexed_ids = run_concurrently(
        spark, [partial(index_ids, column) for column in keys]
    )
    for column, (ids_df, n_ids) in zip(keys, indexed_ids):
        sampled_df = opinions_df.selectExpr(
            "*", f"{build_random_index_sql(column, max(n_ids, 1))} AS place"
        )
        opinions_df = sampled_df.join(ids_df, "place", "left").drop("place")

    is_anonymous = f"{build_random_index_sql('anonymous', 1_000_000)} < {round(sample.anonymous_share * 1_000_000)}"
    comments_by_sentiment = F.map_from_arrays(
        F.lit(list(SENTIMENTS)),
        F.lit([list(sample.comments[name]) for name in SENTIMENTS]),
    )
    return (
        opinions_df.selectExpr(
            "*", f"int({build_random_index_sql('calificacion', 5)}) + 1 AS calificacion"
        )
        .withColumns(
            {"sentimiento": sentiment("calificacion"), "pools": comments_by_sentiment}
        )
        .withColumns(
            {
                "cliente_id": F.expr(f"if({is_anonymous}, NULL, cliente_id)"),
                "comentario": F.expr(
                    f"pools[sentimiento][{build_random_index_sql('comentario', 'size(pools[sentimiento])')}]"
                ),
                "id_externo": external_id("number"),
            }
        )
        .drop("pools")
    )
