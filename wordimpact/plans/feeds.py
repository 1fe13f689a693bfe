"""The four declaration feeds: their tables, columns and class rules.

Each report is a preset over the generic operators: which column holds the
quantity, which the year, how the class is derived and which text fields
are measured.  Column names keep the feeds' own spelling.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordimpact.functions.classify import (
    PLAIN_UNIT_CLASSES,
    SYMBOL_UNIT_CLASSES,
    classify_unit,
    classify_unit_hazard,
)
from wordimpact.functions.numeric import weight
from wordimpact.sources.tables import read_table


@dataclass(frozen=True)
class Feed:
    dataset: str
    table: str
    id: str
    company: str
    company_name: str
    quantity: str
    year: str
    fields: tuple[str, ...]
    hazard: str | None
    uf: str

    def tipo(self) -> Column:
        if self.hazard is None:
            return classify_unit("unidade", SYMBOL_UNIT_CLASSES)
        return classify_unit_hazard("unidade", self.hazard, PLAIN_UNIT_CLASSES)

    def unit_labels(self) -> list[str]:
        rules = SYMBOL_UNIT_CLASSES if self.hazard is None else PLAIN_UNIT_CLASSES
        return [label for label, _ in rules]

    def weight(self) -> Column:
        return weight(self.quantity)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.table)

    def prepared(self, df: DataFrame) -> DataFrame:
        """Year, class, weight and the text fields of every row."""
        return df.select(
            F.col(self.year).cast("bigint").alias(self.year),
            self.tipo().alias("tipo"),
            self.weight().alias("_weight"),
            *[F.col(c) for c in self.fields],
        )


GENERATION = Feed(
    dataset="gerador",
    table="waste_generation",
    id="iddeclaracao",
    company="cnpjgerador",
    company_name="razaosocialgerador",
    quantity="quantidadegerada",
    year="anogeracao",
    fields=("detalhe", "tiporesiduo", "categoriaatividade", "razaosocialgerador"),
    hazard="classificacaoresiduo",
    uf="uf",
)

STORAGE = Feed(
    dataset="armazenador",
    table="waste_storage",
    id="idarmazenamento",
    company="cnpjarmazenador",
    company_name="razaosocialarmazenador",
    quantity="qtdarmazenviadadestfinal",
    year="anoDestinacao",
    fields=("razsocempresaarmazdest", "razaosocialempgeradoraresiduo", "razaosocialarmazenador", "descresiduo"),
    hazard=None,
    uf="uf",
)

DISPOSAL = Feed(
    dataset="destinador",
    table="waste_disposal",
    id="iddestinacao",
    company="cnpjdestinador",
    company_name="razaoSocialDestinador",
    quantity="quantdestinada",
    year="anoDestinacao",
    fields=("razaoSocialDestinador", "detalhe", "razaoSocialGeradorResiduo", "descResiduo"),
    hazard=None,
    uf="uf",
)

TRANSPORT = Feed(
    dataset="transportador",
    table="waste_transport",
    id="idtransporte",
    company="cnpjtransportador",
    company_name="razaosocialtransportador",
    quantity="quantidadetransportada",
    year="anotransporte",
    fields=("razaosocialtransportador", "razaosocialgerador", "razaosocialdestinador", "descresiduo"),
    hazard="classificacaoresiduo",
    uf="uforigem",
)

# The feeds with a word-impact report, in report order.
REPORTED_FEEDS: tuple[Feed, ...] = (GENERATION, STORAGE, DISPOSAL)
ALL_FEEDS: tuple[Feed, ...] = (GENERATION, STORAGE, DISPOSAL, TRANSPORT)

Classifier = Callable[[], Column]
