import math

import pytest

from table_checks import assert_same_rows, data_dir
from wordimpact.plans import reports
from wordimpact.plans.feeds import GENERATION, STORAGE

GEN_SCHEMA = (
    "quantidadegerada string, anogeracao bigint, unidade string, classificacaoresiduo string, "
    "detalhe string, tiporesiduo string, categoriaatividade string, razaosocialgerador string"
)

# Hand-made declarations, each pinning one rule of the report.
GEN_ROWS = [
    ("10", 2020, "Litro", "Perigoso", "Óleo, óleo usado", "Óleo 130201", "Química", "Alfa S/A"),
    ("2.5", 2020, "Litro", "Perigoso", "usado", None, "", "Alfa Química"),
    ("", 2020, "kilogramas", "Não Perigoso", "Papel nº 1,5", None, None, None),
    ("1.234,56", 2021, "Unidade", "Perigoso", "Pilha 9V", None, None, None),
    ("7", 2021, "Litro (L)", "Perigoso", "Lodo", "lodo", None, None),
    ("-4", 2021, "Litro", None, "lodo", None, None, None),
    ("3", None, "kilogramas", "Perigoso", "Borra", "borra", None, None),
    ("16777217", 2022, "Unidade", "Não Perigoso", "Pneu", None, None, None),
    (None, 2022, "Litro", "Não Perigoso", "Água 90°", None, None, None),
    ("5", 2022, None, None, "123", "-", "", None),
]

GEN_EXPECTED = [
    ("óleo", 2020, "Líquido Perigoso", 20.0, 10.0, 0.0, 0.0),
    ("usado", 2020, "Líquido Perigoso", 12.5, 0.0, 0.0, 0.0),
    ("química", 2020, "Líquido Perigoso", 0.0, 0.0, 10.0, 2.5),
    ("alfa", 2020, "Líquido Perigoso", 0.0, 0.0, 0.0, 12.5),
    ("s", 2020, "Líquido Perigoso", 0.0, 0.0, 0.0, 10.0),
    ("a", 2020, "Líquido Perigoso", 0.0, 0.0, 0.0, 10.0),
    ("papel", 2020, "Sólido Não Perigoso", 0.0, 0.0, 0.0, 0.0),
    ("nº", 2020, "Sólido Não Perigoso", 0.0, 0.0, 0.0, 0.0),
    ("pilha", 2021, "Outro Perigoso", 0.0, 0.0, 0.0, 0.0),
    ("9v", 2021, "Outro Perigoso", 0.0, 0.0, 0.0, 0.0),
    ("lodo", 2021, "Outro", 3.0, 7.0, 0.0, 0.0),
    ("borra", None, "Sólido Perigoso", 3.0, 0.0, 0.0, 0.0),
    ("borra", None, "Sólido Perigoso", 0.0, 3.0, 0.0, 0.0),
    ("pneu", 2022, "Outro Não Perigoso", 16777216.0, 0.0, 0.0, 0.0),
    ("água", 2022, "Líquido Não Perigoso", 0.0, 0.0, 0.0, 0.0),
    ("90°", 2022, "Líquido Não Perigoso", 0.0, 0.0, 0.0, 0.0),
]

STORE_SCHEMA = (
    "qtdarmazenviadadestfinal string, anoDestinacao bigint, unidade string, razsocempresaarmazdest string, "
    "razaosocialempgeradoraresiduo string, razaosocialarmazenador string, descresiduo string"
)
STORE_ROWS = [
    ("4", 2019, "Litro (L)", "Beta Ltda.", "Gama Ltda", "Beta", "Solvente"),
    ("1.5", 2019, "kilogramas (kg)", "Beta", None, None, "Sucata (ferro)"),
    ("2", 2019, "Unidade (UN)", None, None, None, "Lâmpada"),
    ("6", 2019, "Litro", None, None, None, "LÂMPADA 2ª"),
]
STORE_EXPECTED = [
    ("beta", 2019, "Líquido", 4.0, 0.0, 4.0, 0.0),
    ("ltda", 2019, "Líquido", 4.0, 4.0, 0.0, 0.0),
    ("gama", 2019, "Líquido", 0.0, 4.0, 0.0, 0.0),
    ("solvente", 2019, "Líquido", 0.0, 0.0, 0.0, 4.0),
    ("beta", 2019, "Sólido", 1.5, 0.0, 0.0, 0.0),
    ("sucata", 2019, "Sólido", 0.0, 0.0, 0.0, 1.5),
    ("ferro", 2019, "Sólido", 0.0, 0.0, 0.0, 1.5),
    ("lâmpada", 2019, "Outro", 0.0, 0.0, 0.0, 8.0),
]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("dedupe", [True, False])
def test_generator_golden_case(spark, dedupe):
    df = spark.createDataFrame(GEN_ROWS, GEN_SCHEMA)
    got = reports.feed_report(df, GENERATION, dedupe_texts=dedupe).collect()
    assert _sorted(tuple(r) for r in got) == _sorted(GEN_EXPECTED)


def test_storage_golden_case(spark):
    df = spark.createDataFrame(STORE_ROWS, STORE_SCHEMA)
    got = reports.feed_report(df, STORAGE).collect()
    assert _sorted(tuple(r) for r in got) == _sorted(STORE_EXPECTED)


def test_report_schema(spark):
    df = reports.generator_report(spark, data_dir("sf0.001"))
    assert df.columns == [
        "word", "anogeracao", "tipo", "detalhe", "tiporesiduo", "categoriaatividade", "razaosocialgerador"
    ]
    assert dict(df.dtypes)["anogeracao"] == "bigint"
    assert all(dict(df.dtypes)[c] == "double" for c in GENERATION.fields)


def test_merged_null_years_law(spark):
    """Summing the split NULL-year rows per word and class gives the merged row."""
    df = spark.createDataFrame(GEN_ROWS, GEN_SCHEMA)
    merged = reports.feed_report(df, GENERATION, merge_null_years=True)
    rows = {(r.word, r.anogeracao, r.tipo): r for r in merged.collect()}
    assert rows[("borra", None, "Sólido Perigoso")][3:] == (3.0, 3.0, 0.0, 0.0)
    assert len(rows) == len(GEN_EXPECTED) - 1


@pytest.mark.parametrize(
    "name,sql_name",
    [
        ("generator_report", "GENERATOR_REPORT_SQL"),
        ("storage_report", "STORAGE_REPORT_SQL"),
        ("disposal_report", "DISPOSAL_REPORT_SQL"),
        ("carrier_report", "CARRIER_REPORT_SQL"),
        ("generator_report_merged_null_years", "GENERATOR_REPORT_MERGED_NULL_YEARS_SQL"),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_sql(spark, name, sql_name, scale):
    df = getattr(reports, name)(spark, data_dir(scale))
    assert_same_rows(df, getattr(reports, sql_name), scale)


def test_nan_quantity_propagates(spark):
    rows = [("NaN", 2020, "Litro", "Perigoso", "óleo", None, None, None)]
    got = reports.feed_report(spark.createDataFrame(rows, GEN_SCHEMA), GENERATION).collect()
    assert len(got) == 1 and math.isnan(got[0].detalhe) and got[0].tiporesiduo == 0.0


@pytest.mark.parametrize("scale", ["odd"])
def test_report_equals_per_field_totals_joined(spark, scale):
    from wordimpact.operators.impact import full_outer_merge, weighted_word_sum
    from wordimpact.plans.reports import generator_report

    prepared = GENERATION.prepared(GENERATION.read(spark, data_dir(scale)))
    keys = ["word", GENERATION.year, "tipo"]
    per_field = [weighted_word_sum(prepared, f, keys[1:], "_weight") for f in GENERATION.fields]
    joined = full_outer_merge(per_field, keys, list(GENERATION.fields))
    report = generator_report(spark, data_dir(scale))
    def rows(df):
        return sorted((tuple(r) for r in df.select(*joined.columns).collect()), key=lambda r: tuple(str(x) for x in r[:3]) + tuple(r[3:]))

    a, b = rows(joined), rows(report)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        for u, v in zip(x[3:], y[3:]):
            assert (math.isnan(u) and math.isnan(v)) or math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6), (x, y)
