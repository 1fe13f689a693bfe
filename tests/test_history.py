import datetime as dt

import pytest

from table_checks import assert_same_rows, data_dir
from wordimpact.plans import history, search

CASES = [(history, "published_total_history"), (history, "declaration_gaps"), (search, "declaration_search")]


@pytest.mark.parametrize("module,name", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, module, name, scale):
    assert_same_rows(getattr(module, name)(spark, data_dir(scale)), getattr(module, f"{name.upper()}_SQL"), scale)


SCHEMA = "iddeclaracao long, cnpjgerador string, anogeracao long, datacadastro timestamp, unidade string, classificacaoresiduo string, quantidadegerada string"


def test_totals_at_each_year_end(spark):
    row = lambda i, year, unit, quantity: (i, "1", 2019, dt.datetime(year, 6, i), unit, "Perigoso", quantity)
    rows = [row(1, 2020, "Tonelada", "1,5"), row(1, 2020, "Tonelada", "1,5"), row(1, 2022, " KILOGRAMAS", "1.000,5"), row(2, 2022, "kilogramas", "n/d"), row(3, 2021, "caixa", "7")]
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in history.total_history(spark.createDataFrame(rows, SCHEMA)).where("unit IS NOT NULL").collect())
    assert got == [(2020, "kg", "Perigoso", 1, 0, 1500.0), (2021, "kg", "Perigoso", 1, 0, 1500.0), (2022, "kg", "Perigoso", 2, 1, 1000.5)]


def test_gaps(spark):
    row = lambda i, company, year: (i, company, year, dt.datetime(2024, 1, 1), None, None, None)
    rows = [row(1, "1.2", 2015), row(2, "12 ", 2015), row(2, "12", 2015), row(3, "12", 2018), row(4, "12", None), row(5, "x", 2010), row(6, "3", 2020), row(7, "4", None)]
    got = sorted(map(tuple, history.missing_years(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [("12", 2016, 2017, 2, False, 2), ("12", 2019, 2020, 2, True, 1)]


def test_search_ranks_rare_words_in_short_texts_first(spark, scratch_dir):
    texts = [(1, "Óleo usado"), (2, "oleo usado em um texto bem mais comprido"), (3, "LÂMPADA usada"), (4, "usado"), (5, "usado"), (6, None), (7, "-")]
    search.write_index(spark.createDataFrame(texts, "iddeclaracao long, text string"), f"{scratch_dir}/index")
    got = search.search(spark, f"{scratch_dir}/index", ["óleo USADO usado", "nada", "lampada"], k=3).orderBy("query", "position").collect()
    assert [(r.query, r.position, r.iddeclaracao) for r in got] == [("lampada", 1, 3), ("óleo USADO usado", 1, 1), ("óleo USADO usado", 2, 2), ("óleo USADO usado", 3, 4)]


def test_words_are_counted_inside_their_text(spark):
    texts = spark.createDataFrame([(["a", "b", "b", "c", "c", "c"],), (["a"],), ([],), (None,)], "words array<string>")
    got = [r.uses and [tuple(u) for u in r.uses] for r in texts.select(search.word_uses(texts.words).alias("uses")).collect()]
    assert got == [[("a", 1), ("b", 2), ("c", 3)], [("a", 1)], None, None]
