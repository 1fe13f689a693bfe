"""Plain-SQL spellings of the report rules, for cross-checking the Spark plans.

The jobs run on Spark's DataFrame API.  The same rules written as portable
SQL (runs on DuckDB over the same tables) give an independent statement of
what each job returns; the tests compare both.  The SQL guards every cast
with a pattern, because engines disagree on what text a float cast accepts;
the pattern states the accepted forms: optional sign, digits with an
optional dot, optional exponent, optional ``d``/``f`` suffix, and NaN or
infinity spelled out.
"""

from __future__ import annotations

from wordimpact.functions.classify import HAZARD_LABELS, PLAIN_UNIT_CLASSES, SYMBOL_UNIT_CLASSES
from wordimpact.functions.text import WORD_ALPHABET

_WS = "' ' || chr(9) || chr(10) || chr(13)"


def sql_str(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def trimmed(col: str) -> str:
    return f"trim(CAST({col} AS VARCHAR), {_WS})"


def weight_sql(col: str) -> str:
    """Quantity as a 32-bit-rounded weight; blank or unreadable weighs 0."""
    t = trimmed(col)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$') "
        f"THEN CAST(CAST(regexp_replace({t}, '[dDfF]$', '') AS FLOAT) AS DOUBLE) "
        f"WHEN lower({t}) = 'nan' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN lower({t}) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN lower({t}) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) "
        f"ELSE 0.0 END)"
    )


def readable_sql(col: str) -> str:
    """Quantity that reads as a number other than NaN."""
    t = trimmed(col)
    return (
        f"(regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$') "
        f"OR lower({t}) IN ('inf', '+inf', 'infinity', '+infinity', '-inf', '-infinity'))"
    )


def unreadable_sql(col: str) -> str:
    """Filled-in quantity that does not read as a number."""
    t = trimmed(col)
    return (
        f"({col} IS NOT NULL AND CAST({col} AS VARCHAR) <> '' AND NOT ({readable_sql(col)} OR lower({t}) = 'nan'))"
    )


def tipo_sql(feed) -> str:
    """Class of a row, as the feed's report derives it."""
    if feed.hazard is None:
        arms = " ".join(f"WHEN unidade = {sql_str(u)} THEN {sql_str(c)}" for u, c in SYMBOL_UNIT_CLASSES)
    else:
        arms = " ".join(
            f"WHEN unidade = {sql_str(u)} AND {feed.hazard} = {sql_str(h)} THEN {sql_str(c + ' ' + s)}"
            for u, c in PLAIN_UNIT_CLASSES
            for h, s in HAZARD_LABELS
        )
    return f"(CASE {arms} ELSE 'Outro' END)"


def state_sql(col: str = "unidade") -> str:
    return (
        f"(CASE WHEN {col} IN ('Litro', 'Litro (L)') THEN 'Líquido' "
        f"WHEN {col} IN ('kilogramas', 'kilogramas (kg)') THEN 'Sólido' ELSE 'Outro' END)"
    )


def tokens_sql(col: str) -> str:
    """Raw tokens: clean, lower-case, split on single spaces."""
    return f"string_split(lower(regexp_replace({col}, '[^{WORD_ALPHABET}]', ' ', 'g')), ' ')"


KEPT_WORD_SQL = "(word <> '' AND NOT regexp_matches(word, '^[0-9]+([,.][0-9]+)?$'))"


def prepared_sql(feed) -> str:
    """One row per record: year, class, weight and the text fields."""
    fields = ", ".join(feed.fields)
    return (
        f"SELECT CAST({feed.year} AS BIGINT) AS y, {tipo_sql(feed)} AS tipo, "
        f"{weight_sql(feed.quantity)} AS w, {fields} FROM {feed.table}"
    )


def occurrences_sql(feed) -> str:
    """One row per kept token occurrence: (f, y, tipo, w, word)."""
    parts = [
        f"SELECT {i} AS f, y, tipo, w, unnest({tokens_sql(c)}) AS word FROM prepared WHERE {c} IS NOT NULL"
        for i, c in enumerate(feed.fields)
    ]
    body = " UNION ALL ".join(parts)
    return f"SELECT * FROM ({body}) WHERE {KEPT_WORD_SQL}"


def word_impact_sql(feed, merge_null_years: bool = False) -> str:
    measures = ", ".join(
        f"SUM(CASE WHEN f = {i} THEN w ELSE 0.0 END) AS {c}" for i, c in enumerate(feed.fields)
    )
    split = "" if merge_null_years else ", CASE WHEN y IS NULL THEN f END"
    return (
        f"WITH prepared AS ({prepared_sql(feed)}), occ AS ({occurrences_sql(feed)}) "
        f"SELECT word, y AS {feed.year}, tipo, {measures} FROM occ GROUP BY word, y, tipo{split}"
    )
