"""Totals and profiles over the declaration feeds.

These jobs are grouped aggregations.  Sums and counts are combined on the
map side before the shuffle, so the hot company that holds a large share of
all rows costs one partial row per task.  Distinct counts use Spark's
two-level distinct aggregation, which first shuffles on the distinct value
and so spreads a hot group over many tasks.  Where a Python helper is needed
(Unicode normalization of names) it runs on distinct values after a
pre-aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordimpact.functions.classify import HAZARD_LABELS, physical_state
from wordimpact.functions.names import is_well_formed_company_id, norm_name
from wordimpact.functions.numeric import (
    is_blank,
    is_padded,
    is_unreadable,
    number_format,
    parse_comma_decimal as parse_comma_decimal_value,
)
from wordimpact.functions.timeutil import utc_year
from wordimpact.plans import sqltext as S
from wordimpact.plans.feeds import (
    ALL_FEEDS,
    DISPOSAL,
    GENERATION,
    REPORTED_FEEDS,
    STORAGE,
    TRANSPORT,
    Feed,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _null_safe_share(part, whole):
    return F.try_divide(part.cast("double"), whole.cast("double"))


# ---------------------------------------------------------------- totals


def totals_by_year_class_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """Per dataset, year and class: records, total weight, blank and unreadable counts."""
    parts = []
    for feed in REPORTED_FEEDS:
        df = tables[feed.table]
        parts.append(
            df.select(
                F.lit(feed.dataset).alias("dataset"),
                F.col(feed.year).cast("bigint").alias("year"),
                feed.tipo().alias("tipo"),
                feed.weight().alias("w"),
                is_blank(feed.quantity).cast("int").alias("b"),
                is_unreadable(feed.quantity).cast("int").alias("u"),
            )
        )
    return (
        _union(parts)
        .groupBy("dataset", "year", "tipo")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("w").alias("total"),
            F.sum("b").cast("bigint").alias("blank"),
            F.sum("u").cast("bigint").alias("unreadable"),
        )
    )


def _read_all(spark: SparkSession, data_dir: str, feeds=ALL_FEEDS) -> dict[str, DataFrame]:
    return {f.table: f.read(spark, data_dir) for f in feeds}


def totals_by_year_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared quantity per dataset, year and class, each declaration counted once."""
    return totals_by_year_class_frame(_read_all(spark, data_dir, REPORTED_FEEDS))


TOTALS_BY_YEAR_CLASS_SQL = " UNION ALL ".join(
    f"SELECT '{f.dataset}' AS dataset, CAST({f.year} AS BIGINT) AS year, {S.tipo_sql(f)} AS tipo, "
    f"count(*) AS records, sum({S.weight_sql(f.quantity)}) AS total, "
    f"CAST(sum(CASE WHEN {f.quantity} IS NULL OR {f.quantity} = '' THEN 1 ELSE 0 END) AS BIGINT) AS blank, "
    f"CAST(sum(CASE WHEN {S.unreadable_sql(f.quantity)} THEN 1 ELSE 0 END) AS BIGINT) AS unreadable "
    f"FROM {f.table} GROUP BY ALL"
    for f in REPORTED_FEEDS
)


def company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated quantity per company id, year and class, with declaration counts."""
    df = GENERATION.read(spark, data_dir)
    return df.groupBy("cnpjgerador", "anogeracao", GENERATION.tipo().alias("tipo")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("iddeclaracao").alias("declarations"),
        F.sum(GENERATION.weight()).alias("total"),
    )


COMPANY_TOTALS_SQL = (
    f"SELECT cnpjgerador, anogeracao, {S.tipo_sql(GENERATION)} AS tipo, count(*) AS rows, "
    f"count(DISTINCT iddeclaracao) AS declarations, sum({S.weight_sql('quantidadegerada')}) AS total "
    f"FROM waste_generation GROUP BY ALL"
)


def state_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated quantity, rows and declaring companies per state, year and class."""
    df = GENERATION.read(spark, data_dir)
    return df.groupBy("uf", "anogeracao", GENERATION.tipo().alias("tipo")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("cnpjgerador").alias("companies"),
        F.sum(GENERATION.weight()).alias("total"),
    )


STATE_YEAR_TOTALS_SQL = (
    f"SELECT uf, anogeracao, {S.tipo_sql(GENERATION)} AS tipo, count(*) AS rows, "
    f"count(DISTINCT cnpjgerador) AS companies, sum({S.weight_sql('quantidadegerada')}) AS total "
    f"FROM waste_generation GROUP BY ALL"
)


def waste_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated quantity and companies per waste code, year and class."""
    df = GENERATION.read(spark, data_dir)
    return (
        df.groupBy("codigoresiduo", "anogeracao", GENERATION.tipo().alias("tipo"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("cnpjgerador").alias("companies"),
            F.sum(GENERATION.weight()).alias("total"),
            F.count(F.when(F.col("classificacaoresiduo") == "Perigoso", 1)).alias("declared_hazardous"),
        )
        .select(
            "codigoresiduo",
            "anogeracao",
            "tipo",
            F.coalesce(F.col("codigoresiduo").endswith("(*)"), F.lit(False)).alias("listed_hazardous"),
            "rows",
            "companies",
            "total",
            "declared_hazardous",
        )
    )


WASTE_CODE_TOTALS_SQL = (
    f"SELECT codigoresiduo, anogeracao, {S.tipo_sql(GENERATION)} AS tipo, "
    f"coalesce(ends_with(codigoresiduo, '(*)'), false) AS listed_hazardous, count(*) AS rows, "
    f"count(DISTINCT cnpjgerador) AS companies, sum({S.weight_sql('quantidadegerada')}) AS total, "
    f"count(CASE WHEN classificacaoresiduo = 'Perigoso' THEN 1 END) AS declared_hazardous "
    f"FROM waste_generation GROUP BY codigoresiduo, anogeracao, tipo"
)


def hazardous_share_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of generation declarations marked hazardous, per activity and year."""
    df = GENERATION.read(spark, data_dir)
    h = F.col("classificacaoresiduo")
    agg = df.groupBy("categoriaatividade", "anogeracao").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(h == HAZARD_LABELS[0][0], 1)).alias("hazardous"),
        F.count(F.when(h == HAZARD_LABELS[1][0], 1)).alias("non_hazardous"),
    )
    return agg.select(
        "categoriaatividade",
        "anogeracao",
        "rows",
        "hazardous",
        "non_hazardous",
        (F.col("rows") - F.col("hazardous") - F.col("non_hazardous")).alias("unknown"),
        _null_safe_share(F.col("hazardous"), F.col("hazardous") + F.col("non_hazardous")).alias("share"),
    )


HAZARDOUS_SHARE_BY_ACTIVITY_SQL = (
    "SELECT categoriaatividade, anogeracao, rows, hazardous, non_hazardous, "
    "rows - hazardous - non_hazardous AS unknown, "
    "CASE WHEN hazardous + non_hazardous = 0 THEN NULL ELSE hazardous / (hazardous + non_hazardous) END AS share "
    "FROM (SELECT categoriaatividade, anogeracao, count(*) AS rows, "
    "count(CASE WHEN classificacaoresiduo = 'Perigoso' THEN 1 END) AS hazardous, "
    "count(CASE WHEN classificacaoresiduo = 'Não Perigoso' THEN 1 END) AS non_hazardous "
    "FROM waste_generation GROUP BY ALL)"
)


def disposal_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How disposed quantity splits over disposal methods, per year and class."""
    df = DISPOSAL.read(spark, data_dir)
    agg = df.groupBy("tipodestinacao", "anoDestinacao", DISPOSAL.tipo().alias("tipo")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(DISPOSAL.weight()).alias("total")
    )
    # The window runs over the aggregate, one row per method and group.
    whole = F.sum("total").over(Window.partitionBy("anoDestinacao", "tipo"))
    return agg.withColumn("share", F.when(whole != 0, F.col("total") / whole))


DISPOSAL_METHOD_MIX_SQL = (
    "SELECT *, CASE WHEN sum(total) OVER w = 0 THEN NULL ELSE total / sum(total) OVER w END AS share FROM ("
    f"SELECT tipodestinacao, anoDestinacao, {S.tipo_sql(DISPOSAL)} AS tipo, count(*) AS rows, "
    f"sum({S.weight_sql('quantdestinada')}) AS total FROM waste_disposal GROUP BY ALL) "
    "WINDOW w AS (PARTITION BY anoDestinacao, tipo)"
)


def carrier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transported quantity per route, year and class, with the carriers serving it."""
    df = TRANSPORT.read(spark, data_dir)
    agg = df.groupBy("uforigem", "ufdestino", "anotransporte", TRANSPORT.tipo().alias("tipo")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.countDistinct("cnpjtransportador").alias("carriers"),
        F.sum(TRANSPORT.weight()).alias("total"),
    )
    o, d = F.col("uforigem"), F.col("ufdestino")
    return agg.withColumn("interstate", F.coalesce(o.isNotNull() & d.isNotNull() & (o != d), F.lit(False)))


CARRIER_ROUTES_SQL = (
    f"SELECT uforigem, ufdestino, anotransporte, {S.tipo_sql(TRANSPORT)} AS tipo, count(*) AS shipments, "
    f"count(DISTINCT cnpjtransportador) AS carriers, sum({S.weight_sql('quantidadetransportada')}) AS total, "
    f"coalesce(uforigem IS NOT NULL AND ufdestino IS NOT NULL AND uforigem <> ufdestino, false) AS interstate "
    f"FROM waste_transport GROUP BY uforigem, ufdestino, anotransporte, tipo"
)


def late_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the declared year declarations arrive, per dataset and year."""
    parts = []
    for feed in ALL_FEEDS:
        df = feed.read(spark, data_dir)
        parts.append(
            df.where(F.col(feed.year).isNotNull()).select(
                F.lit(feed.table).alias("dataset"),
                F.col(feed.year).cast("bigint").alias("year"),
                (utc_year("datacadastro").cast("bigint") - F.col(feed.year).cast("bigint")).alias("lag"),
                F.col(feed.id).cast("bigint").alias("id"),
            )
        )
    return (
        _union(parts)
        .groupBy("dataset", "year", "lag")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("declarations"))
    )


LATE_DECLARATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f.table}' AS dataset, CAST({f.year} AS BIGINT) AS year, "
    f"CAST(year(timezone('UTC', datacadastro)) AS BIGINT) - CAST({f.year} AS BIGINT) AS lag, count(*) AS rows, "
    f"count(DISTINCT {f.id}) AS declarations FROM {f.table} WHERE {f.year} IS NOT NULL GROUP BY ALL"
    for f in ALL_FEEDS
)


def _label_columns(feed: Feed) -> list[tuple[str, list[str]]]:
    cols = [("unidade", feed.unit_labels())]
    if feed.hazard is not None:
        cols.append((feed.hazard, [h for h, _ in HAZARD_LABELS]))
    return cols


def unrecognized_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit and hazard labels with their rows, quantity and whether reports know them."""
    parts = []
    for feed in ALL_FEEDS:
        df = feed.read(spark, data_dir)
        cols = _label_columns(feed)
        packed = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(c).alias("value"),
                    F.coalesce(F.col(c).isin(*labels), F.lit(False)).alias("recognized"),
                )
                for c, labels in cols
            ]
        )
        parts.append(
            df.select(F.lit(feed.table).alias("dataset"), feed.weight().alias("w"), F.explode(packed).alias("l"))
            .select("dataset", "l.column", "l.value", "l.recognized", "w")
        )
    return (
        _union(parts)
        .groupBy("dataset", "column", "value", "recognized")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("w").alias("total"))
    )


def _unrecognized_sql() -> str:
    parts = []
    for f in ALL_FEEDS:
        for c, labels in _label_columns(f):
            inlist = ", ".join(S.sql_str(x) for x in labels)
            parts.append(
                f"SELECT '{f.table}' AS dataset, '{c}' AS \"column\", {c} AS value, "
                f"coalesce({c} IN ({inlist}), false) AS recognized, count(*) AS rows, "
                f"sum({S.weight_sql(f.quantity)}) AS total FROM {f.table} GROUP BY {c}"
            )
    return " UNION ALL ".join(parts)


UNRECOGNIZED_LABELS_SQL = _unrecognized_sql()


def parse_comma_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct quantity text of the four feeds read in Brazilian number format."""
    parts = [f.read(spark, data_dir).select(F.col(f.quantity).cast("string").alias("raw")) for f in ALL_FEEDS]
    counts = _union(parts).groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw", parse_comma_decimal_value("raw").alias("value"), "rows")


PARSE_COMMA_DECIMAL_SQL = (
    "WITH q AS ("
    + " UNION ALL ".join(f"SELECT CAST({f.quantity} AS VARCHAR) AS raw FROM {f.table}" for f in ALL_FEEDS)
    + "), c AS (SELECT raw, count(*) AS rows, "
    "replace(replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '.', ''), ',', '.') AS t FROM q GROUP BY raw) "
    "SELECT raw, CASE WHEN regexp_matches(t, '^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$') "
    "THEN CAST(t AS DOUBLE) END AS value, rows FROM c"
)


def quantity_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per number format (and padding) of each feed's quantity column."""
    parts = []
    for feed in ALL_FEEDS:
        df = feed.read(spark, data_dir)
        parts.append(
            df.select(
                F.lit(feed.table).alias("dataset"),
                number_format(feed.quantity).alias("format"),
                is_padded(feed.quantity).alias("padded"),
            )
        )
    return _union(parts).groupBy("dataset", "format", "padded").agg(F.count(F.lit(1)).alias("rows"))


def _format_sql(col: str) -> str:
    t = f"regexp_replace(CAST({col} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN {col} IS NULL THEN 'null' WHEN {t} = '' THEN 'blank' "
        f"WHEN regexp_matches({t}, '^-?[0-9]+$') THEN 'integer' "
        f"WHEN regexp_matches({t}, '^-?[0-9]+[.][0-9]+$') THEN 'decimal_dot' "
        f"WHEN regexp_matches({t}, '^-?[0-9]+([.][0-9]{{3}})*,[0-9]+$') THEN 'comma_decimal' "
        f"WHEN regexp_matches({t}, '^-?[0-9]+([.][0-9]+)?[eE][+-]?[0-9]+$') THEN 'scientific' "
        f"ELSE 'other' END"
    )


QUANTITY_FORMAT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.table}' AS dataset, {_format_sql(f.quantity)} AS format, "
    f"coalesce(CAST({f.quantity} AS VARCHAR) <> regexp_replace(CAST({f.quantity} AS VARCHAR), '^\\s+|\\s+$', '', 'g'), false) AS padded, "
    f"count(*) AS rows FROM {f.table} GROUP BY ALL"
    for f in ALL_FEEDS
)


def company_id_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company ids outside the registry layout, with the rows carrying each."""
    parts = []
    for feed in ALL_FEEDS:
        df = feed.read(spark, data_dir)
        parts.append(
            df.where(~is_well_formed_company_id(feed.company)).select(
                F.lit(feed.table).alias("dataset"), F.col(feed.company).alias("value")
            )
        )
    return _union(parts).groupBy("dataset", "value").agg(F.count(F.lit(1)).alias("rows"))


COMPANY_ID_FORMAT_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{f.table}' AS dataset, {f.company} AS value, count(*) AS rows FROM {f.table} "
    f"WHERE NOT coalesce(regexp_matches({f.company}, '^[0-9]{{2}}[.][0-9]{{3}}[.][0-9]{{3}}/[0-9]{{4}}-[0-9]{{2}}$'), false) "
    f"GROUP BY ALL"
    for f in ALL_FEEDS
)


# ---------------------------------------------------------------- physical balance


def _state_weights(feed: Feed, df: DataFrame, measure: str) -> DataFrame:
    cols = {"generated": F.lit(0.0), "stored": F.lit(0.0), "disposed": F.lit(0.0)}
    cols[measure] = feed.weight()
    return df.select(
        F.col(feed.year).cast("bigint").alias("year"),
        physical_state("unidade").alias("state"),
        *[v.alias(k) for k, v in cols.items()],
    )


def waste_mass_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated, stored-and-forwarded and disposed quantity per year and physical state."""
    parts = [
        _state_weights(GENERATION, GENERATION.read(spark, data_dir), "generated"),
        _state_weights(STORAGE, STORAGE.read(spark, data_dir), "stored"),
        _state_weights(DISPOSAL, DISPOSAL.read(spark, data_dir), "disposed"),
    ]
    agg = _union(parts).groupBy("year", "state").agg(
        F.sum("generated").alias("generated"), F.sum("stored").alias("stored"), F.sum("disposed").alias("disposed")
    )
    return agg.withColumn("gap", F.col("generated") - F.col("disposed"))


WASTE_MASS_BALANCE_SQL = (
    "SELECT year, state, sum(g) AS generated, sum(s) AS stored, sum(d) AS disposed, sum(g) - sum(d) AS gap FROM ("
    f"SELECT CAST(anogeracao AS BIGINT) AS year, {S.state_sql()} AS state, {S.weight_sql('quantidadegerada')} AS g, 0.0 AS s, 0.0 AS d FROM waste_generation "
    f"UNION ALL SELECT CAST(anoDestinacao AS BIGINT), {S.state_sql()}, 0.0, {S.weight_sql('qtdarmazenviadadestfinal')}, 0.0 FROM waste_storage "
    f"UNION ALL SELECT CAST(anoDestinacao AS BIGINT), {S.state_sql()}, 0.0, 0.0, {S.weight_sql('quantdestinada')} FROM waste_disposal"
    ") GROUP BY year, state"
)


# ---------------------------------------------------------------- names


def name_norm_sql(col: str) -> str:
    return f"upper(regexp_replace(regexp_replace(nfc_normalize({col}), '[\\s\\p{{Z}}]+', ' ', 'g'), '^ | $', '', 'g'))"


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each company id's name and one canonical spelling per id."""
    df = GENERATION.read(spark, data_dir)
    # Names repeat heavily; normalize each distinct (id, name) once.
    pairs = df.groupBy("cnpjgerador", "razaosocialgerador").agg(F.count(F.lit(1)).alias("n"))
    normed = pairs.withColumn("norm", norm_name("razaosocialgerador"))
    per_norm = normed.groupBy("cnpjgerador", "norm").agg(
        F.sum("n").alias("n"), F.count("razaosocialgerador").alias("raw_variants")
    )
    return per_norm.groupBy("cnpjgerador").agg(
        F.sum("n").alias("rows"),
        F.sum("raw_variants").alias("raw_variants"),
        F.count("norm").alias("norm_variants"),
        F.min_by("norm", F.when(F.col("norm").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("norm")))).alias(
            "canonical"
        ),
        F.sum(F.when(F.col("norm").isNull(), F.col("n")).otherwise(0)).alias("null_names"),
    ).select(
        "cnpjgerador",
        "rows",
        F.col("raw_variants").cast("bigint").alias("raw_variants"),
        "norm_variants",
        "canonical",
        F.col("null_names").cast("bigint").alias("null_names"),
    )


COMPANY_NAME_VARIANTS_SQL = (
    f"WITH p AS (SELECT cnpjgerador, razaosocialgerador AS name, {name_norm_sql('razaosocialgerador')} AS norm FROM waste_generation), "
    "c AS (SELECT cnpjgerador, norm, count(*) AS n FROM p WHERE norm IS NOT NULL GROUP BY ALL), "
    "best AS (SELECT cnpjgerador, norm AS canonical FROM (SELECT *, row_number() OVER "
    "(PARTITION BY cnpjgerador ORDER BY n DESC, norm ASC) AS r FROM c) WHERE r = 1) "
    "SELECT a.cnpjgerador, a.rows, a.raw_variants, a.norm_variants, best.canonical, a.null_names FROM ("
    "SELECT cnpjgerador, count(*) AS rows, count(DISTINCT name) AS raw_variants, count(DISTINCT norm) AS norm_variants, "
    "count(*) - count(name) AS null_names FROM p GROUP BY cnpjgerador) a LEFT JOIN best USING (cnpjgerador)"
)


def _named_state_weights(feed: Feed, df: DataFrame, name_col: str, side: str) -> DataFrame:
    """Pre-aggregate one side per raw name, year and state, then normalize the names."""
    pre = (
        df.where(F.col(name_col).isNotNull() & F.col(feed.year).isNotNull())
        .groupBy(
            F.col(name_col).alias("raw_name"),
            F.col(feed.year).cast("bigint").alias("year"),
            physical_state("unidade").alias("state"),
        )
        .agg(F.sum(feed.weight()).alias("w"), F.count(F.lit(1)).alias("n"))
    )
    zero, zero_n = F.lit(0.0), F.lit(0).cast("bigint")
    g, d = (F.col("w"), zero) if side == "generated" else (zero, F.col("w"))
    gn, dn = (F.col("n"), zero_n) if side == "generated" else (zero_n, F.col("n"))
    return pre.select(
        norm_name("raw_name").alias("company"),
        "year",
        "state",
        g.alias("generated"),
        d.alias("disposed"),
        gn.alias("generated_rows"),
        dn.alias("disposed_rows"),
    )


def generator_disposal_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated versus disposed-from quantity per normalized producer name, year and state.

    Written as a union and one aggregation instead of a full outer join:
    one shuffle, and a hot producer is combined on the map side.
    """
    gen = _named_state_weights(GENERATION, GENERATION.read(spark, data_dir), "razaosocialgerador", "generated")
    dis = _named_state_weights(DISPOSAL, DISPOSAL.read(spark, data_dir), "razaoSocialGeradorResiduo", "disposed")
    agg = gen.unionByName(dis).groupBy("company", "year", "state").agg(
        F.sum("generated").alias("generated"),
        F.sum("disposed").alias("disposed"),
        F.sum("generated_rows").alias("generated_rows"),
        F.sum("disposed_rows").alias("disposed_rows"),
    )
    return agg.withColumn("matched", (F.col("generated_rows") > 0) & (F.col("disposed_rows") > 0))


GENERATOR_DISPOSAL_MATCH_SQL = (
    "SELECT company, year, state, sum(g) AS generated, sum(d) AS disposed, CAST(sum(gn) AS BIGINT) AS generated_rows, "
    "CAST(sum(dn) AS BIGINT) AS disposed_rows, sum(gn) > 0 AND sum(dn) > 0 AS matched FROM ("
    f"SELECT {name_norm_sql('razaosocialgerador')} AS company, CAST(anogeracao AS BIGINT) AS year, {S.state_sql()} AS state, "
    f"{S.weight_sql('quantidadegerada')} AS g, 0.0 AS d, 1 AS gn, 0 AS dn FROM waste_generation "
    "WHERE razaosocialgerador IS NOT NULL AND anogeracao IS NOT NULL UNION ALL "
    f"SELECT {name_norm_sql('razaoSocialGeradorResiduo')}, CAST(anoDestinacao AS BIGINT), {S.state_sql()}, "
    f"0.0, {S.weight_sql('quantdestinada')}, 0, 1 FROM waste_disposal "
    "WHERE razaoSocialGeradorResiduo IS NOT NULL AND anoDestinacao IS NOT NULL) GROUP BY company, year, state"
)


def storage_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity each storage operator forwarded to each destination, per year and class."""
    df = STORAGE.read(spark, data_dir)
    pre = df.groupBy(
        "cnpjarmazenador",
        F.col("razsocempresaarmazdest").alias("dest_raw"),
        F.col("razaosocialempgeradoraresiduo").alias("producer_raw"),
        F.col("anoDestinacao").cast("bigint").alias("anoDestinacao"),
        STORAGE.tipo().alias("tipo"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(STORAGE.weight()).alias("w"))
    normed = pre.select(
        "cnpjarmazenador",
        norm_name("dest_raw").alias("destination"),
        norm_name("producer_raw").alias("producer"),
        "anoDestinacao",
        "tipo",
        "n",
        "w",
    )
    return normed.groupBy("cnpjarmazenador", "destination", "anoDestinacao", "tipo").agg(
        F.sum("n").alias("rows"), F.countDistinct("producer").alias("producers"), F.sum("w").alias("total")
    )


STORAGE_FORWARDING_SQL = (
    f"SELECT cnpjarmazenador, {name_norm_sql('razsocempresaarmazdest')} AS destination, "
    f"CAST(anoDestinacao AS BIGINT) AS anoDestinacao, {S.tipo_sql(STORAGE)} AS tipo, count(*) AS rows, "
    f"count(DISTINCT {name_norm_sql('razaosocialempgeradoraresiduo')}) AS producers, "
    f"sum({S.weight_sql('qtdarmazenviadadestfinal')}) AS total FROM waste_storage GROUP BY ALL"
)
