import pytest

from table_checks import assert_same_rows, data_dir
from wordimpact.plans import declarations as D

CASES = [
    ("totals_by_year_class", "TOTALS_BY_YEAR_CLASS_SQL"),
    ("company_totals", "COMPANY_TOTALS_SQL"),
    ("state_year_totals", "STATE_YEAR_TOTALS_SQL"),
    ("waste_code_totals", "WASTE_CODE_TOTALS_SQL"),
    ("hazardous_share_by_activity", "HAZARDOUS_SHARE_BY_ACTIVITY_SQL"),
    ("disposal_method_mix", "DISPOSAL_METHOD_MIX_SQL"),
    ("carrier_routes", "CARRIER_ROUTES_SQL"),
    ("late_declarations", "LATE_DECLARATIONS_SQL"),
    ("unrecognized_labels", "UNRECOGNIZED_LABELS_SQL"),
    ("parse_comma_decimal", "PARSE_COMMA_DECIMAL_SQL"),
    ("quantity_format_profile", "QUANTITY_FORMAT_PROFILE_SQL"),
    ("company_id_format_check", "COMPANY_ID_FORMAT_CHECK_SQL"),
    ("waste_mass_balance", "WASTE_MASS_BALANCE_SQL"),
    ("company_name_variants", "COMPANY_NAME_VARIANTS_SQL"),
    ("generator_disposal_match", "GENERATOR_DISPOSAL_MATCH_SQL"),
    ("storage_forwarding", "STORAGE_FORWARDING_SQL"),
]


@pytest.mark.parametrize("name,sql_name", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql_name, scale):
    assert_same_rows(getattr(D, name)(spark, data_dir(scale)), getattr(D, sql_name), scale)


def test_comma_decimal_examples(spark):
    from wordimpact.functions.numeric import parse_comma_decimal

    rows = [("1.234,56",), ("1.234",), ("2.5",), ("-0,5",), ("",), ("abc",), ("1,2,3",), ("NaN",), (" 7 ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "q string").select(parse_comma_decimal("q")).collect()]
    assert got == [1234.56, 1234.0, 25.0, -0.5, None, None, None, None, 7.0, None]
