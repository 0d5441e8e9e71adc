"""Hand-worked cases for the study's mapping rules (inputs not listed are NULL)."""

import pytest
from pyspark.sql import functions as F

from cohortsync.functions import scalar as S
from cohortsync.operators.crosswalk import derive_columns, rules_in_order
from cohortsync.plans.study import study_crosswalk

SOURCE = (
    "demographic_marital_status_combo int, veteran int, ms_diabetes_insulindep int, demographic_gender string, "
    "demographic_race int, BIRTHYR int, BIRTHMO int, MOCARECN int, MOCARECC int, MOCARECR int, "
    "FHS01ETPR int, FHS01ETSEC int, LANGEASIEST int, OTH1LANG string, ENGPRS int, SPANPRS int, OTH1PRS int, "
    "LANGSPAN string, LANGENG string"
)

CASES = [
    ({"demographic_marital_status_combo": 2}, "demographic_marital_status_combo", "Widowed"),
    ({"demographic_marital_status_combo": 7}, "demographic_marital_status_combo", "Unknown"),
    ({}, "demographic_marital_status_combo", None),
    ({"veteran": 0}, "veteran", "Unknown"),
    ({"ms_diabetes_insulindep": 2}, "ms_diabetes_insulindep", "Unknown"),
    ({"demographic_gender": "2:5"}, "demographic_gender", "2"),
    ({"demographic_gender": ":5"}, "demographic_gender", None),
    ({"demographic_race": 3}, "demographic_race", ["3"]),
    ({}, "demographic_race", None),
    ({"BIRTHYR": 1931, "BIRTHMO": 6}, "dob", "1931-06-01"),
    ({"BIRTHYR": 1931}, "dob", None),
    ({"MOCARECN": 2, "MOCARECC": 1, "MOCARECR": 1}, "moca_mis", 9),
    ({"MOCARECN": 2, "MOCARECC": 88, "MOCARECR": 1}, "moca_mis", 183),
    ({"MOCARECN": 2, "MOCARECC": 1, "MOCARECR": 88}, "moca_mis", None),
    ({"MOCARECN": 2, "MOCARECR": 1}, "moca_mis", None),
    ({"FHS01ETPR": 0, "FHS01ETSEC": 1}, "ms_famhxad", "Yes"),
    ({"FHS01ETPR": 9, "FHS01ETSEC": 0}, "ms_famhxad", "No"),
    ({}, "ms_famhxad", "Unknown"),
    ({"LANGEASIEST": 2, "OTH1LANG": "Welsh"}, "demographic_language_1", "Spanish"),
    ({"LANGEASIEST": 3, "OTH1LANG": "Welsh"}, "demographic_language_1", "Welsh"),
    ({"OTH1LANG": "Welsh"}, "demographic_language_1", "Welsh"),
    ({"LANGEASIEST": 7, "OTH1LANG": "Welsh"}, "demographic_language_1", "Unknown"),
    ({"LANGEASIEST": 2, "ENGPRS": 3, "SPANPRS": 7}, "demographic_language_1_degree", "Like Native"),
    ({"LANGEASIEST": 1, "ENGPRS": 8}, "demographic_language_1_degree", None),
    ({"LANGEASIEST": 1, "LANGSPAN": "s", "LANGENG": "e"}, "demographic_language_2", "s"),
    ({"LANGEASIEST": 3, "LANGSPAN": "s", "LANGENG": "e"}, "demographic_language_2", "e"),
    ({"LANGEASIEST": 1, "SPANPRS": 5}, "demographic_language_2_degree", None),
    ({"LANGEASIEST": 2, "ENGPRS": 5}, "demographic_language_2_degree", "Good"),
    ({"LANGEASIEST": 3, "LANGSPAN": "s", "OTH1LANG": "Welsh"}, "demographic_language_3", "s"),
    ({"LANGEASIEST": 7, "OTH1LANG": "Welsh"}, "demographic_language_3", None),
    ({"LANGEASIEST": 7, "OTH1PRS": 3}, "demographic_language_3_degree", "Fair"),
    ({"LANGEASIEST": 3, "SPANPRS": 3}, "demographic_language_3_degree", None),
]


@pytest.fixture(scope="module")
def derived(spark):
    names = [c.split()[0] for c in SOURCE.split(", ")]
    rows = [tuple(inputs.get(n) for n in names) for inputs, _, _ in CASES]
    df = spark.createDataFrame(rows, SOURCE).withColumn("case_no", F.monotonically_increasing_id())
    rules = rules_in_order(study_crosswalk())
    for target, _ in rules:
        if target not in df.columns:
            df = df.withColumn(target, F.lit(None).cast("int"))
    out = derive_columns(df, rules)
    return out.orderBy("case_no").collect()


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule_case(derived, i):
    _, column, expected = CASES[i]
    value = derived[i][column]
    if column == "dob" and value is not None:
        value = value.isoformat()
    assert value == expected


def test_visit_ordinal_is_numeric(spark):
    df = spark.createDataFrame([("y9",), ("y10",), ("y03",), (None,)], "v string")
    assert [r[0] for r in df.select(S.visit_ordinal("v")).collect()] == [9, 10, 3, None]


def test_visit_ordinal_strict_and_lenient(spark):
    df = spark.createDataFrame([("bl",)], "v string")
    with pytest.raises(Exception):
        df.select(S.visit_ordinal("v")).collect()
    assert df.select(S.visit_ordinal("v", strict=False)).collect()[0][0] is None


def test_parse_date_formats(spark):
    import datetime as dt

    # Made-up visit dates covering each accepted format and the century pivot.
    values = ["2019-07-24", "7/24/2019", "7/24/19", "7/24/70", "2019-07-24 00:00:00", "-4", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(S.parse_date("v")).collect()]
    want = [dt.date(2019, 7, 24)] * 3 + [dt.date(1970, 7, 24), dt.date(2019, 7, 24), None, None, None]
    assert got == want
    with pytest.raises(Exception):
        spark.createDataFrame([(" 7/24/19",)], "v string").select(S.parse_date("v")).collect()


def test_text_to_int_rejects_junk(spark):
    ok = spark.createDataFrame([("12",), ("",), (None,)], "v string")
    assert [r[0] for r in ok.select(S.text_to_int("v")).collect()] == [12, None, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("1.5",)], "v string").select(S.text_to_int("v")).collect()


def test_truncate_code_toward_zero(spark):
    df = spark.createDataFrame([(0.5,), (2.0,), (-1.5,), (None,)], "v double")
    assert [r[0] for r in df.select(S.truncate_code("v")).collect()] == [0, 2, -1, None]


def test_selector_functions_match_the_language_rules(spark):
    from cohortsync.functions import codes

    df = spark.createDataFrame(
        [(1, "s", "e", 5, 6), (3, "s", "e", 5, 6), (1, None, "e", 5, 6), (7, "s", "e", 5, 6)],
        "sel int, span string, eng string, spanprs int, engprs int",
    )
    second = S.pick_by_selector("sel", [([1], "span", None), ([2, 3], "eng", None)])
    degree = S.decode_by_selector(
        "sel",
        [([1], "spanprs", F.col("span").isNotNull()), ([2, 3], "engprs", None)],
        codes.LANGUAGE_PROFICIENCY_MAP,
    )
    got = [(r.a, r.b) for r in df.select(second.alias("a"), degree.alias("b")).collect()]
    assert got == [("s", "Good"), ("e", "Very Good"), (None, None), (None, None)]


def test_layers_keep_the_order_of_dependent_rules(spark):
    from cohortsync.operators.crosswalk import derive_columns, layers

    rules = [("a", "b + 1"), ("b", "c * 2"), ("d", "a + b"), ("c", "0"), ("e", "c + d"), ("e", "e + 1"), ("f", "10")]
    assert len(layers(rules)) < len(rules)
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    one_by_one = df
    for target, rule in rules:
        one_by_one = one_by_one.selectExpr(*[c for c in one_by_one.columns if c != target], f"{rule} AS {target}")
    got = derive_columns(df, rules, constants={})
    assert got.columns == ["a", "b", "c", "d", "e", "f"]
    assert got.first().asDict() == one_by_one.first().asDict()
