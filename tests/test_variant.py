from pyspark.sql import functions as F

from airlake.functions.variant import (
    json_decimal,
    json_double,
    json_epoch_timestamp,
    json_integer,
    json_present,
    json_string,
    parse_json_strict,
)


def _parse(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "line string").select(
        "line", parse_json_strict(F.col("line")).alias("v")
    )


def test_strict_parse_rejects_trailing_content_and_truncation(spark):
    texts = ['{"a":1}', '{"a":1} {"b":2}', '{"a":', "123", "[1,2]", "1,2", '{"a":1}]', '{"a":1}] [1', '{"a":1}, 0]', ' "s" ']
    rows = _parse(spark, *texts).collect()
    valid = {r.line: r.v is not None for r in rows}
    assert valid == {
        '{"a":1}': True,
        '{"a":1} {"b":2}': False,
        '{"a":': False,
        "123": True,
        "[1,2]": True,
        "1,2": False,
        '{"a":1}]': False,
        '{"a":1}] [1': False,
        '{"a":1}, 0]': False,
        ' "s" ': True,
    }


def test_integers_round_half_away_from_zero_from_numbers_and_strings(spark):
    doc = '{"a":2.5,"b":-122.7,"c":"39.6","d":"0420","e":null,"g":"N/A","h":-2.5}'
    v = _parse(spark, doc).select("v")
    row = v.select(*[json_integer(F.col("v"), k).alias(k) for k in "abcdefgh"]).first()
    assert row.asDict() == {"a": 3, "b": -123, "c": 40, "d": 420, "e": None, "f": None, "g": None, "h": -3}


def test_strings_keep_case_and_spaces(spark):
    v = _parse(spark, '{"ident":"N2TEST  ","hex":"a00002","n":null}').select("v")
    row = v.select(json_string(F.col("v"), "ident"), json_string(F.col("v"), "hex"), json_string(F.col("v"), "n")).first()
    assert tuple(row) == ("N2TEST  ", "a00002", None)


def test_epoch_seconds_as_utc_wall_clock(spark):
    v = _parse(spark, '{"t":"1638835200","u":1615939200.5,"w":null}').select("v")
    row = v.select(*[json_epoch_timestamp(F.col("v"), k).alias(k) for k in "tuw"]).first()
    assert str(row.t) == "2021-12-07 00:00:00"
    assert str(row.u) == "2021-03-17 00:00:00.500000"
    assert row.w is None


def test_epoch_conversion_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        v = _parse(spark, '{"t":1638835200}').select("v")
        assert str(v.select(json_epoch_timestamp(F.col("v"), "t")).first()[0]) == "2021-12-07 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_decimals_round_and_flag_misfits(spark):
    v = _parse(spark, '{"q":123456,"p":"1.2345675","r":null}').select("v")
    row = v.select(
        json_decimal(F.col("v"), "q", 5, 0).alias("q"),
        json_present(F.col("v"), "q").alias("q_present"),
        json_decimal(F.col("v"), "p", 38, 6).alias("p"),
        json_present(F.col("v"), "r").alias("r_present"),
        json_present(F.col("v"), "missing").alias("m_present"),
        json_double(F.col("v"), "p").alias("d"),
    ).first()
    assert row.q is None and row.q_present
    assert str(row.p) == "1.234568"
    assert not row.r_present and not row.m_present
    assert abs(row.d - 1.2345675) < 1e-12


def test_a_number_is_read_from_its_document_once():
    v = F.col("v")
    for column in (json_integer(v, "a"), json_double(v, "a"), json_decimal(v, "a", 5, 1)):
        assert str(column).count("variant_get") == 1
