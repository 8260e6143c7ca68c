"""Column functions and reshaping operators on small invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltfleet.functions import parse
from voltfleet.functions.numeric import tier_split
from voltfleet.operators import reshape
from voltfleet.operators.loads import CheckFailed, conform, require_complete
from voltfleet.sources.files import read_xml_records


def col(spark, values, ddl="x string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_split_code_and_canonicalize(spark):
    df = col(spark, ["K-23-A", "T11", None])
    assert [r[0] for r in df.select(parse.split_code("x", "-", 2)).collect()] == ["23", None, None]
    rules = [(r"siniestro|choque", "Accidente"), (r"^prev", "Preventivo")]
    df = col(spark, ["Siniestro vial", "preventivo", "Correctivo", None])
    assert [r[0] for r in df.select(parse.canonicalize("x", rules)).collect()] == \
        ["Accidente", "Preventivo", "Correctivo", None]


def test_normalize_address_whole_words(spark):
    df = col(spark, ["cl 45 # 12-30, apto 201", "Calle 3 Kr 7", "  "])
    got = [r[0] for r in df.select(parse.normalize_address("x", city="BOGOTA")).collect()]
    assert got == ["CALLE 45 12-30, BOGOTA", "CALLE 3 CARRERA 7, BOGOTA", None]


def test_parse_number_styles(spark):
    df = col(spark, ["1,234.5 km", "ID 0042", "abc", None, "-7"])
    assert [r[0] for r in df.select(parse.parse_number("x")).collect()] == [1234.5, 42.0, None, None, -7.0]
    df = col(spark, ["1.234,5", "12,0"])
    assert [r[0] for r in df.select(parse.parse_number("x", decimal_comma=True)).collect()] == [1234.5, 12.0]


def test_concat_key_and_band_and_int_list(spark):
    df = spark.createDataFrame([(231, 7, "05")], "a int, b int, c string")
    assert df.select(parse.concat_key("a", "b", "c")).first()[0] == 231705
    df = col(spark, [59.9, 60.0, 95.0, None], "x double")
    labels = [r[0] for r in df.select(parse.band("x", [0, 60, 70, 80, 90], list("EDCBA"))).collect()]
    assert labels == ["E", "D", "A", None]
    df = col(spark, ["1, 15,", "", None, "3,x,4"])
    assert [r[0] for r in df.select(parse.int_list("x")).collect()] == [[1, 15], [], [], [3, 4]]


def test_dates_in_many_formats(spark):
    df = col(spark, ["05/03/2024", "2024-03-05", "20240305", "202403", "45356", "x"])
    got = [r[0] for r in df.select(parse.parse_date_any("x")).collect()]
    assert got[:4] == [dt.date(2024, 3, 5)] * 3 + [dt.date(2024, 3, 1)]
    assert got[4] == dt.date(2024, 3, 5) and got[5] is None
    df = col(spark, ["15 de marzo de 2024 3:05 p. m.", "1 ene 2024 12:30 a.m.", "sin fecha"])
    got = [r[0] for r in df.select(parse.parse_spanish_datetime("x")).collect()]
    assert got == [dt.datetime(2024, 3, 15, 15, 5), dt.datetime(2024, 1, 1, 0, 30), None]


def test_nested_field(spark):
    df = col(spark, ['{"pos": {"lat": "4.6", "lon": ""}}', None])
    got = df.select(parse.nested_field("x", "$.pos.lat"), parse.nested_field("x", "$.pos.lon")).collect()
    assert [tuple(r) for r in got] == [("4.6", None), (None, None)]


def test_tiers_sum_to_quantity(spark):
    df = col(spark, [10_000.0, 3_000.0, 0.0, -5.0, 12_345.6], "kwh double")
    for r in df.select("kwh", *tier_split("kwh", [4000, 5300])).collect():
        assert abs(r[1] + r[2] + r[3] - r[0]) < 1e-9
    assert df.select(*tier_split("kwh", [4000, 5300])).first() == (4000.0, 5300.0, 700.0)


def test_clean_names_and_empty_columns(spark):
    df = spark.createDataFrame([(1, None, "a")], "`﻿Fecha de Creación ` int, `vacía` string, `Nº placa` string")
    assert reshape.clean_names(df).columns == ["FechaDeCreacion", "Vacia", "NoPlaca"]
    assert reshape.drop_empty_columns(reshape.clean_names(df)).columns == ["FechaDeCreacion", "NoPlaca"]


def test_inherit_from_parent(spark):
    df = spark.createDataFrame([(1, None, 500.0, "A"), (2, 1, None, None), (3, 1, 0.0, "B"), (4, 9, None, None)],
                               "wo long, parent long, odometer double, cls string")
    got = {r.wo: (r.odometer, r.cls) for r in
           reshape.inherit_from_parent(df, "wo", "parent", ["odometer", "cls"], zero_is_null=["odometer"]).collect()}
    assert got == {1: (500.0, "A"), 2: (500.0, "A"), 3: (500.0, "B"), 4: (None, None)}


def test_prefix_hierarchy_and_union_distinct(spark):
    accounts = col(spark, ["510506", "41", None], "code string")
    names = spark.createDataFrame([("5", "Gastos"), ("51", "Operacionales"), ("5105", "Personal"), ("4", "Ingresos")],
                                  "code string, name string")
    got = {r.code: (r.level1_name, r.level2_name, r.level3_name)
           for r in reshape.prefix_hierarchy(accounts, "code", names, [1, 2, 4]).collect()}
    assert got == {"510506": ("Gastos", "Operacionales", "Personal"), "41": ("Ingresos", None, None),
                   None: (None, None, None)}
    a = spark.createDataFrame([(1, "x"), (2, "y")], "company int, name string")
    b = spark.createDataFrame([(10, "x"), (20, "z")], "company int, name string")
    u = reshape.union_distinct([a, b], [None, {10: 1, 20: 3}], "company")
    assert sorted(tuple(r) for r in u.collect()) == [(1, "x"), (2, "y"), (3, "z")]


def test_date_ranges(spark):
    got = [tuple(r) for r in reshape.date_ranges(spark, dt.date(2024, 1, 1), dt.date(2024, 5, 15), "two_months")
           .orderBy("range_start").collect()]
    assert got == [(dt.date(2024, 1, 1), dt.date(2024, 2, 29)), (dt.date(2024, 3, 1), dt.date(2024, 4, 30)),
                   (dt.date(2024, 5, 1), dt.date(2024, 5, 15))]
    assert reshape.date_ranges(spark, dt.date(2024, 1, 3), dt.date(2024, 1, 2)).count() == 0


def test_conform_and_require_complete(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DateType()),
                           T.StructField("c", T.StringType())])
    df = spark.createDataFrame([("12", "x")], "a string, c string")
    r = conform(df, schema, {"b": F.lit("2024-01-06")}).first()
    assert (r.a, r.b, r.c) == (12, dt.date(2024, 1, 6), "x")
    with pytest.raises(CheckFailed):
        require_complete(spark.createDataFrame([(None,)], "a int"), ["a"])
    with pytest.raises(CheckFailed):
        require_complete(spark.createDataFrame([], "a int"), ["a"])
    assert require_complete(spark.createDataFrame([(1,)], "a int"), ["a"]).count() == 1


def test_read_xml_records(spark, tmp_path):
    # Made-up SOAP bodies for the test, the last one cut off on purpose.
    (tmp_path / "a.xml").write_text(
        "<Envelope><Body><r><Id>1</Id><Name> A &amp; É</Name></r><r><Id>2</Id><Name> </Name></r>"
        "<r><Id>x</Id><Name>B</Name><Real><Km>7</Km><Day>soon</Day></Real></r></Body></Envelope>")
    (tmp_path / "b.xml").write_text("<Envelope><Body><r><Id>3</Id><Name>C")
    schema = T.StructType([T.StructField("Id", T.LongType()), T.StructField("Name", T.StringType()),
                           T.StructField("Real", T.StructType([T.StructField("Km", T.IntegerType()), T.StructField("Day", T.DateType())]))])
    got = read_xml_records(spark, str(tmp_path), "r", schema)
    assert got.columns == ["Id", "Name", "Km", "Day", "damaged", "raw"]
    whole = [tuple(r)[:4] for r in got.filter("not damaged").collect()]
    assert sorted(whole, key=str) == [(1, " A & É", None, None), (2, None, None, None)]
    damaged = {r.Name: r for r in got.filter("damaged").collect()}
    assert (damaged["B"].Id, damaged["B"].Km, damaged["B"].Day) == (None, 7, None) and "<Day>soon</Day>" in damaged["B"].raw
    assert len(damaged) == 2 and "<Id>3</Id>" in next(r.raw for name, r in damaged.items() if name != "B")


def test_flatten_records_keeps_parents(spark):
    # Made-up charger payload for the test: two units, one without chargers.
    rows = [("U1", [("C1", [(1, "Available"), (2, "Charging")]), ("C2", [])]), ("U2", [])]
    df = spark.createDataFrame(rows, "unit string, chargers array<struct<name string, "
                                     "connectors array<struct<id int, status string>>>>")
    flat = reshape.flatten_records(df, ["chargers", "connectors"], keep=["unit"])
    assert flat.columns == ["unit", "chargers_name", "connectors_id", "connectors_status"]
    assert sorted(tuple(r) for r in flat.collect()) == sorted([
        ("U1", "C1", 1, "Available"), ("U1", "C1", 2, "Charging"), ("U1", "C2", None, None),
        ("U2", None, None, None)])


def test_enrich_from_cache_lists_missing(spark):
    df = spark.createDataFrame([(1, "CALLE 1"), (2, "CALLE 2"), (3, None), (4, "CALLE 2")], "e int, addr string")
    cache = spark.createDataFrame([("CALLE 1", 4.6, -74.1)], "addr string, lat double, lon double")
    enriched, todo = reshape.enrich_from_cache(df, cache, "addr", ["lat", "lon"])
    assert enriched.count() == 4 and enriched.filter("lat IS NOT NULL").count() == 1
    assert [r.addr for r in todo.collect()] == ["CALLE 2"]


def test_transpose_series_and_number_rows(spark):
    rep = spark.createDataFrame([("IPP", 150.0, None), ("TRM", 3900.0, 3950.0)],
                                "label string, `2024-01` double, `2024-02` double")
    got = sorted(tuple(r) for r in reshape.transpose_series(rep, "label", ["2024-01", "2024-02"]).collect())
    assert got == [("IPP", dt.date(2024, 1, 1), 150.0), ("IPP", dt.date(2024, 2, 1), None),
                   ("TRM", dt.date(2024, 1, 1), 3900.0), ("TRM", dt.date(2024, 2, 1), 3950.0)]
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1)], "k int, v int")
    labels = {(r.k, r.v): r.position for r in reshape.number_rows(df, ["k"], ["v"]).collect()}
    assert labels == {(1, 1): "first", (1, 2): "middle", (1, 3): "last", (2, 1): "only"}
