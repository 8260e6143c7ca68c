"""Workshop facts on small made-up rows and on the landed tables."""

import datetime as dt

import pytest

from voltfleet.plans import stores, workshop

DAY = dt.datetime(2024, 1, 10)


def test_order_roots_of_a_deep_chain(spark):
    orders = spark.createDataFrame([(i, i - 1 if i > 1 else None) for i in range(1, 14)] + [(50, 49)], "wo long, parent long")
    roots = {r.wo: r.root for r in stores.root_orders(orders).collect()}
    assert roots == {**{i: 1 for i in range(1, 14)}, 50: 49}


@pytest.mark.parametrize("length", [2, 3])
def test_order_parents_in_a_circle_raise(spark, length):
    orders = spark.createDataFrame([(i, i % length + 1) for i in range(1, length + 1)], "wo long, parent long")
    with pytest.raises(ValueError):
        stores.root_orders(orders)


def test_tasks_inherit_from_their_order(spark):
    orders = spark.createDataFrame(
        [(1, None, "ORDENTRABAJO", "CLOSE", "B1", "CM", "Motor", " a  b ", 500.0, DAY, DAY, DAY),
         (2, 1, "ACTIVIDAD", "CLOSE", "B1", "PM", "Otro", "task", 0.0, None, DAY, DAY),
         (3, 9, "ACTIVIDAD", "OPEN", "B2", "PM", "Frenos", "unknown parent", 7.0, None, DAY, DAY)],
        "WoNum long, Parent long, WoClass string, Status string, AssetNum string, WorkType string, DescriptionClass string,"
        "DescriptionOt string, LectOdom double, FechaLectodom timestamp_ntz, ReportDate timestamp_ntz, StatusDate timestamp_ntz")
    readings = spark.createDataFrame([("B1", "ODOMETRO", DAY - dt.timedelta(days=40), 480.0), ("B1", "ODOMETRO", DAY + dt.timedelta(days=1), 510.0)],
                                     "AssetNum string, MeterName string, ReadingDate timestamp_ntz, Reading double")
    fleet = spark.createDataFrame([("B1", 231)], "CodigoBus string, IdEmpresa int")
    rows = {r.order_id: r for r in workshop.work_orders(orders.union(orders), readings, fleet).collect()}
    assert [(r.work_type, r.work_class, r.odometer, r.odometer_at_opening, r.company_id) for r in (rows[1], rows[2], rows[3])] == [
        ("CM", "Motor", 500.0, 480.0, 231), ("CM", "Motor", 500.0, 480.0, 231), ("PM", "Frenos", 7.0, None, None)]
    assert rows[1].description == "a b" and len(rows) == 3


def test_tire_stints(spark):
    moves = spark.createDataFrame(
        [(i, "T1", axle, 0, DAY + dt.timedelta(days=i), float(km), float(km), float(km) / 1000)
         for i, (axle, km) in enumerate([("Direccional", 0), ("Direccional", 4000), ("Tracción", 6000), ("Traccion", 9000)])],
        "IdMovimiento long, Codigo string, TipoEje string, Vida int, Fecha timestamp_ntz, KmVida double, KmTotal double, MmVida double")
    tires = spark.createDataFrame([("T1", 18.0, 3.0)], "Codigo string, ProfOriginal double, ProfMinima double")
    scrap = spark.createDataFrame([], "Codigo string, FechaDescarte date, Motivo string")
    rows = workshop.tire_durability(tires, moves, scrap).orderBy("stint").collect()
    assert [(r.axle, r.km, r.projected_km) for r in rows] == [("Direccional", 4000.0, None), ("Traccion", 5000.0, 15000.0)]


def test_stint_after_one_without_readings(spark):
    moves = spark.createDataFrame(
        [(i, "T1", axle, 0, DAY + dt.timedelta(days=i), km, km, km)
         for i, (axle, km) in enumerate([("Direccional", 100.0), ("Tracción", None), ("Direccional", 300.0)])],
        "IdMovimiento long, Codigo string, TipoEje string, Vida int, Fecha timestamp_ntz, KmVida double, KmTotal double, MmVida double")
    tires = spark.createDataFrame([("T1", 18.0, 3.0)], "Codigo string, ProfOriginal double, ProfMinima double")
    scrap = spark.createDataFrame([], "Codigo string, FechaDescarte date, Motivo string")
    assert [r.km for r in workshop.tire_durability(tires, moves, scrap).orderBy("stint").collect()] == [100.0, None, 200.0]


def test_tire_lives_and_first_position(spark):
    tires = spark.createDataFrame([("T1", "295", "En uso", "2, 0,1", 18.0, 3.0, 1.0)],
                                  "Codigo string, Dimension string, Estado string, HistoricoVidas string, ProfOriginal double, "
                                  "ProfMinima double, Precio double")
    moves = spark.createDataFrame([("T1", DAY, 1, "AAA111", "Montaje", 4, None, "Tracción", 2, 1.0, 1.0, 9.0, 100.0)],
                                  "Codigo string, Fecha timestamp_ntz, IdMovimiento long, Placa string, TipoInspeccion string, PosicionInicial int, "
                                  "PosicionFinal int, TipoEje string, Vida int, KmVida double, KmTotal double, ProfMasBaja double, Presion double")
    scrap = spark.createDataFrame([], "Codigo string, FechaDescarte date, Motivo string")
    fleet = spark.createDataFrame([("AAA111", "B1")], "Placa string, CodigoBus string")
    row = workshop.tire_facts(tires, moves, scrap, fleet).first()
    assert (row.lives, row.wheel, row.bus_code) == (2, 4, "B1")


def test_jobs_keep_every_record(spark, root):
    assert workshop.work_orders_job(spark, root).count() == spark.read.parquet(f"{root}/maintenance_orders.parquet").select("WoNum").distinct().count()
    records = spark.read.parquet(f"{root}/feed_records.parquet")
    tires = workshop.tire_facts_job(spark, root)
    assert tires.count() == tires.select("tire").distinct().count() == workshop.feed(records, "tires").count()
    assert workshop.oil_analysis_job(spark, root).count() == 24 * workshop.feed(records, "oil_samples").count()
    assert workshop.tire_durability_job(spark, root).filter("km < 0").count() == 0
