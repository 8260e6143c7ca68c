"""Service deviations against reference SQL."""

import datetime as dt

from voltfleet.plans import deviations
from voltfleet.plans.reference_sql import reference_sql
from voltfleet.sources.tables import Tables


def test_incidents_follow_the_main_line_of_their_bus(spark, root):
    day = dt.date(2024, 1, 5)
    timeline = spark.createDataFrame([("b", day, "10", None), ("b", day, "10", None), ("b", day, "20", "Expresado")],
                                     "bus_code string, day date, line string, regulatory_action string")
    log = [(1, day, "Ausentismo", "b", "SI"), (1, day, "Ausentismo", "b", "SI"), (2, day, "Accidentalidad", None, "SI"),
           (3, day, "Infracciones", "b", "NO"), (4, day, "Cambio de turno", "b", "SI")]
    incidents = spark.createDataFrame(log, "IdNovedad long, Fecha date, TipoNovedad string, Vehiculo string, Procede string")
    none = Tables(spark, root).dispatch_cases.limit(0)
    got = {r.line: (r.expressed, r.absences, r.infractions, r.accidents, r.dispatches)
           for r in deviations.service_deviations(none, timeline, incidents).collect()}
    assert got == {"10": (0, 1, 0, 0, 0), "20": (1, 0, 0, 0, 0), None: (0, 0, 0, 1, 0)}
