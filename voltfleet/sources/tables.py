"""Declared schemas of the raw feeds and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps types stable
across landed files and lets the Parquet reader prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POSITION = _schema(("latitud", _S), ("longitud", _S))

SCHEMAS: dict[str, T.StructType] = {
    "telemetry_frames": _schema(
        ("idVehiculo", _S), ("idRuta", _S), ("fechaHoraLecturaDato", _S),
        ("fechaHoraEnvioDato", _S), ("localizacionVehiculo", POSITION),
        ("archivo", _S), ("codigoEvento", _S), ("codigoAlarma", _S),
        ("nivelAlarma", _S), ("codigoComportamientoAnomalo", _I),
        ("aceleracionVehiculo", _D), ("velocidadVehiculo", _D),
        ("estadoDesgasteFrenos", _D), ("estimacionOcupacionAbordo", _I),
        ("estimacionOcupacionBajan", _I), ("estimacionOcupacionSuben", _I)),
    "bus_activity": _schema(
        ("Fecha", _DATE), ("CodigoBus", _S), ("NumeroBus", _L),
        ("HoraLlegada", _TS), ("HoraReferencia", _TS), ("Linea", _S),
        ("SentidoRuta", _S), ("Descripcion", _S), ("Conductor", _S),
        ("NombreConductor", _S), ("ViajeLinea", _I), ("AccionRegulacion", _S)),
    "fleet": _schema(
        ("idVehiculo", _L), ("CodigoBus", _S), ("Placa", _S),
        ("ModuloSerial", _S), ("TipoBus", _S), ("CapacidadKWh", _I),
        ("IdEmpresa", _I), ("Empresa", _S), ("FechaEntrada", _DATE),
        ("Estado", _S)),
    "charge_sessions": _schema(
        ("TransactionId", _L), ("ModuleId", _S), ("VehicleInfo", _S),
        ("StartAt", _TS), ("EndAt", _TS), ("InitialSoCPercent", _I),
        ("EndSoCPercent", _I), ("EnergyDeliveredKWh", _I)),
    "charger_faults": _schema(
        ("Id", _S), ("ErrorTimestamp", _TS), ("ChargeboxAlias", _S),
        ("ConnectorId", _L), ("TransactionId", _S), ("ErrorDescription", _S),
        ("ErrorAlarm", _S), ("ErrorSource", _S), ("VendorErrorCode", _I)),
    "charging_polls": _schema(
        ("idVehiculo", _L), ("FechaActual", _TS), ("Dispensador", _S),
        ("Bahia", _S), ("estado", _S), ("SOCActual", _I), ("SOCObjetivo", _I),
        ("kilometrosOdometro", _L)),
    "odometer_readings": _schema(
        ("AssetNum", _S), ("MeterName", _S), ("ReadingDate", _TS),
        ("Reading", _D), ("Delta", _D)),
    "dispatch_cases": _schema(
        ("IdFaseV", _L), ("Etapa", _S), ("FechaViaje", _DATE),
        ("OperadorProgramado", _S), ("Vehiculo", _S), ("KmProgramado", _D),
        ("KmDefinitivo", _D), ("Cumplimiento", _S), ("DespachoInicial", _I),
        ("EvalPuntualidad", _S)),
    "breakdown_cases": _schema(
        ("IdDpv", _L), ("Etapa", _S), ("Estado", _S), ("FInicioDp", _DATE),
        ("FCierreDp", _DATE), ("Empresa", _S), ("Vehiculo", _S),
        ("FInmovilizacion", _TS), ("DescripcionDeLaNovedad", _S)),
    "safety_cases": _schema(
        ("IdIsv", _L), ("Estado", _S), ("Operador", _S), ("Vehiculo", _S),
        ("GravedadEvento", _S), ("FechaReporte", _TS)),
    "conduct_cases": _schema(
        ("IdIco", _L), ("Etapa", _S), ("Estado", _S), ("Empresa", _S),
        ("Vehiculo", _S), ("TipoNovedad", _S), ("FechaNovedad", _TS),
        ("Puntos", _I), ("Descripcion", _S)),
    "outages": _schema(
        ("IssueId", _L), ("VehiclePlate", _S), ("DateCreated", _TS),
        ("IssueDateClosed", _TS), ("IssueTypeDet", _S), ("SystemName", _S)),
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S),
        ("value", _D), ("props", _S)),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
        ("o_totalprice", _D), ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L),
        ("l_linenumber", _I), ("l_quantity", _D), ("l_extendedprice", _D),
        ("l_discount", _D), ("l_tax", _D), ("l_returnflag", _S),
        ("l_linestatus", _S), ("l_shipdate", _TS)),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I),
        ("c_acctbal", _D), ("c_mktsegment", _S)),
}

# The operator's own feeds, in load order.
WAREHOUSE_FEEDS = [
    "telemetry_frames", "bus_activity", "fleet", "charge_sessions",
    "charger_faults", "charging_polls", "odometer_readings", "dispatch_cases",
    "breakdown_cases", "safety_cases", "conduct_cases", "outages",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).fleet`` reads ``root/fleet.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def feed(records: DataFrame, name: str) -> DataFrame:
    """The records of one small feed of the landing table, each key once."""
    return records.filter(F.col("Fuente") == name).dropDuplicates(["Clave"]).select(f"{name}.*")
