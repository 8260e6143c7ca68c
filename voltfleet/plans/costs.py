"""Energy cost: hourly tiered contract cost and substation meter consumption."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio, tier_split
from ..functions.text import company_id
from ..functions.time import trunc_hour
from ..operators.windows import previous_row, time_bucket
from ..sources.tables import Tables, feed
from .energy import vehicle_efficiency_job


@dataclass(frozen=True)
class Tariff:
    """Energy contract terms: two capped tiers at indexed prices, spot beyond."""
    caps: tuple[float, float] = (4_000.0, 5_300.0)
    prices: tuple[float, float] = (320.0, 340.0)
    price_discount: float = 10.0
    producer_price: float = 150.0
    spot: float = 400.0
    activation: float = 900.0
    scarcity: float = 700.0


# Producer-price index base values of the contract's yearly rules.
BASE_2022, BASE_2023, BASE_LATER, CAP_FACTOR = 147.65, 176.17, 128.63, 1.155


def price_index(year: Column, p: Column) -> Column:
    """Contract price index for a year from the monthly producer price ``p``."""
    b = F.lit(BASE_2022 / BASE_LATER)
    idx = (F.when(year == 2022, b * F.least(F.lit(CAP_FACTOR), p / BASE_2022))
           .when(year == 2023, b * F.least(F.lit(CAP_FACTOR), F.lit(BASE_2023 / BASE_2022)) * p / BASE_2023)
           .otherwise(p / BASE_LATER))
    return F.round(idx, 9)


def hourly_energy_cost(meter: DataFrame, tariff: Tariff = Tariff(), keys: tuple[str, ...] = (),
                       producer_price: Column | None = None) -> DataFrame:
    """Split hourly kWh (columns hour_ts, kwh, plus any ``keys`` such as the
    company of the meter) into tiers and price each tier, row by row.

    ``producer_price`` gives each hour's price instead of the tariff's."""
    t1, t2, over = tier_split("kwh", list(tariff.caps))
    idx = price_index(F.year("hour_ts"), F.lit(tariff.producer_price) if producer_price is None else producer_price)
    over_price = F.lit(tariff.scarcity if tariff.spot > tariff.activation else tariff.spot)
    d = (meter.withColumn("tier1", t1).withColumn("tier2", t2).withColumn("overflow", over)
         .withColumn("index", idx))
    d = (d.withColumn("cost1", (tariff.prices[0] - tariff.price_discount) * F.col("index") * F.col("tier1"))
         .withColumn("cost2", (tariff.prices[1] - tariff.price_discount) * F.col("index") * F.col("tier2"))
         .withColumn("overflow_cost", F.col("overflow") * over_price))
    return d.select(*keys, "hour_ts", F.col("kwh").cast("double").alias("kwh"), "tier1", "tier2", "overflow",
                    "index", "cost1", "cost2", "overflow_cost",
                    (F.col("cost1") + F.col("cost2") + F.col("overflow_cost")).alias("total"))


def substation_consumption(readings: DataFrame, max_step: float = 1.5, scale: float = 1000.0,
                           bucket_seconds: int | None = 3600) -> DataFrame:
    """Hourly consumption from cumulative register readings (meter, ts, seq, reading).

    Deltas are taken within a meter and calendar day in time order; steps
    beyond ``max_step`` either way are treated as implausible and ignored.
    Readings without a meter id give no delta.
    """
    r = readings.withColumn("day", F.to_date("ts"))
    bucket = time_bucket("ts", bucket_seconds) if bucket_seconds else None
    p = previous_row(r, ["meter", "day"], ["ts", "seq"], ["reading"], "_prev", bucket=bucket)
    d = p.withColumn("delta", F.col("reading") - F.col("_prev.reading"))
    kept = d.filter(F.col("delta").between(-max_step, max_step))
    return (kept.groupBy("meter", trunc_hour("ts").alias("hour_ts"))
            .agg((F.sum("delta") * scale).alias("kwh"), F.count(F.lit(1)).alias("deltas")))


# Fixed monthly charge per company, and the share of the office bill a company carries.
FIXED_CHARGE = {233: 161_403.0, 231: 139_021.0}
OFFICE_SHARE = {231: 0.2}
OFFICES, ACTIVE, REACTIVE = "OFICINAS", "kWhD", "kVarhR"


def _total(kwh: str) -> Column:
    """Energy summed as decimals, so that a bill does not depend on the order of its readings."""
    return F.sum(F.col(kwh).cast("decimal(20,4)")).cast("double")


def monthly_energy_bill(meter: DataFrame, rates: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Monthly electricity bill per company from its hourly meters (``energy_meter``) and the published ``energy_rates``.

    Active energy costs its tiered hourly price, 10 x the month's highest
    index and four regulated rates per kWh; reactive energy costs the
    distribution rate x the month's multiplier.  Added are the company's share
    of the offices' bill, which is priced at that company's rates, and its
    fixed charge.  The last published producer price holds until the next.
    """
    price = F.last("Ipp", ignorenulls=True).over(Window.partitionBy("company_id").orderBy("month"))
    published = rates.select(F.col("Mes").alias("month"), company_id("Empresa").alias("company_id"), "D", "M", "Ipp",
                             (F.col("Transmision") + F.col("D") + F.col("Pr") + F.col("R")).alias("_rates")).withColumn("_price", price)
    payer = F.coalesce(company_id("Empresa"), F.lit(next(iter(OFFICE_SHARE))))
    used = (meter.filter(F.col("Kwhr").isNotNull()).withColumn("office", F.upper(F.trim("Empresa")) == OFFICES)
            .filter(F.col("office") | company_id("Empresa").isNotNull())
            .groupBy(F.trunc("Fecha", "month").alias("month"), payer.alias("company_id"), "office", "Variable",
                     F.timestamp_add("HOUR", F.col("Hora"), F.col("Fecha").cast("timestamp_ntz")).alias("hour_ts"))
            .agg(F.sum("Kwhr").alias("kwh")))
    keys = ["month", "company_id"]
    hourly = hourly_energy_cost(used.filter(F.col("Variable") == ACTIVE).join(published, keys, "left"), tariff,
                                (*keys, "office", "_price"), F.col("_price"))
    active = (hourly.groupBy(*keys, "office").agg(_total("kwh").alias("kwh"), F.sum("total").alias("energy_cost"), F.max("index").alias("max_index"))
              .join(published, keys, "left")
              .withColumns({"index_charge": 10.0 * F.col("max_index") * F.col("kwh"), "regulated_cost": F.col("_rates") * F.col("kwh")})
              .withColumn("bus_cost", F.col("energy_cost") + F.col("index_charge") + F.col("regulated_cost")))
    reactive = used.filter((F.col("Variable") == REACTIVE) & ~F.col("office")).groupBy(*keys).agg(_total("kwh").alias("_kvarh"))
    share = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in OFFICE_SHARE.items() for x in pair]), "company_id"), F.lit(0.0))
    fixed = F.try_element_at(F.create_map(*[F.lit(x) for pair in FIXED_CHARGE.items() for x in pair]), "company_id")
    offices = active.filter("office").select(*keys, F.col("bus_cost").alias("_office_cost"))
    bill = active.filter(~F.col("office")).join(reactive, keys, "left").join(offices, keys, "left")
    return (bill.withColumns({"reactive_cost": F.coalesce(F.col("_kvarh") * F.col("D") * F.col("M"), F.lit(0.0)),
                              "office_share": share * F.coalesce("_office_cost", F.lit(0.0)), "fixed_charge": fixed})
            .select(*keys, "kwh", "energy_cost", "max_index", "index_charge", "regulated_cost", "bus_cost", "reactive_cost", "office_share",
                    "fixed_charge", (F.col("bus_cost") + F.col("reactive_cost") + F.col("office_share") + F.col("fixed_charge")).alias("total")))


def bus_energy_cost(efficiency: DataFrame, odometer: DataFrame, fleet: DataFrame, bill: DataFrame) -> DataFrame:
    """Each company's monthly bill shared among its buses by the energy they charged, and what that makes per km."""
    energy = efficiency.groupBy("bus_id", F.trunc("day", "month").alias("month")).agg(F.sum("energy_kwh").alias("energy_kwh"))
    buses = fleet.select(F.col("idVehiculo").alias("bus_id"), F.col("CodigoBus").alias("AssetNum"), F.col("Empresa").alias("company"),
                         F.col("IdEmpresa").alias("company_id"))
    km = (odometer.filter(F.col("MeterName") == "ODOMETRO").dropDuplicates(["AssetNum", "ReadingDate"]).join(buses, "AssetNum")
          .groupBy("bus_id", F.trunc("ReadingDate", "month").alias("month")).agg(F.sum("Delta").alias("km")))
    rows = energy.join(buses, "bus_id")
    of_company = rows.groupBy("company_id", "month").agg(F.sum("energy_kwh").alias("_all"))
    rows = (rows.join(of_company, ["company_id", "month"]).join(bill.select("company_id", "month", "total"), ["company_id", "month"], "left")
            .join(km, ["bus_id", "month"], "left").withColumn("cost", ratio(F.col("total") * F.col("energy_kwh"), "_all")))
    return rows.select("bus_id", "month", "company", "energy_kwh", "km", "cost", ratio("cost", "km").alias("cost_per_km"))


def monthly_energy_bill_job(spark: SparkSession, root: str) -> DataFrame:
    records = Tables(spark, root).feed_records
    return monthly_energy_bill(feed(records, "energy_meter"), feed(records, "energy_rates"))


def bus_energy_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bus_energy_cost(vehicle_efficiency_job(spark, root), t.odometer_readings, t.fleet, monthly_energy_bill_job(spark, root))
