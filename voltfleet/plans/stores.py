"""Maintenance stores and purchasing: stock movements, procurement lead times
and cost per root work order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Movement kinds of inventory use lines.
ISSUE, RETURN, RESERVE = "ISSUE", "RETURN", "RESERVE"


def stock_movements(lines: DataFrame) -> DataFrame:
    """Per warehouse, item and day: issued, returned and reserved quantity,
    net quantity and net cost.  Returns negate quantity and line cost;
    reservations wait for material and move no stock.

    Input: warehouse, item, day, kind, quantity, unit_cost.
    """
    qty = (F.when(F.col("kind") == RETURN, -F.col("quantity")).when(F.col("kind") == ISSUE, F.col("quantity"))
           .otherwise(F.lit(0.0)))
    return lines.groupBy("warehouse", "item", "day").agg(
        F.sum(F.when(F.col("kind") == ISSUE, F.col("quantity"))).alias("issued_qty"),
        F.sum(F.when(F.col("kind") == RETURN, F.col("quantity"))).alias("returned_qty"),
        F.sum(F.when(F.col("kind") == RESERVE, F.col("quantity"))).alias("reserved_qty"),
        F.sum(qty).alias("net_qty"),
        F.sum((qty * F.col("unit_cost")).cast("decimal(38,4)")).cast("double").alias("net_cost"),
        F.count(F.lit(1)).alias("lines"))


def procurement(lines: DataFrame) -> DataFrame:
    """Per item: purchase lines, quantities and the days between request,
    order and receipt; receipts after the due date are late.

    Input: item, vendor, request_date, order_date, due_date, receipt_date, quantity.
    """
    l = (lines.withColumn("request_to_order", F.datediff("order_date", "request_date"))
         .withColumn("order_to_receipt", F.datediff("receipt_date", "order_date"))
         .withColumn("days_late", F.greatest(F.datediff("receipt_date", "due_date"), F.lit(0))))
    return l.groupBy("item").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("vendor").alias("vendors"),
        F.sum("quantity").alias("ordered_qty"),
        F.sum(F.when(F.col("receipt_date").isNotNull(), F.col("quantity"))).alias("received_qty"),
        F.avg("request_to_order").alias("avg_request_to_order_days"),
        F.avg("order_to_receipt").alias("avg_order_to_receipt_days"),
        F.max("order_to_receipt").alias("max_order_to_receipt_days"),
        F.count_if(F.col("days_late") > 0).alias("late_receipts"))


def root_orders(orders: DataFrame) -> DataFrame:
    """Map every work order to its root by following parent links to their end.

    Each self join doubles the path length covered and the joins repeat until
    no link changes, so hierarchies may be of any depth.  A parent that is not
    itself an order is a root; orders that are each other's parents raise an
    error.

    Input: wo, parent.  Output: wo, root.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    links = orders.select("wo", F.coalesce("parent", "wo").alias("up")).distinct().checkpoint()
    parents = links.filter(F.col("up") != F.col("wo"))
    most = max(1, parents.count()).bit_length() + 1
    for _ in range(most):
        nxt = links.select(F.col("wo").alias("_up"), F.col("up").alias("_upup"))
        step = (links.join(nxt, links["up"] == nxt["_up"], "left")
                .select("wo", F.coalesce("_upup", "up").alias("up"),
                        (F.coalesce("_upup", "up") != F.col("up")).alias("moved")).checkpoint())
        links = step.select("wo", "up")
        if not step.filter("moved").limit(1).count():
            break
    else:
        raise ValueError("work orders are each other's parents")
    if links.filter(F.col("wo") == F.col("up")).join(parents.select("wo"), "wo", "left_semi").limit(1).count():
        raise ValueError("work orders are each other's parents")
    return links.withColumnRenamed("up", "root")


def work_costs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Service, material and labour cost per root work order, with the root's
    approval date.  Input: orders (wo, parent, approved), lines (wo, kind, cost)."""
    roots = root_orders(orders)
    money = F.col("cost").cast("decimal(38,4)")

    def total(kind: str | None = None) -> F.Column:
        c = money if kind is None else F.when(F.col("kind") == kind, money)
        return F.sum(c).cast("double")

    per_root = (lines.join(roots, "wo").groupBy("root").agg(
        total("service").alias("service_cost"), total("material").alias("material_cost"),
        total("labour").alias("labour_cost"), total().alias("total_cost"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("wo").alias("orders")))
    approvals = orders.select(F.col("wo").alias("root"), F.col("approved").alias("root_approved"))
    return per_root.join(approvals, "root", "left")


def inventory_position(movements: DataFrame, purchases: DataFrame, as_of) -> DataFrame:
    """Per item and warehouse as of a date: received, issued, returned and
    reserved quantity, stock on hand, average unit cost, stock value and the
    quantity still on open purchase lines.  Each side is aggregated to one
    row per item and warehouse before the (full outer) joins.

    movements: warehouse, item, day, kind, quantity, unit_cost.
    purchases: item, warehouse, receipt_date, quantity.
    """
    cutoff = F.lit(as_of)
    m = (movements.filter(F.col("day") <= cutoff).groupBy("item", "warehouse").agg(
        F.sum(F.when(F.col("kind") == ISSUE, F.col("quantity"))).alias("issued_qty"),
        F.sum(F.when(F.col("kind") == RETURN, F.col("quantity"))).alias("returned_qty"),
        F.sum(F.when(F.col("kind") == RESERVE, F.col("quantity"))).alias("reserved_qty"),
        F.avg("unit_cost").alias("unit_cost")))
    received = F.col("receipt_date").isNotNull() & (F.col("receipt_date") <= cutoff)
    p = purchases.groupBy("item", "warehouse").agg(
        F.sum(F.when(received, F.col("quantity"))).alias("received_qty"),
        F.sum(F.when(~received | F.col("receipt_date").isNull(), F.col("quantity"))).alias("open_po_qty"))
    j = p.join(m, ["item", "warehouse"], "full")
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    on_hand = z("received_qty") - z("issued_qty") + z("returned_qty")
    return j.select("item", "warehouse", "received_qty", "issued_qty", "returned_qty", "reserved_qty",
                    on_hand.alias("on_hand"), (on_hand - z("reserved_qty")).alias("available"), "unit_cost",
                    (on_hand * F.col("unit_cost")).alias("stock_value"), z("open_po_qty").alias("open_po_qty"))
