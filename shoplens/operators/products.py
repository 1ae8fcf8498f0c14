"""Product, category and promotion analyses.

Product rankings with cumulative shares (Pareto, ABC) use the distributed
running sum of ``global_positions``; per-category and per-level aggregates
are partial before their shuffle, so the best-selling product, which sits on
about a tenth of all lines, never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import count_if, gross, net, pct
from shoplens.functions.stats import global_positions
from shoplens.operators.base import TRAIN_END, distinct_lines, distinct_orders
from shoplens.operators.timeseries import dense_months_by_key

SIZES = ("S", "M", "L", "XL")


def catalog_margins(products: DataFrame) -> DataFrame:
    """Per segment: products, mean price, mean cost and mean unit margin % (null margin for price 0)."""
    m = F.lit(100.0) * F.try_divide(F.col("price") - F.col("cogs"), F.col("price"))
    return products.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_products"), F.avg("price").alias("mean_price"), F.avg("cogs").alias("mean_cogs"),
        F.avg(m).alias("mean_margin_pct"))


def revenue_by_product_dim(dl: DataFrame) -> DataFrame:
    """Delivered revenue, units, orders, mean price, profit, share and margin per category and segment."""
    long = dl.select("order_id", "quantity", "unit_price", "gross", "profit", F.explode(F.array(
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        F.struct(F.lit("segment").alias("dimension"), F.col("segment").alias("value")),
    )).alias("k")).select("k.dimension", "k.value", "order_id", "quantity", "unit_price", "gross", "profit")
    g = long.groupBy("dimension", "value").agg(
        F.sum("gross").alias("revenue"), F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("order_id").alias("n_orders"), F.avg("unit_price").alias("mean_unit_price"),
        F.sum("profit").alias("profit"))
    return g.select("dimension", "value", "revenue", "units", "n_orders", "mean_unit_price", "profit",
                    pct("revenue", F.sum("revenue").over(Window.partitionBy("dimension"))).alias("share_pct"),
                    pct("profit", "revenue").alias("margin_pct"))


def category_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per category over all orders: net revenue, units, mean line margin %, distinct products, share."""
    l = distinct_lines(lines).join(products.select("product_id", "category", F.col("cogs").alias("_c")), "product_id")
    item_rev = net()
    item_profit = item_rev - F.col("quantity") * F.col("_c")
    g = l.groupBy("category").agg(
        F.sum(item_rev).alias("net_revenue"), F.sum("quantity").cast("long").alias("units"),
        F.avg(F.when(item_rev != 0, F.lit(100.0) * item_profit / item_rev)).alias("mean_line_margin_pct"),
        F.countDistinct("product_id").alias("n_products"))
    return g.withColumn("share_pct", pct("net_revenue", F.sum("net_revenue").over(Window.partitionBy())))


def top_category_trend(dl: DataFrame, n: int = 5) -> DataFrame:
    """Monthly delivered revenue of the n largest categories (dense months) with a 3-month mean."""
    totals = dl.groupBy("category").agg(F.sum("gross").alias("_t"))
    top = totals.select("category", F.row_number().over(Window.orderBy(F.col("_t").desc(), F.col("category"))).alias("_r")) \
        .where(F.col("_r") <= n).select("category")
    d = dl.withColumn("month", F.trunc("order_date", "month"))
    # months span all delivered lines, so the bounds come from every category's months
    m = d.groupBy("category", "month").agg(F.sum("gross").alias("revenue"))
    dense = dense_months_by_key(m, "category").join(F.broadcast(top), "category", "left_semi")
    frame = Window.partitionBy("category").orderBy("month").rowsBetween(-2, 0)
    return dense.select("category", "month", "revenue",
                        F.when(F.count("revenue").over(frame) == 3, F.avg("revenue").over(frame)).alias("ma3"))


def product_pareto(lines: DataFrame, orders: DataFrame, products: DataFrame, cut: float = 80.0,
                   train_end: _dt.date | None = TRAIN_END) -> DataFrame:
    """Products by delivered revenue (desc, ties by id) with cumulative share; in_core within the cut.

    Lines are summed per product before they meet the catalogue, so a best-seller's lines
    shrink to one row per task instead of moving to one.
    """
    done = F.col("order_status") == "delivered"
    o = distinct_orders(orders.where(done if train_end is None else done & (F.col("order_date") <= F.lit(train_end))))
    per = (distinct_lines(lines).join(o.select("order_id"), "order_id").groupBy("product_id").agg(F.sum(gross()).alias("revenue"))
           .join(products.select("product_id"), "product_id", "left_semi"))
    pos = global_positions(per, [F.col("revenue").desc(), F.col("product_id").asc()], "_p", running=["revenue"])
    total = per.agg(F.sum("revenue").alias("_tot"))
    return pos.crossJoin(total).select(
        "product_id", "revenue", (F.col("_p") + 1).alias("rank"),
        pct("revenue_running", "_tot").alias("cum_share_pct")).withColumn("in_core", F.col("cum_share_pct") <= cut)


def cross_sell_pairs(lines: DataFrame) -> DataFrame:
    """Products bought in one order: how many orders have both, support, confidence each way, and lift.

    A basket is an order's set of products. Pairs are made inside baskets, which hold a
    handful of products, and counted before they are shuffled.
    """
    baskets = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("_p"))
    later = lambda x, i: F.transform(F.slice("_p", i + 2, F.size("_p")), lambda y: F.struct(x.alias("a"), y.alias("b")))
    pairs = baskets.select(F.explode(F.flatten(F.transform("_p", later))).alias("_q")).groupBy(
        F.col("_q.a").alias("product_a"), F.col("_q.b").alias("product_b")).agg(F.count(F.lit(1)).alias("n_orders"))
    each = baskets.select(F.explode("_p").alias("_id")).groupBy("_id").agg(F.count(F.lit(1)).alias("_n"))
    out = (pairs.join(each.select(F.col("_id").alias("product_a"), F.col("_n").alias("_na")), "product_a")
           .join(each.select(F.col("_id").alias("product_b"), F.col("_n").alias("_nb")), "product_b")
           .crossJoin(lines.agg(F.countDistinct("order_id").alias("_all"))))
    both = F.col("n_orders")
    return out.select("product_a", "product_b", "n_orders", (both / F.col("_all")).alias("support"), (both / F.col("_na")).alias("confidence_ab"),
                      (both / F.col("_nb")).alias("confidence_ba"), (both * F.col("_all") / (F.col("_na") * F.col("_nb"))).alias("lift"))


def abc_classify(lines: DataFrame, products: DataFrame, a_cut: float = 80.0, b_cut: float = 95.0) -> DataFrame:
    """A/B/C classes by cumulative share of net revenue over all orders, with class counts and shares."""
    per = distinct_lines(lines).groupBy("product_id").agg(F.sum(net()).alias("net_revenue")) \
        .join(products.select("product_id"), "product_id", "left_semi")
    pos = global_positions(per, [F.col("net_revenue").desc(), F.col("product_id").asc()], "_p", running=["net_revenue"])
    tot = per.agg(F.sum("net_revenue").alias("_tot"), F.count(F.lit(1)).alias("_n"))
    r = pos.crossJoin(tot).select("product_id", "net_revenue", (F.col("_p") + 1).alias("rank"), "_tot", "_n",
                                  pct("net_revenue_running", "_tot").alias("cum_pct"))
    r = r.withColumn("rank_pct", pct("rank", "_n")).withColumn(
        "abc", F.when(F.col("cum_pct") <= a_cut, "A").when(F.col("cum_pct") <= b_cut, "B").otherwise("C"))
    cls = r.groupBy("abc").agg(F.count(F.lit(1)).alias("class_products"), F.sum("net_revenue").alias("_cr"))
    return r.join(F.broadcast(cls), "abc").select(
        "product_id", "net_revenue", "rank", "rank_pct", "cum_pct", "abc", "class_products",
        pct("_cr", "_tot").alias("class_revenue_share_pct"))


def size_color_matrix(inventory: DataFrame, products: DataFrame, sizes=SIZES) -> DataFrame:
    """Mean sell-through and stockout rate per size and colour over the full grid (empty cells 0)."""
    spark = inventory.sparkSession
    p = products.select("product_id", "size", "color")
    j = inventory.select("product_id", "sell_through_rate", "stockout_flag").join(p, "product_id")
    g = j.groupBy("size", "color").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("sell_through_rate").alias("_st"),
                                       F.avg("stockout_flag").alias("_so"))
    size_df = spark.createDataFrame([(s,) for s in sizes], "size string")
    grid = F.broadcast(size_df).crossJoin(products.select("color").distinct())
    return grid.join(g, ["size", "color"], "left").select(
        "size", "color", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("_st", F.lit(0.0)).alias("mean_sell_through"), F.coalesce("_so", F.lit(0.0)).alias("stockout_rate"))


def size_returns(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Units returned for size reasons ('size' in the reason, any case), per product size."""
    r = returns.where(F.lower(F.col("return_reason")).contains("size")).join(
        products.select("product_id", "size"), "product_id")
    g = r.groupBy("size").agg(F.count(F.lit(1)).alias("n_returns"), F.sum("return_quantity").cast("long").alias("returned_units"))
    return g.withColumn("share_pct", pct("returned_units", F.sum("returned_units").over(Window.partitionBy())))


# ---------------------------------------------------------------- promotions

def promo_usage(dl: DataFrame) -> DataFrame:
    """Delivered lines with and without a promotion: units, revenue, discount, profit, two-promo lines."""
    return dl.groupBy(F.col("promo_id").isNotNull().alias("has_promo")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("long").alias("units"),
        F.sum("gross").alias("revenue"), F.avg("gross").alias("mean_revenue"),
        F.sum(F.coalesce(F.col("discount_amount"), F.lit(0.0))).alias("discount"), F.sum("profit").alias("profit"),
        count_if(F.col("promo_id").isNotNull() & F.col("promo_id_2").isNotNull()).alias("two_promo_lines"))


def promo_comparison(lines: DataFrame) -> DataFrame:
    """All lines with and without a promotion: orders, mean net revenue, quantity and discount."""
    l = distinct_lines(lines)
    return l.groupBy(F.col("promo_id").isNotNull().alias("has_promo")).agg(
        F.countDistinct("order_id").alias("n_orders"), F.avg(net()).alias("mean_net_revenue"),
        F.avg("quantity").alias("mean_quantity"), F.avg(F.coalesce(F.col("discount_amount"), F.lit(0.0))).alias("mean_discount"))


def promo_rate_trend(dl: DataFrame) -> DataFrame:
    g = dl.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"), count_if(F.col("promo_id").isNotNull()).alias("_p"))
    return g.select("month", "n_lines", pct("_p", "n_lines").alias("promo_pct"))


def _with_promo(dl: DataFrame, promotions: DataFrame, cols: list[str]) -> DataFrame:
    # promotions are a fixed-size campaign list: broadcast
    return dl.join(F.broadcast(promotions.select("promo_id", *cols)), "promo_id")


def promo_type_summary(dl: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per promotion type (first promotion): units, revenue, discount, profit and discount depth."""
    j = _with_promo(dl, promotions, ["promo_type"])
    disc = F.coalesce(F.col("discount_amount"), F.lit(0.0))
    g = j.groupBy("promo_type").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("long").alias("units"), F.sum("gross").alias("revenue"),
        F.sum(disc).alias("discount_sum"), F.avg(disc).alias("discount_mean"), F.sum("profit").alias("profit"))
    return g.withColumn("discount_depth_pct", pct("discount_sum", F.col("revenue") + F.col("discount_sum")))


def top_promotions(dl: DataFrame, promotions: DataFrame, n: int = 10) -> DataFrame:
    """The n campaigns with the most delivered revenue (ties by promo_id), with units and discount."""
    j = _with_promo(dl, promotions, ["promo_name"])
    g = j.groupBy("promo_id", "promo_name").agg(
        F.sum("gross").alias("revenue"), F.sum("quantity").cast("long").alias("units"),
        F.sum(F.coalesce(F.col("discount_amount"), F.lit(0.0))).alias("discount"))
    # one row per campaign of a fixed-size list: the global window ranks tens of rows
    r = g.withColumn("rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("promo_id").asc())))
    return r.where(F.col("rank") <= n).select("rank", "promo_id", "promo_name", "revenue", "units", "discount")


def _level_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Mean distinct orders per active date, margin %, mean profit per line, line count."""
    daily = df.groupBy(*keys, "order_date").agg(F.countDistinct("order_id").alias("_o"))
    d = daily.groupBy(*keys).agg(F.avg("_o").alias("daily"))
    m = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"), F.sum("gross").alias("_g"), F.sum("profit").alias("_p"),
                              F.avg("profit").alias("mean_profit"))
    m = m.withColumn("margin", F.when(F.col("_g") > 0, F.lit(100.0) * F.col("_p") / F.col("_g")).otherwise(F.lit(0.0)))
    return d.join(m, keys)


def elasticity_lines(lines: DataFrame, orders: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Delivered lines (any date) with no promotion (level 0) or a percentage promotion (level = its value)."""
    o = distinct_orders(orders.where(F.col("order_status") == "delivered")).select("order_id", "order_date")
    l = distinct_lines(lines).join(o, "order_id").join(products.select("product_id", "category", F.col("cogs").alias("_c")), "product_id")
    p = F.broadcast(promotions.select("promo_id", "promo_type", "discount_value"))
    l = l.join(p, "promo_id", "left")
    l = l.where(F.col("promo_id").isNull() | (F.col("promo_type") == "percentage"))
    return l.select("order_id", "order_date", "category", gross().alias("gross"),
                    (gross() - F.col("quantity") * F.col("_c")).alias("profit"),
                    F.when(F.col("promo_id").isNull(), F.lit(0.0)).otherwise(F.col("discount_value")).alias("level"))


def discount_elasticity(el: DataFrame, min_lines: int = 30) -> DataFrame:
    """Per category and discount level against level 0: lift %, elasticity, margin and profit change."""
    stats = _level_stats(el, ["category", "level"])
    base = stats.where(F.col("level") == 0).select("category", F.col("daily").alias("_bd"), F.col("margin").alias("_bm"),
                                                   F.col("mean_profit").alias("_bp"))
    lv = stats.where((F.col("level") > 0) & (F.col("n_lines") >= min_lines)).join(base, "category")
    lift = F.when(F.col("_bd") > 0, F.lit(100.0) * (F.col("daily") - F.col("_bd")) / F.col("_bd")).otherwise(F.lit(0.0))
    return lv.select("category", "level", "n_lines", lift.alias("lift_pct"), (lift / F.col("level")).alias("elasticity"),
                     (F.col("margin") - F.col("_bm")).alias("margin_change_pp"),
                     F.when(F.col("_bp") > 0, F.lit(100.0) * (F.col("mean_profit") - F.col("_bp")) / F.col("_bp"))
                     .otherwise(F.lit(0.0)).alias("profit_change_pct"))


def discount_scenarios(el: DataFrame, levels=(5, 10, 15, 20), min_lines: int = 30) -> DataFrame:
    """What-if table: revenue, margin and profit change per category and discount from mean elasticity."""
    spark = el.sparkSession
    base = _level_stats(el.where(F.col("level") == 0), ["category"]).select("category", F.col("margin").alias("m"))
    e = discount_elasticity(el, min_lines).groupBy("category").agg(F.avg("elasticity").alias("elasticity"))
    cat = base.join(e, "category", "left")
    lv = spark.createDataFrame([(int(d),) for d in levels], "discount_pct int")
    j = cat.crossJoin(F.broadcast(lv))
    d = F.col("discount_pct").cast("double")
    lift = F.col("elasticity") * d / 100
    profit_change = F.when(F.col("m") != 0, (1 + lift / 100) * (F.col("m") - d) / F.col("m") - 1)
    out = j.select("category", "discount_pct", "elasticity", ((1 + lift / 100) * (1 - d / 100) - 1).alias("revenue_change"),
                   (F.col("m") - d).alias("new_margin"), profit_change.alias("profit_change"))
    pc = F.col("profit_change")
    return out.withColumn("verdict", F.when(F.col("elasticity").isNull() | pc.isNull(), F.lit(None).cast("string"))
                          .when(pc > 0, "good").when(pc > -0.2, "risky").otherwise("loss"))

