"""Data generators that run on the cluster.

Every value is a hash draw over (seed, table, row key, column), so a table is the same
however it is partitioned and whichever tasks are re-run, and every task generates its
own rows from ``spark.range`` with no shuffle.

``generate_tpch`` makes the eight TPC-H tables at a scale factor, following the
specification's sizes, keys and value ranges (rows differ from those of TPC's ``dbgen`` tool,
so the output is TPC-H-shaped, not byte-identical). ``generate_sales`` makes daily sales
rows like the sales CSV files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# TPC-H regions, by region key 0..4.
REGIONS = ("AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST")

# TPC-H nations as (nation key, name, region key), in key order.
NATIONS = (
    (0, "ALGERIA", 0),
    (1, "ARGENTINA", 1),
    (2, "BRAZIL", 1),
    (3, "CANADA", 1),
    (4, "EGYPT", 4),
    (5, "ETHIOPIA", 0),
    (6, "FRANCE", 3),
    (7, "GERMANY", 3),
    (8, "INDIA", 2),
    (9, "INDONESIA", 2),
    (10, "IRAN", 4),
    (11, "IRAQ", 4),
    (12, "JAPAN", 2),
    (13, "JORDAN", 4),
    (14, "KENYA", 0),
    (15, "MOROCCO", 0),
    (16, "MOZAMBIQUE", 0),
    (17, "PERU", 1),
    (18, "CHINA", 2),
    (19, "ROMANIA", 3),
    (20, "SAUDI ARABIA", 4),
    (21, "VIETNAM", 2),
    (22, "RUSSIA", 3),
    (23, "UNITED KINGDOM", 3),
    (24, "UNITED STATES", 1),
)

# TPC-H value lists for the enumerated columns.
SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "MACHINERY", "HOUSEHOLD")
PRIORITIES = ("1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW")
SHIP_INSTRUCTIONS = ("DELIVER IN PERSON", "COLLECT COD", "NONE", "TAKE BACK RETURN")
SHIP_MODES = ("REG AIR", "AIR", "RAIL", "SHIP", "TRUCK", "MAIL", "FOB")
TYPE_SIZES = ("STANDARD", "SMALL", "MEDIUM", "LARGE", "ECONOMY", "PROMO")
TYPE_FINISHES = ("ANODIZED", "BURNISHED", "PLATED", "POLISHED", "BRUSHED")
TYPE_METALS = ("TIN", "NICKEL", "BRASS", "STEEL", "COPPER")
CONTAINER_SIZES = ("SM", "LG", "MED", "JUMBO", "WRAP")
CONTAINER_KINDS = ("CASE", "BOX", "BAG", "JAR", "PKG", "PACK", "CAN", "DRUM")
COLORS = (
    "almond", "antique", "aquamarine", "azure", "beige", "bisque", "black", "blanched", "blue", "blush",
    "brown", "burlywood", "burnished", "chartreuse", "chiffon", "chocolate", "coral", "cornflower",
    "cornsilk", "cream", "cyan", "dark", "deep", "dim", "dodger", "drab", "firebrick", "floral", "forest",
    "frosted", "gainsboro", "ghost", "goldenrod", "green", "grey", "honeydew", "hot", "indian", "ivory",
    "khaki", "lace", "lavender", "lawn", "lemon", "light", "lime", "linen", "magenta", "maroon", "medium",
    "metallic", "midnight", "mint", "misty", "moccasin", "navajo", "navy", "olive", "orange", "orchid",
    "pale", "papaya", "peach", "peru", "pink", "plum", "powder", "puff", "purple", "red", "rose", "rosy",
    "royal", "saddle", "salmon", "sandy", "seashell", "sienna", "sky", "slate", "smoke", "snow", "spring",
    "steel", "tan", "thistle", "tomato", "turquoise", "violet", "wheat", "white", "yellow",
)
# Words for free-text comments.
COMMENT_WORDS = (
    "furiously", "quickly", "carefully", "blithely", "slyly", "ironic", "regular", "final", "express",
    "special", "pending", "bold", "even", "silent", "unusual", "deposits", "requests", "packages",
    "accounts", "instructions", "theodolites", "foxes", "pinto", "beans", "dependencies", "asymptotes",
    "platelets", "ideas", "across", "above", "along", "among", "sleep", "haggle", "nag", "wake", "boost",
    "detect", "use", "cajole", "integrate", "are", "was", "after", "before", "the", "according", "to",
)

# Rows per unit of scale, from the TPC-H specification.
SUPPLIERS = 10_000
CUSTOMERS = 150_000
PARTS = 200_000
ORDERS = 1_500_000
SUPPLIERS_PER_PART = 4

START_DATE = dt.date(1992, 1, 1)
# Order dates run to 151 days before 1998-12-31, so every line ships by the end of 1998.
ORDER_DAYS = (dt.date(1998, 12, 31) - START_DATE).days - 151
CURRENT_DATE = dt.date(1995, 6, 17)

TPCH_TABLES = ("region", "nation", "supplier", "customer", "part", "partsupp", "orders", "lineitem")


# Rows each generating task produces (orders: about four lines each, so fewer per task).
ROWS_PER_TASK = 2_000_000
ORDERS_PER_TASK = 500_000


def range_source(spark: SparkSession, n: int = 5, num_partitions: int | None = None) -> DataFrame:
    """Rows ``id`` = 0..n-1, generated in parallel on the cluster."""
    return spark.range(0, n, 1, num_partitions)


def _ids(spark: SparkSession, n: int, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``id`` 0..n-1 split so no task generates more than ``per_task`` rows (at least the
    session's default parallelism, so small tables still use every core)."""
    tasks = max(spark.sparkContext.defaultParallelism, -(-n // per_task))
    return spark.range(0, n, 1, tasks)


class _Draw:
    """Hash draws for one table: ``int(col, lo, hi)`` is uniform in ``lo..hi`` per row."""

    def __init__(self, seed: int, table: str, key: Column):
        self.seed, self.table, self.key = seed, table, key

    def hash(self, column: str, *extra: Column) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(self.table), F.lit(column), self.key, *extra)

    def int(self, column: str, lo: int, hi: int, *extra: Column) -> Column:
        return (F.pmod(self.hash(column, *extra), F.lit(hi - lo + 1)) + F.lit(lo)).cast("bigint")

    def pick(self, column: str, values, *extra: Column) -> Column:
        arr = F.array(*[F.lit(v) for v in values])
        return F.element_at(arr, self.int(column, 1, len(values), *extra).cast("int"))

    def money(self, column: str, lo_cents: int, hi_cents: int, *extra: Column) -> Column:
        return (self.int(column, lo_cents, hi_cents, *extra) / F.lit(100)).cast("decimal(15,2)")

    def text(self, column: str, words: int, *extra: Column) -> Column:
        """``words`` comment words; each 64-bit hash feeds up to ten 6-bit word choices."""
        arr = F.array(*[F.lit(w) for w in COMMENT_WORDS])
        picks = []
        for i in range(words):
            h = self.hash(f"{column}{i // 10}", *extra)
            bits = F.shiftright(h, 6 * (i % 10)).bitwiseAND(F.lit(63))
            picks.append(F.element_at(arr, (F.pmod(bits, F.lit(len(COMMENT_WORDS))) + 1).cast("int")))
        return F.concat_ws(" ", *picks)


def _digits(prefix: str, key: Column, width: int = 9) -> Column:
    return F.concat(F.lit(prefix), F.lpad(key.cast("string"), width, "0"))


def _phone(d: _Draw, nation: Column) -> Column:
    return F.concat_ws(
        "-",
        (nation + F.lit(10)).cast("string"),
        d.int("ph1", 100, 999).cast("string"),
        d.int("ph2", 100, 999).cast("string"),
        d.int("ph3", 1000, 9999).cast("string"),
    )


def _scaled(base: int, scale: float) -> int:
    return max(1, int(round(base * scale)))


def retail_price(partkey: Column) -> Column:
    """TPC-H retail price of a part, a pure function of its key."""
    cents = F.lit(90000) + F.pmod(F.floor(partkey / 10), F.lit(20001)) + F.lit(100) * F.pmod(partkey, F.lit(1000))
    return (cents / F.lit(100)).cast("decimal(15,2)")


def part_supplier(partkey: Column, i: Column, suppliers: int) -> Column:
    """The i-th (0..3) supplier of a part: the four lie a quarter of all suppliers apart.

    The first moves on by one more each time the parts have gone through all suppliers, so parts
    that share one supplier don't share all four.
    """
    first = partkey + F.floor((partkey - 1) / F.lit(suppliers))
    return (F.pmod(first + i * F.lit(suppliers // SUPPLIERS_PER_PART), F.lit(suppliers)) + 1).cast("bigint")


def tpch_tables(spark: SparkSession, scale: float, seed: int = 0) -> dict[str, DataFrame]:
    """The eight TPC-H tables at ``scale`` as lazy DataFrames (nothing runs until written)."""
    n_supp, n_cust = max(SUPPLIERS_PER_PART, _scaled(SUPPLIERS, scale)), _scaled(CUSTOMERS, scale)
    n_part, n_orders = _scaled(PARTS, scale), _scaled(ORDERS, scale)

    region = spark.createDataFrame(
        [(i, name) for i, name in enumerate(REGIONS)], "r_regionkey int, r_name string"
    )
    region = region.withColumn("r_comment", _Draw(seed, "region", F.col("r_regionkey")).text("c", 6))
    nation = spark.createDataFrame(list(NATIONS), "n_nationkey int, n_name string, n_regionkey int")
    nation = nation.withColumn("n_comment", _Draw(seed, "nation", F.col("n_nationkey")).text("c", 8))

    key = F.col("id") + 1
    d = _Draw(seed, "supplier", key)
    s_nation = d.int("nation", 0, 24).cast("int")
    supplier = _ids(spark, n_supp).select(
        key.alias("s_suppkey"),
        _digits("Supplier#", key).alias("s_name"),
        d.text("addr", 3).alias("s_address"),
        s_nation.alias("s_nationkey"),
        _phone(d, s_nation).alias("s_phone"),
        d.money("bal", -99999, 999999).alias("s_acctbal"),
        d.text("c", 8).alias("s_comment"),
    )

    d = _Draw(seed, "customer", key)
    c_nation = d.int("nation", 0, 24).cast("int")
    customer = _ids(spark, n_cust).select(
        key.alias("c_custkey"),
        _digits("Customer#", key).alias("c_name"),
        d.text("addr", 3).alias("c_address"),
        c_nation.alias("c_nationkey"),
        _phone(d, c_nation).alias("c_phone"),
        d.money("bal", -99999, 999999).alias("c_acctbal"),
        d.pick("seg", SEGMENTS).alias("c_mktsegment"),
        d.text("c", 8).alias("c_comment"),
    )

    d = _Draw(seed, "part", key)
    mfgr = d.int("mfgr", 1, 5)
    part = _ids(spark, n_part).select(
        key.alias("p_partkey"),
        F.concat_ws(" ", *[d.pick(f"name{i}", COLORS) for i in range(5)]).alias("p_name"),
        F.concat(F.lit("Manufacturer#"), mfgr.cast("string")).alias("p_mfgr"),
        F.concat(F.lit("Brand#"), mfgr.cast("string"), d.int("brand", 1, 5).cast("string")).alias("p_brand"),
        F.concat_ws(" ", d.pick("t1", TYPE_SIZES), d.pick("t2", TYPE_FINISHES), d.pick("t3", TYPE_METALS)).alias("p_type"),
        d.int("size", 1, 50).cast("int").alias("p_size"),
        F.concat_ws(" ", d.pick("k1", CONTAINER_SIZES), d.pick("k2", CONTAINER_KINDS)).alias("p_container"),
        retail_price(key).alias("p_retailprice"),
        d.text("c", 5).alias("p_comment"),
    )

    i = F.col("i")
    d = _Draw(seed, "partsupp", key)
    partsupp = (
        _ids(spark, n_part, ROWS_PER_TASK // SUPPLIERS_PER_PART)
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(SUPPLIERS_PER_PART - 1))))
        .select(
            key.alias("ps_partkey"),
            part_supplier(key, i, n_supp).alias("ps_suppkey"),
            d.int("qty", 1, 9999, i).cast("int").alias("ps_availqty"),
            d.money("cost", 100, 100000, i).alias("ps_supplycost"),
            d.text("c", 10, i).alias("ps_comment"),
        )
    )

    orders, lineitem = _orders_and_lines(spark, seed, n_orders, n_cust, n_part, n_supp)
    return {
        "region": region,
        "nation": nation,
        "supplier": supplier,
        "customer": customer,
        "part": part,
        "partsupp": partsupp,
        "orders": orders,
        "lineitem": lineitem,
    }


def _orders_and_lines(spark, seed, n_orders, n_cust, n_part, n_supp):
    """Orders and their lines from one generated row per order, so order totals and
    statuses are computed from the order's own lines without a shuffle."""
    idx = F.col("id")
    # Sparse keys: of every 32 key values, the first 8 are used.
    okey = (F.floor(idx / 8) * 32 + F.pmod(idx, F.lit(8)) + 1).cast("bigint")
    d = _Draw(seed, "orders", okey)
    # Customer keys that are multiples of 3 place no orders.
    ckey_draw = d.int("cust", 1, max(1, (n_cust * 2) // 3))
    custkey = (ckey_draw + F.floor((ckey_draw - 1) / 2)).cast("bigint")
    orderdate = F.date_add(F.lit(START_DATE), d.int("date", 0, ORDER_DAYS).cast("int"))
    nlines = d.int("lines", 1, 7).cast("int")

    def line(n: Column) -> Column:
        ld = _Draw(seed, "lineitem", F.col("o_orderkey"))
        partkey = ld.int("part", 1, n_part, n)
        suppkey = part_supplier(partkey, ld.int("supp", 0, 3, n), n_supp)
        quantity = ld.int("qty", 1, 50, n)
        price = (quantity * retail_price(partkey)).cast("decimal(15,2)")
        discount = ld.money("disc", 0, 10, n)
        tax = ld.money("tax", 0, 8, n)
        shipdate = F.date_add(F.col("o_orderdate"), ld.int("ship", 1, 121, n).cast("int"))
        commitdate = F.date_add(F.col("o_orderdate"), ld.int("commit", 30, 90, n).cast("int"))
        receiptdate = F.date_add(shipdate, ld.int("receipt", 1, 30, n).cast("int"))
        returned = F.when(receiptdate <= F.lit(CURRENT_DATE), ld.pick("rf", ("R", "A"), n)).otherwise(F.lit("N"))
        status = F.when(shipdate > F.lit(CURRENT_DATE), F.lit("O")).otherwise(F.lit("F"))
        return F.struct(
            partkey.alias("l_partkey"),
            suppkey.alias("l_suppkey"),
            n.cast("int").alias("l_linenumber"),
            quantity.cast("decimal(15,2)").alias("l_quantity"),
            price.alias("l_extendedprice"),
            discount.alias("l_discount"),
            tax.alias("l_tax"),
            returned.alias("l_returnflag"),
            status.alias("l_linestatus"),
            shipdate.alias("l_shipdate"),
            commitdate.alias("l_commitdate"),
            receiptdate.alias("l_receiptdate"),
            ld.pick("instr", SHIP_INSTRUCTIONS, n).alias("l_shipinstruct"),
            ld.pick("mode", SHIP_MODES, n).alias("l_shipmode"),
            ld.text("c", 4, n).alias("l_comment"),
        )

    base = _ids(spark, n_orders, ORDERS_PER_TASK).select(
        okey.alias("o_orderkey"),
        custkey.alias("o_custkey"),
        orderdate.alias("o_orderdate"),
        d.pick("prio", PRIORITIES).alias("o_orderpriority"),
        _digits("Clerk#", d.int("clerk", 1, max(1, n_orders // 1500))).alias("o_clerk"),
        F.lit(0).alias("o_shippriority"),
        d.text("c", 6).alias("o_comment"),
        nlines.alias("n"),
    )
    base = base.withColumn("lines", F.transform(F.sequence(F.lit(1), F.col("n")), line))
    charge = F.aggregate(
        "lines",
        F.lit(0).cast("decimal(38,6)"),
        lambda acc, x: (
            acc + x["l_extendedprice"] * (F.lit(1) + x["l_tax"]) * (F.lit(1) - x["l_discount"])
        ).cast("decimal(38,6)"),
    )
    statuses = F.array_distinct(F.transform("lines", lambda x: x["l_linestatus"]))
    orderstatus = (
        F.when(F.size(statuses) > 1, F.lit("P")).otherwise(F.element_at(statuses, 1))
    )
    orders = base.select(
        "o_orderkey",
        "o_custkey",
        orderstatus.alias("o_orderstatus"),
        charge.cast("decimal(15,2)").alias("o_totalprice"),
        "o_orderdate",
        "o_orderpriority",
        "o_clerk",
        "o_shippriority",
        "o_comment",
    )
    lineitem = base.select(F.col("o_orderkey").alias("l_orderkey"), F.explode("lines").alias("l")).select(
        "l_orderkey", "l.*"
    )
    cols = [
        "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount",
        "l_tax", "l_returnflag", "l_linestatus", "l_shipdate", "l_commitdate", "l_receiptdate", "l_shipinstruct",
        "l_shipmode", "l_comment",
    ]
    return orders, lineitem.select(*cols)


def write_tpch(spark: SparkSession, scale: float, root: str, seed: int = 0) -> DataFrame:
    """Generate the TPC-H tables at ``scale`` and write each to ``{root}/{table}`` as Parquet.

    Returns ``table_name``, ``row_count`` counted from the written folders.
    """
    from saltmarsh.sources.sinks import export_tables

    return export_tables(spark, tpch_tables(spark, scale, seed), root)


# Countries of generated sales, as in the sales files.
SALES_GENERATOR_COUNTRIES = ("IN", "US", "DE", "UK", "FR", "SG", "AU")


def generate_sales(spark: SparkSession, n: int, seed: int = 0, customers: int = 500) -> DataFrame:
    """``n`` sales rows: ``order_id`` 1..n, ``customer_id`` uniform in 1..customers, ``amount``
    uniform in 50..1000 rounded to cents, and one of seven countries."""
    key = F.col("id") + 1
    d = _Draw(seed, "sales", key)
    return _ids(spark, n).select(
        key.alias("order_id"),
        d.int("cust", 1, customers).alias("customer_id"),
        d.money("amount", 5000, 100000).cast("double").alias("amount"),
        d.pick("country", SALES_GENERATOR_COUNTRIES).alias("country"),
    )
