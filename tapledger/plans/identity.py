"""Which chips belong to one customer, and which customers are alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.text import normalized_email
from tapledger.functions.time import event_day
from tapledger.model import tables
from tapledger.operators.components import components, written
from tapledger.operators.ledger import ledger, order_lines


def link_customers(spark: SparkSession, source) -> DataFrame:
    """Each chip's customer: chips joined by any chain of accounts, online orders and refund requests.

    Chips, accounts and emails are the nodes of one graph; a customer is a
    connected component and is named after its lowest chip. Emails match
    without surrounding white space and case; one without ``@`` links nothing.
    """
    t = tables(spark, source)

    def node(kind: str, value) -> F.Column:
        return F.concat(F.lit(kind), F.col(value).cast("string") if isinstance(value, str) else value)

    chip, account = node("chip ", "chip_id"), node("account ", "account_id")
    email = F.when(F.contains(F.col("email"), F.lit("@")), node("email ", normalized_email("email")))
    links = [(t.chips, chip, account), (t.online_orders, chip, account), (t.accounts, account, email), (t.credit_refunds, chip, email)]
    edges = None
    for df, a, b in links:
        part = df.select(a.alias("a"), b.alias("b")).where("a is not null and b is not null")
        edges = part if edges is None else edges.unionByName(part)
    chips = t.chips.select("chip_id").distinct().withColumn("node", chip)
    placed = chips.join(components(edges), "node", "left").select("chip_id", F.coalesce("component", "node").alias("component"))
    customers = placed.groupBy("component").agg(F.min("chip_id").alias("customer_id"), F.count("*").alias("chip_count"))
    return placed.join(customers, "component").select("chip_id", "customer_id", "chip_count")


TRAITS = ("purchase_count", "spent", "active_days", "alcohol_share", "food_share")
ALCOHOL, FOOD = ("beer", "wine", "spirits"), ("salty", "sweet")
# Starting points tried; the tightest grouping is taken.
STARTS = 6


def customer_traits(spark: SparkSession, source) -> DataFrame:
    """Per chip with a purchase: how often, how much and on how many event days it bought, and its shares of alcohol and food."""
    t = tables(spark, source)
    orders = ledger(t, "chip_id", "txn_type", "amount", "created_at",
                    where=(F.col("txn_type") == "order") & (F.col("amount") > 0) & F.col("chip_id").isNotNull())
    daily = orders.groupBy("chip_id", event_day("created_at").alias("day")).agg(F.count("*").alias("n"), F.sum("amount").alias("spent"))
    bought = daily.groupBy("chip_id").agg(
        F.sum("n").alias("purchase_count"), F.sum("spent").alias("spent"), F.count("*").alias("active_days"))
    lines = order_lines(t, "txn_id", "line_no", "product_id", "amount", order_cols=("chip_id",), orders=orders).where("amount > 0")
    # Sums per chip and product come first, so that only they meet the catalogue.
    lines = lines.groupBy("chip_id", "product_id").agg(F.sum("amount").alias("amount")).join(
        t.products.select("product_id", "category"), "product_id", "left")

    def share(categories: tuple[str, ...]) -> F.Column:
        part = F.sum(F.when(F.col("category").isin(*categories), F.col("amount")).otherwise(0))
        return part.cast("double") / F.sum("amount")

    tastes = lines.groupBy("chip_id").agg(share(ALCOHOL).alias("alcohol_share"), share(FOOD).alias("food_share"))
    none = F.lit(0.0)
    return bought.join(tastes, "chip_id", "left").select(
        "chip_id", "purchase_count", "spent", "active_days",
        F.coalesce("alcohol_share", none).alias("alcohol_share"), F.coalesce("food_share", none).alias("food_share"))


def customer_segments(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Customers in at most ``k`` segments of similar spending and taste, numbered by falling mean spending.

    The traits are scaled alike and grouped by k-means from several starting
    points. Without any purchase the result is empty.
    """
    traits = customer_traits(spark, source).persist()
    try:
        if traits.isEmpty():
            return traits.withColumn("segment", F.lit(None).cast("int"))
        wide = VectorAssembler(inputCols=list(TRAITS), outputCol="traits").transform(traits)
        scaled = StandardScaler(withMean=True, inputCol="traits", outputCol="scaled").fit(wide).transform(wide)
        # Each of the many k-means steps reports to the driver from every partition, so there are two per core at most.
        most = 2 * spark.sparkContext.defaultParallelism
        scaled = (scaled.coalesce(most) if scaled.rdd.getNumPartitions() > most else scaled).persist()
        fits = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-5, featuresCol="scaled", predictionCol="found").fit(scaled) for seed in range(STARTS)]
        best = min(fits, key=lambda fit: fit.summary.trainingCost)
        found = written(best.transform(scaled).select("chip_id", *TRAITS, "found"))
        scaled.unpersist()
    finally:
        traits.unpersist()
    order = Window.orderBy(F.desc("mean"), "found")
    numbers = found.groupBy("found").agg(F.avg("spent").alias("mean")).select("found", F.row_number().over(order).cast("int").alias("segment"))
    return found.join(F.broadcast(numbers), "found").select("chip_id", *TRAITS, "segment")
