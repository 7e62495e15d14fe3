"""Products bought together: shared baskets of every two products, and the best partners of each.

A basket is an invoice.  Baskets of ordinary size are turned into pairs where they lie.  A large
basket would make one task produce millions of pairs, so its products are first dealt into blocks;
every two blocks then meet on their own, anywhere in the cluster.  Pairs are counted before they are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmstore.operators.cleaning import CLEAN_LINES_SQL
from rfmstore.session import cut_lineage

# About so many products of one basket are paired by one task at a time.
BLOCK_PRODUCTS = 200


def basket_items(clean: DataFrame) -> DataFrame:
    """Each product once per invoice: invoice, stock_code.  Lines without an invoice are left out."""
    return clean.where(F.col("invoice").isNotNull()).select("invoice", "stock_code").distinct()


def product_blocks(items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Baskets as lists of at most about ``block_products`` products: invoice, blocks, block, products.

    Baskets are measured and listed after one shuffle by invoice.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("invoice"))
    dealt = items.withColumn("blocks", F.ceil(size / block_products).cast("int"))
    block = F.pmod(F.xxhash64("stock_code"), F.col("blocks")).cast("int")
    return dealt.groupBy("invoice", "blocks", block.alias("block")).agg(
        F.array_sort(F.collect_list("stock_code")).alias("products"))


def shared_baskets(items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Baskets that hold both of two products: a, b (a before b in code-point order), baskets."""
    return counted_pairs(product_blocks(items, block_products))


def counted_pairs(blocks: DataFrame) -> DataFrame:
    """The shared baskets of all pairs in ``product_blocks``, which are read three times."""
    after = F.slice("products", F.col("at") + 2, F.size("products"))
    within = blocks.select("products", F.posexplode("products").alias("at", "a")).select(
        "a", F.explode(after).alias("b"))
    parted = blocks.where(F.col("blocks") > 1)
    meetings = parted.where(F.col("block") + 1 < F.col("blocks")).select(
        "invoice", F.col("products").alias("others"),
        F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)).alias("block"))
    across = meetings.join(parted, ["invoice", "block"]).select("products", F.explode("others").alias("a")).select(
        "a", F.explode("products").alias("b"))
    across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return within.unionByName(across).groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))


def products_bought_together(clean: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that share most baskets with it.

    Ties go to the smaller stock code.  ``share`` is the part of the product's baskets that hold the
    other one too; ``lift`` compares it with the other's part of all baskets (above 1: bought
    together more often than by chance).
    """
    blocks = cut_lineage(product_blocks(basket_items(clean)))
    total = blocks.select("invoice").distinct().count()
    pairs = cut_lineage(counted_pairs(blocks))
    both = pairs.select(F.col("a").alias("stock_code"), F.col("b").alias("other_code"), "baskets").unionByName(
        pairs.select(F.col("b").alias("stock_code"), F.col("a").alias("other_code"), "baskets"))
    order = Window.partitionBy("stock_code").orderBy(F.desc("baskets"), "other_code")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    held = blocks.select(F.explode("products").alias("stock_code")).groupBy("stock_code").agg(F.count(F.lit(1)).alias("held"))
    other = held.select(F.col("stock_code").alias("other_code"), F.col("held").alias("other_held"))
    share = F.col("baskets") / F.col("held")
    return best.join(held, "stock_code").join(other, "other_code").select(
        "stock_code", F.col("rank").cast("long").alias("rank"), "other_code", "baskets", share.alias("share"),
        (share / (F.col("other_held") / F.lit(total))).alias("lift"),
    )


def product_recommendations(clean: DataFrame, n: int = 10) -> DataFrame:
    """Per customer the ``n`` products not bought yet that sell most often with those bought.

    A product's score is the number of baskets it shares with the customer's products, over the
    listings of ``products_bought_together``.  Postage, fees and other codes that don't start with
    five digits are never recommended.  Ties go to the smaller stock code.
    """
    bought = clean.select("customer_id", "stock_code").distinct()
    partners = products_bought_together(clean).where(F.col("other_code").rlike("^[0-9]{5}"))
    listed = partners.groupBy("stock_code").agg(
        F.collect_list(F.struct(F.col("other_code").alias("stock_code"), "baskets")).alias("offers"))
    # Products meet at their customer with their offers still in lists, so that these are never
    # shuffled one by one. Each product joins its own offers without a score, which excludes it.
    own = F.array(F.struct("stock_code", F.lit(None).cast("long").alias("baskets")))
    offers = F.concat(own, F.coalesce("offers", F.array().cast(listed.schema["offers"].dataType)))
    met = bought.join(listed, "stock_code", "left").select("customer_id", offers.alias("offers")).repartition("customer_id")
    scored = met.select("customer_id", F.inline("offers")).groupBy("customer_id", "stock_code").agg(
        F.sum("baskets").alias("score"), F.max(F.col("baskets").isNull()).alias("held")).where(~F.col("held"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= n).select(
        "customer_id", "rank", "stock_code", "score")


# Expected-result SQL (DuckDB), over a view named invoice_lines.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (SELECT DISTINCT invoice, stock_code FROM ({CLEAN_LINES_SQL}) clean WHERE invoice IS NOT NULL),
held AS (SELECT stock_code, count(*) AS n FROM items GROUP BY stock_code),
pairs AS (
  SELECT x.stock_code, y.stock_code AS other_code, count(*) AS baskets
  FROM items x JOIN items y ON x.invoice = y.invoice AND x.stock_code <> y.stock_code
  GROUP BY x.stock_code, y.stock_code),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY baskets DESC, other_code) AS rank FROM pairs)
SELECT r.stock_code, r.rank, r.other_code, r.baskets, r.baskets / h.n AS share,
       r.baskets / h.n / (o.n / (SELECT count(DISTINCT invoice) FROM items)) AS lift
FROM ranked r JOIN held h USING (stock_code) JOIN held o ON o.stock_code = r.other_code
WHERE r.rank <= 10
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_id, stock_code FROM ({CLEAN_LINES_SQL}) clean),
offers AS (
  SELECT b.customer_id, t.other_code AS stock_code, CAST(sum(t.baskets) AS BIGINT) AS score
  FROM bought b JOIN ({PRODUCTS_BOUGHT_TOGETHER_SQL}) t ON t.stock_code = b.stock_code
  WHERE regexp_matches(t.other_code, '^[0-9]{{5}}') GROUP BY b.customer_id, t.other_code)
SELECT * FROM (
  SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS rank, stock_code, score
  FROM offers o WHERE NOT EXISTS (
    SELECT 1 FROM bought b WHERE b.customer_id = o.customer_id AND b.stock_code = o.stock_code)) WHERE rank <= 10
"""
