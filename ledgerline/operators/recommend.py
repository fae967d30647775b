"""Products a customer has not bought yet but customers like them have.

Customers and products get short vectors whose product is high where a purchase is likely,
learned from all purchases by alternating least squares. Customers are then scored against
products block by block, and only each customer's best products leave a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import global_row_number
from ledgerline.sources.lake import stored

RANK = 16
STEPS = 8
# How much more a purchase counts than its absence, for each invoice it was on.
CONFIDENCE = 10.0
REGULARISATION = 0.1
# A task holds one score for each customer and product of its two blocks (2048 x 8192 floats, 64 MiB).
CUSTOMER_BLOCK_ROWS = 2048
PRODUCT_BLOCK_ROWS = 8192


def _best_new(k: int):
    """Scores a block of customers against a block of products and keeps each customer's best ``k`` unbought ones."""

    def score(customers: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
        if customers.empty or products.empty:
            return pd.DataFrame({"customer": np.zeros(0, int), "product": np.zeros(0, int), "score": np.zeros(0)})
        products = products.sort_values("product")
        ids = products["product"].to_numpy()
        scores = np.stack(customers["vector"].to_numpy()) @ np.stack(products["vector"].to_numpy()).T
        for row, bought in zip(scores, customers["bought"], strict=True):
            at = np.minimum(np.searchsorted(ids, bought), len(ids) - 1)
            row[at[ids[at] == bought]] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        picked = np.take_along_axis(scores, best, 1)
        new = np.isfinite(picked)
        owner = np.broadcast_to(customers["customer"].to_numpy()[:, None], best.shape)
        return pd.DataFrame({"customer": owner[new], "product": ids[best[new]], "score": picked[new].astype(float)})

    return score


def recommend_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """``customer_id_hash, rank, stock_code, score``: up to ``k`` products that each customer never bought, best first.

    A product bought on several invoices counts more. Fewer rows come back only for customers
    who bought nearly everything; an empty table gives none. Equal scores go to the smaller
    stock code.
    """
    bought = stored(sales.select("customer_id_hash", "stock_code", "invoice_no"), "bought-lines")
    if bought.isEmpty():
        return bought.selectExpr("customer_id_hash", "1 AS rank", "stock_code", "0D AS score")
    customers = stored(global_row_number(bought.select("customer_id_hash").distinct(), [F.col("customer_id_hash")], "customer"), "customers")
    products = stored(global_row_number(bought.select("stock_code").distinct(), [F.col("stock_code")], "product"), "products")
    # Lines are counted by short numbers, and moved once for it.
    numbered = bought.join(customers, "customer_id_hash").join(products, "stock_code").select("customer", "product", "invoice_no").repartition("customer", "product")
    purchases = stored(numbered.groupBy("customer", "product").agg(F.count_distinct("invoice_no").cast("float").alias("invoices")), "numbered-purchases")
    als = ALS(
        userCol="customer", itemCol="product", ratingCol="invoices", implicitPrefs=True, alpha=CONFIDENCE,
        rank=RANK, maxIter=STEPS, regParam=REGULARISATION, seed=7)
    model = als.fit(purchases)

    blocks = lambda table, rows: -(-table.count() // rows)
    rows_of, columns_of = blocks(customers, CUSTOMER_BLOCK_ROWS), blocks(products, PRODUCT_BLOCK_ROWS)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    owned = purchases.groupBy("customer").agg(F.collect_list("product").alias("bought"))
    left = (
        model.userFactors.select(F.col("id").alias("customer"), F.col("features").alias("vector")).join(owned, "customer")
        .withColumn("row", F.col("customer") % rows_of).withColumn("column", each(columns_of)))
    right = (
        model.itemFactors.select(F.col("id").alias("product"), F.col("features").alias("vector"))
        .withColumn("column", F.col("product") % columns_of).withColumn("row", each(rows_of)))
    found = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInPandas(_best_new(k), "customer int, product int, score double")
    order = Window.partitionBy("customer").orderBy(F.desc("score"), "product")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(customers, "customer").join(products, "product").select("customer_id_hash", "rank", "stock_code", "score")
