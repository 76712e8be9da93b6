"""Models fitted with Spark ML: location clusters, cancellation risk, recommendations."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketwise.functions import time as tf
from bucketwise.functions.draws import draw_uniform
from bucketwise.functions.retail import is_cancelled
from bucketwise.operators.best_items import best_items
from bucketwise.operators.index import dense_index
from bucketwise.operators.reuse import checkpoint_table


def location_clusters(
    points: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 100, runs: int = 3
) -> DataFrame:
    """k-means over (Latitude, Longitude): one row per cluster with centre and member count.

    Several seeded k-means|| runs are fitted and the one with the lowest
    total squared distance is kept. Centres are reported as the exact mean of
    the members assigned by the final model.
    """
    pts = points.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    vec = VectorAssembler(inputCols=["Latitude", "Longitude"], outputCol="features").transform(pts)
    vec = vec.select("Latitude", "Longitude", "features").persist()
    try:
        best = None
        for r in range(runs):
            steps = max_iter
            model = KMeans(k=k, seed=seed + r, maxIter=steps, tol=1e-9, initMode="k-means||").fit(vec)
            while model.summary.numIter >= steps:  # stopped by the limit: not converged yet
                steps *= 4
                model = KMeans(k=k, seed=seed + r, maxIter=steps, tol=1e-9, initMode="k-means||").fit(vec)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, model)
        assigned = best[1].transform(vec)
        out = assigned.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
            F.avg("Latitude").alias("center_lat"),
            F.avg("Longitude").alias("center_lon"),
            F.count(F.lit(1)).alias("members"),
        )
        return checkpoint_table(out)
    finally:
        vec.unpersist()


def cancellation_features(invoices: DataFrame) -> DataFrame:
    """One row per distinct invoice with the label and the raw features."""
    # Rows sharing an InvoiceNo are copies: a hash distinct over the used columns.
    inv = invoices.select(
        "InvoiceNo", "CustomerID", "Status", "PaymentType", "Amount", "Quantity", "InvoiceDate"
    ).distinct()
    return inv.select(
        "InvoiceNo",
        "CustomerID",
        is_cancelled(F.col("Status")).cast("double").alias("label"),
        F.coalesce(F.col("PaymentType"), F.lit("unknown")).alias("payment"),
        F.col("Amount").cast("double").alias("amount"),
        F.col("Quantity").cast("double").alias("quantity"),
        tf.utc_year(F.col("InvoiceDate")).cast("double").alias("year"),
        tf.utc_month(F.col("InvoiceDate")).cast("double").alias("month"),
        F.dayofweek(tf.utc_wall(F.col("InvoiceDate"))).cast("double").alias("weekday"),
    ).fillna(0.0, ["amount", "quantity", "year", "month", "weekday"])


def cancellation_model(invoices: DataFrame, seed: int = 11, holdout: float = 0.2) -> DataFrame:
    """Fit logistic regression for P(cancelled) and score every invoice.

    Invoices are split into training and held-out sets by a hash of
    InvoiceNo; returns InvoiceNo, CustomerID, label, p_cancelled and
    ``held_out`` so callers can measure accuracy on unseen invoices.
    """
    feats = cancellation_features(invoices).withColumn(
        "held_out", draw_uniform(seed, "holdout", F.col("InvoiceNo")) < F.lit(holdout)
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="payment", outputCol="payment_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["payment_idx"], outputCols=["payment_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["payment_vec", "amount", "quantity", "year", "month", "weekday"],
                outputCol="raw",
            ),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(feats.where(~F.col("held_out")))
    scored = model.transform(feats)
    return scored.select(
        "InvoiceNo",
        "CustomerID",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("p_cancelled"),
        "held_out",
    )


def product_recommendations(
    lines: DataFrame, top: int = 10, rank: int = 10, seed: int = 3, max_iter: int = 10
) -> DataFrame:
    """Top ``top`` products per customer from implicit-feedback ALS on purchased units.

    Every product can be recommended to every customer: the lists are the exact
    best by factor score, with equal scores in the order of ProductID.

    Customer and product ids get dense integer indices from a distributed
    sort (no label list on the driver); ratings are units per
    (customer, product), so a hot customer contributes one row per product.
    """
    bought = (
        lines.where(F.col("CustomerID").isNotNull() & F.col("ProductID").isNotNull())
        .groupBy("CustomerID", "ProductID")
        .agg(F.sum(F.col("Quantity")).cast("float").alias("units"))
        .where(F.col("units") > 0)
    )
    cust = dense_index(bought.select("CustomerID").distinct(), ["CustomerID"], "user")
    prod = dense_index(bought.select("ProductID").distinct(), ["ProductID"], "item")
    ratings = checkpoint_table(
        bought.join(cust, "CustomerID").join(prod, "ProductID").select(
            F.col("user").cast("int"), F.col("item").cast("int"), "units"
        )
    )
    als = ALS(
        userCol="user", itemCol="item", ratingCol="units", implicitPrefs=True, rank=rank,
        maxIter=max_iter, regParam=0.05, alpha=1.0, seed=seed, coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    return (
        best_items(model.userFactors, model.itemFactors, top)
        .join(cust, "user")
        .join(prod, "item")
        .select("CustomerID", "ProductID", "rank", "score")
    )
