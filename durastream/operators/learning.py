"""Learned views of the request log: client clusters and request models.

Models use Spark MLlib estimators, which train with distributed passes over
the data; only model coefficients and the k cluster centres leave the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from durastream.functions.paths import checkpoint_kind
from durastream.operators.requests import distinct_requests
from durastream.session import shared_dir


def api_mix(requests: DataFrame) -> DataFrame:
    """Per client host, the share of its requests made to each API."""
    r = distinct_requests(requests, "client_host", "api")
    counts = r.groupBy("client_host").pivot("api").count().fillna(0)
    apis = [c for c in counts.columns if c != "client_host"]
    total = sum((F.col(f"`{a}`") for a in apis), F.lit(0))
    return counts.select(
        "client_host", *[(F.col(f"`{a}`") / total).alias(f"share_{i}") for i, a in enumerate(apis)]
    )


def client_clusters(requests: DataFrame, k: int = 4, seed: int = 7, max_iterations: int = 100) -> DataFrame:
    """Cluster client hosts by API mix with k-means and return each host's
    cluster and distance to its cluster's mean vector.

    MLlib's k-means gives the start; Lloyd iterations then run until no host
    changes cluster, so every host is in the cluster whose mean is nearest.
    """
    mix = api_mix(requests)
    feats = [c for c in mix.columns if c.startswith("share_")]
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(mix)
    model = KMeans(k=k, seed=seed, maxIter=200, tol=0.0, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).select("client_host", *feats, "cluster")

    def nearest(centres: dict[int, list[float]]):
        dists = {c: sum(((F.col(f) - F.lit(v)) ** 2 for f, v in zip(feats, centre)), F.lit(0.0))
                 for c, centre in centres.items()}
        best = None
        for c, d in dists.items():
            cand = F.struct(d.alias("d"), F.lit(c).alias("c"))
            best = cand if best is None else F.least(best, cand)
        return best

    shared_dir(requests.sparkSession)
    for _ in range(max_iterations):
        rows = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in feats]).collect()
        centres = {r["cluster"]: [r[f] for f in feats] for r in rows}
        moved = assigned.withColumn("_best", nearest(centres))
        moved = moved.withColumn("_new", F.col("_best.c")).withColumn("_d", F.sqrt(F.col("_best.d")))
        if moved.where(F.col("_new") != F.col("cluster")).isEmpty():
            return moved.select("client_host", F.col("cluster").cast("int").alias("cluster"),
                                F.col("_d").alias("dist"))
        assigned = moved.select("client_host", *feats, F.col("_new").alias("cluster")).checkpoint()
    raise RuntimeError("k-means did not reach a fixed point")


def _split(df: DataFrame, seed: int, test_share: float) -> tuple[DataFrame, DataFrame]:
    """A deterministic train/test split by request id hash."""
    u = F.pmod(F.xxhash64(F.col("request_id"), F.lit(seed)), F.lit(1000))
    held = u < F.lit(int(test_share * 1000))
    return df.where(~held), df.where(held)


def _request_features(requests: DataFrame) -> DataFrame:
    r = distinct_requests(requests, "api", "client_host", "status", "duration_us", "rx_bytes", "tx_bytes",
                          "ts", "object_key")
    kind = F.when(F.col("object_key").isNull(), "none").otherwise(checkpoint_kind(F.col("object_key")))
    return r.select(
        "request_id", "api", "client_host", "status", "duration_us",
        F.log1p(F.greatest(F.col("rx_bytes"), F.lit(0))).alias("log_rx"),
        F.log1p(F.greatest(F.col("tx_bytes"), F.lit(0))).alias("log_tx"),
        F.pmod(F.floor(F.unix_seconds("ts") / 3600), F.lit(24)).cast("double").alias("hour"),
        kind.alias("object_kind"),
    )


def _encoders(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
    return stages


def error_model(requests: DataFrame, seed: int = 11, test_share: float = 0.2) -> DataFrame:
    """Train a logistic regression predicting server errors (status >= 500)
    from API, UTC hour, request bytes and client, all known before the
    response; return held-out requests with the predicted error probability.
    APIs and clients are hashed, so their number does not matter."""
    data = _request_features(requests).withColumn(
        "label", (F.col("status") >= 500).cast("double")
    )
    train, test = _split(data, seed, test_share)
    hasher = FeatureHasher(inputCols=["api", "client_host"], outputCol="names", numFeatures=4096)
    assembler = VectorAssembler(inputCols=["names", "hour", "log_rx"], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features", labelCol="label")
    model = Pipeline(stages=[hasher, assembler, lr]).fit(train)
    scored = model.transform(test)
    p = F.element_at(vector_to_array(F.col("probability")), 2)
    return scored.select(
        "request_id", "api", (F.col("label") > 0).alias("is_error"),
        p.alias("p_error"), (F.col("prediction") > 0).alias("predicted_error"),
    )


def duration_model(requests: DataFrame, seed: int = 13, test_share: float = 0.2) -> DataFrame:
    """Train a linear model of log request duration from API, bytes and kind
    of object; return held-out requests with the predicted duration."""
    data = _request_features(requests).where(F.col("duration_us").isNotNull()).withColumn(
        "label", F.log1p(F.greatest(F.col("duration_us"), F.lit(0)).cast("double"))
    )
    train, test = _split(data, seed, test_share)
    cats = ["api", "object_kind"]
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in cats] + ["log_rx", "log_tx"], outputCol="features"
    )
    reg = LinearRegression(maxIter=50, regParam=0.01, featuresCol="features", labelCol="label")
    model = Pipeline(stages=[*_encoders(cats), assembler, reg]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "request_id", "api", "object_kind", "duration_us",
        F.expm1(F.col("prediction")).alias("predicted_us"),
    )
