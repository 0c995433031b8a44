"""Queries for the housing regressor and the sequence classifier."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwise.functions.schema import HOUSING_FEATURES, HOUSING_TARGET
from flagwise.models.lstm_train import train_lstm
from flagwise.models.mlp_train import train_regressor
from flagwise.models.networks import (
    argmax_first,
    has_nan,
    load_tensors,
    lstm_logits_udf,
    mlp_sql,
    row_cross_entropy,
)
from flagwise.operators.ranks import global_rank
from flagwise.operators.splits import epoch_batches as schedule_batches
from flagwise.session import new_work_dir
from flagwise.sources.tables import net_tensor_rows, read_table

MLP_MODEL = "mlp-housing-2026-04"
LSTM_MODEL = "lstm-seq-2026-05"


def housing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_rows")


def usable_housing(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in HOUSING_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight housing features as one array per row, with the target as label."""
    df = housing_rows(spark, data_dir)
    return df.select(
        "row_id", "split", F.array(*[F.col(c) for c in HOUSING_FEATURES]).alias("features"),
        F.col(HOUSING_TARGET).alias("label"),
    )


def housing_split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, usable rows, target mean and population variance, capped targets."""
    df = housing_rows(spark, data_dir)
    usable = F.lit(True)
    for c in HOUSING_FEATURES:
        usable = usable & F.col(c).isNotNull()
    y = F.when(usable, F.col(HOUSING_TARGET))
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(usable, 1).otherwise(0)).cast("bigint").alias("usable_rows"),
        F.avg(y).alias("target_mean"),
        F.var_pop(y).alias("target_variance"),
        F.sum(F.when(usable & (F.col(HOUSING_TARGET) >= 500001), 1).otherwise(0)).cast("bigint").alias("capped_rows"),
    )


def mlp_scored(spark: SparkSession, data_dir: str, model_id: str = MLP_MODEL) -> DataFrame:
    tensors = load_tensors(net_tensor_rows(spark, data_dir, model_id))
    rows = usable_housing(housing_rows(spark, data_dir))
    return rows.withColumn("prediction", F.expr(mlp_sql(tensors, HOUSING_FEATURES)))


def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction of the saved dense regressor for every housing row with all features."""
    return mlp_scored(spark, data_dir).select("row_id", "prediction")


def regression_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the saved regressor on the usable test rows."""
    scored = mlp_scored(spark, data_dir).where(F.col("split") == "test")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col(HOUSING_TARGET) - F.col("prediction"), 2)).alias("mse"),
    )


def sequence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sequence_samples")


def lstm_scored(spark: SparkSession, data_dir: str, model_id: str = LSTM_MODEL) -> DataFrame:
    """Clean sequences (no NaN) with the saved LSTM's logits."""
    params = load_tensors(net_tensor_rows(spark, data_dir, model_id))
    rows = sequence_samples(spark, data_dir).where(~has_nan(F.col("x")))
    return rows.withColumn("logits", lstm_logits_udf(params)(F.col("x")))


def lstm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits and predicted class of the saved LSTM for every clean sequence."""
    scored = lstm_scored(spark, data_dir)
    return scored.select("sample_id", "logits", argmax_first(F.col("logits")).alias("predicted"))


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean row cross-entropy and accuracy (percent) of the saved LSTM on clean test sequences."""
    scored = lstm_scored(spark, data_dir).where(F.col("split") == "test")
    return scored.select(
        row_cross_entropy(F.col("logits"), F.col("y")).alias("loss"),
        (argmax_first(F.col("logits")) == F.col("y")).cast("double").alias("hit"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("loss").alias("loss"),
        (F.avg("hit") * 100.0).alias("accuracy"),
    )


def cross_entropy_batch_mean(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Test loss as the mean of per-batch mean losses, batches cut in (shard, position) order."""
    scored = lstm_scored(spark, data_dir).where(F.col("split") == "test")
    losses = scored.select("shard", "position", "sample_id", row_cross_entropy(F.col("logits"), F.col("y")).alias("loss"))
    ranked = global_rank(losses, F.col("shard"), [F.col("position"), F.col("sample_id")])
    per_batch = ranked.groupBy(F.floor(F.col("rank") / batch_size).alias("batch")).agg(
        F.avg("loss").alias("batch_loss"), F.count(F.lit(1)).alias("n")
    )
    return per_batch.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.avg("batch_loss").alias("loss"),
    )


def sequence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: samples, shards, steps, features, classes, NaN samples and class counts."""
    df = sequence_samples(spark, data_dir)
    inner = F.array_max(F.transform("x", lambda s: F.size(s)))
    base = df.groupBy("split").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("shard").alias("shards"),
        F.max(F.size("x")).cast("int").alias("steps"),
        F.max(inner).cast("int").alias("features"),
        F.count_distinct("y").alias("classes"),
        F.sum(F.when(has_nan(F.col("x")), 1).otherwise(0)).cast("bigint").alias("nan_samples"),
    )
    per_class = (
        df.groupBy("split", "y").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("split")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("y"), F.col("n"))))).alias("class_counts"))
    )
    return base.join(per_class, "split").select(
        "split", "samples", "shards", "steps", "features", "classes", "nan_samples", "class_counts"
    )


def epoch_batches(spark: SparkSession, data_dir: str, batch_size: int = 32, epochs: int = 10, seed: int = 42) -> DataFrame:
    """Mini-batch schedule: train samples reshuffled per epoch, test samples in stored order."""
    df = sequence_samples(spark, data_dir).select("sample_id", "split", "shard", "position")
    train = df.where(F.col("split") == "train")
    test = df.where(F.col("split") == "test")
    return schedule_batches(train, test, "sample_id", ["shard", "position"], batch_size, epochs, seed)


def _usable_housing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_housing(housing_rows(spark, data_dir))


def _save_weights(spark: SparkSession, params, model_id: str, name: str) -> str:
    path = os.path.join(new_work_dir(spark, name), "weights")
    rows = [
        (model_id, "dense 8-8(tanh)-4(sigmoid)-1(linear); kernel[in,out]", k, [int(s) for s in v.shape], [float(x) for x in v.ravel()])
        for k, v in sorted(params.items())
    ]
    spark.createDataFrame(rows, "model_id string, arch string, tensor string, shape array<int>, values array<double>").write.mode(
        "error"
    ).parquet(path)
    return path


def _train_history(spark: SparkSession, data_dir: str, epochs: int, name: str) -> DataFrame:
    params, history = train_regressor(_usable_housing_rows(spark, data_dir), HOUSING_FEATURES, HOUSING_TARGET, epochs=epochs)
    _save_weights(spark, params, f"mlp-housing-{name}", name)
    return spark.createDataFrame(
        [(h["epoch"], h["train_mse"], h["test_mse"]) for h in history], "epoch int, train_mse double, test_mse double"
    )


def train_regressor_job(spark: SparkSession, data_dir: str, epochs: int = 1) -> DataFrame:
    """Train the dense regressor (1 epoch by default), save its weights and report per-epoch errors."""
    return _train_history(spark, data_dir, epochs, "train-regressor")


def mlp_fit(spark: SparkSession, data_dir: str, epochs: int = 100) -> DataFrame:
    """Train the dense regressor for 100 epochs and report training and test error per epoch."""
    return _train_history(spark, data_dir, epochs, "mlp-fit")


def _save_tensors(spark: SparkSession, params, model_id: str, arch: str, name: str) -> str:
    path = os.path.join(new_work_dir(spark, name), "weights")
    rows = [(model_id, arch, k, [int(s) for s in v.shape], [float(x) for x in v.ravel()]) for k, v in sorted(params.items())]
    spark.createDataFrame(rows, "model_id string, arch string, tensor string, shape array<int>, values array<double>").write.mode(
        "error"
    ).parquet(path)
    return path


LSTM_ARCH = "lstm in3 hidden64 layers2 gates(i,f,g,o) -> last step -> linear16 relu -> linear K; weight[out,in]"


def train_lstm_on(spark: SparkSession, samples: DataFrame, key: str, name: str, epochs: int = 10):
    """Train the LSTM on clean samples with a ``split`` column; saves the weights."""
    clean = samples.where(~has_nan(F.col("x")))
    params, history = train_lstm(clean, epochs=epochs, key=key)
    _save_tensors(spark, params, f"lstm-{name}", LSTM_ARCH, name)
    return params, history


def lstm_fit(spark: SparkSession, data_dir: str, epochs: int = 10) -> DataFrame:
    """Train the LSTM on the train split and predict every clean test sequence."""
    samples = sequence_samples(spark, data_dir)
    params, _ = train_lstm_on(spark, samples, "sample_id", "lstm-fit", epochs)
    test = samples.where((F.col("split") == "test") & ~has_nan(F.col("x")))
    scored = test.withColumn("logits", lstm_logits_udf(params)(F.col("x")))
    return scored.select("sample_id", argmax_first(F.col("logits")).alias("predicted"))


def train_lstm_from_shards(spark: SparkSession, shards: DataFrame, epochs: int = 10) -> DataFrame:
    """Per-epoch loss and accuracy of LSTM training on sequences read from NPZ shards.

    ``shards`` holds ``shard``, ``position``, ``x`` and ``y``; shards under
    ``train/`` train and shards under ``test/`` evaluate.
    """
    samples = shards.select(
        F.concat_ws(":", "shard", F.col("position").cast("string")).alias("sample_key"),
        F.when(F.col("shard").startswith("train/"), "train").otherwise("test").alias("split"),
        "x",
        "y",
    )
    _params, history = train_lstm_on(spark, samples, "sample_key", "train-lstm", epochs)
    return spark.createDataFrame(
        [(h["epoch"], h["train_loss"], h["train_accuracy"], h["test_loss"], h["test_accuracy"]) for h in history],
        "epoch int, train_loss double, train_accuracy double, test_loss double, test_accuracy double",
    )
