"""Named jobs for neural classifiers: encoded training inputs, a softmax head over
document embeddings, its loss log and batched inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsort.operators import metrics, neural, sampling
from docsort.plans.model_jobs import labelled_transcripts
from docsort.session import checkpoint_root, new_output_dir
from docsort.sources.tables import read_table

SEED = 42
SEQUENCE_LENGTH = 256
BATCH_SIZE = 16
EPOCHS = (1, 2, 3)
EMBEDDING_SIZE = 64


def encode_fixed_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training transcripts as 256 subword ids with an attention mask and a label id.

    The WordPiece vocabulary is fitted on the transcripts by Spark and broadcast
    to the encoding tasks.
    """
    rows = labelled_transcripts(spark, tables_dir)
    vocab_df = neural.fit_wordpiece_vocabulary(rows, "text")
    vocab = {r[0]: int(r[1]) for r in vocab_df.collect()}
    labels = sampling.encode_labels(rows)
    encoded = neural.encode_fixed_length(rows, "text", vocab, SEQUENCE_LENGTH)
    return encoded.join(F.broadcast(labels), "label").select(
        "row_id", "input_ids", "attention_mask", F.col("label_id").cast("bigint").alias("label")
    )


def _train_head(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, neural.SoftmaxHead, str]:
    """Trains a softmax head on four fifths of the usable embeddings and saves it with its labels and loss log.

    Returns all usable rows with their ``split`` and ``label_id`` (labels in ascending order), the head, and the folder.
    """
    checkpoint_root(spark)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") == EMBEDDING_SIZE) & finite
    rows = read_table(spark, tables_dir, "embeddings").where(usable).select("vec_id", "embedding", "label")
    keys = rows.select("vec_id", F.col("label").cast("string").alias("label_key"))
    split = sampling.stratified_split(keys, label="label_key", key="vec_id", seed=SEED).select("vec_id", "split")
    labels = sampling.encode_labels(rows).checkpoint()
    rows = rows.join(split, "vec_id").join(F.broadcast(labels), "label").checkpoint()
    folder = new_output_dir(spark, "embedding_head")
    train = rows.where("split = 'train'").select(F.col("vec_id").alias("row_id"), F.col("embedding").alias("features"), "label_id")
    head = neural.train_softmax_head(train, labels.count(), f"{folder}/log", EPOCHS, BATCH_SIZE, seed=SEED)
    weights = [(i, [float(w) for w in row], float(bias)) for i, (row, bias) in enumerate(zip(head.W, head.b))]
    head_rows = spark.createDataFrame(weights, "label_id int, weights array<double>, bias double")
    labels.join(head_rows, "label_id").write.parquet(f"{folder}/head")
    return rows, head, folder


def fine_tune_embedding_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains a softmax head on four fifths of the embeddings and reports per-label results on the rest."""
    rows, head, folder = _train_head(spark, tables_dir)
    scored = neural.batch_logits(rows.where("split = 'test'"), head.W, head.b, "embedding", BATCH_SIZE)
    names = rows.select(F.col("label_id").alias("prediction"), F.col("label").alias("predicted")).distinct()
    scored = scored.join(F.broadcast(names), "prediction").select("vec_id", "label", F.col("predicted").alias("prediction"))
    scored.write.parquet(f"{folder}/test_predictions")
    return metrics.class_report(spark.read.parquet(f"{folder}/test_predictions"))


def loss_by_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches and unweighted mean of their losses for each epoch that trains the head."""
    _, _, folder = _train_head(spark, tables_dir)
    losses = spark.read.parquet(f"{folder}/log/losses")
    return losses.groupBy("epoch").agg(F.count(F.lit(1)).alias("batches"), F.avg("loss").alias("mean_loss"))


def batch_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logits and arg-max class of every embedding, in batches of 16, with the trained head."""
    _, head, _ = _train_head(spark, tables_dir)
    embeddings = read_table(spark, tables_dir, "embeddings")
    return neural.batch_logits(embeddings, head.W, head.b, "embedding", BATCH_SIZE).select("vec_id", "logits", "prediction")
