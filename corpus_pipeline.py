"""The corpus pipeline: from raw documents to token ids, in stages that each write and reread Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsort.llm import jobs
from docsort.session import new_output_dir
from docsort.sources.tables import read_table

#: Each stage takes (spark, documents, tables_dir) and works on all that the one before has kept.
STAGES = [
    ("quality classifier", jobs.keep_good),
    ("near duplicates", jobs.keep_one_of_each_group),
    ("benchmark decontamination", jobs.keep_clean),
    ("personal data", jobs.hide_personal_data),
    ("byte-level BPE", jobs.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a tables folder and returns the token ids of what is left."""
    folder = new_output_dir(spark, "corpus")
    documents = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, sf_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
