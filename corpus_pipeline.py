"""From raw documents to training tokens, in five stages.

Each stage takes the table that the one before it kept, and ``run`` writes the
table in between, so a lost executor costs at most one stage's tasks.  All but
the last return documents with their columns as they came.

Stages tell documents apart by doc_id: rows that share one are dropped, kept or
repeated together, and rows without one are only dropped by language.  Null and
empty texts have no language and end in the first stage.  An empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.llm import decontamination, language, mixing, simhash, token_counts, token_files
from flowprep.storage import new_run_dir, save_table


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Documents whose id is not listed.  The list is stored first, so that Spark knows its size when it plans the join."""
    listed = save_table(doc_ids.select("doc_id").distinct(), new_run_dir(docs.sparkSession, "dropped_documents"))
    return docs.join(listed, "doc_id", "left_anti").select(*docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and those without a letter."""
    names = _new_name(docs, "lang_pred"), _new_name(docs, "lang_score")
    judged = language.identify_languages(docs, language.corpus_samples(docs), tuple(docs.columns), names)
    return judged.filter(F.col(names[0]) != language.UNDETERMINED).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return _without(docs, simhash.near_duplicates(docs).filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return _without(docs, decontamination.find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop or repeat documents so that domains, languages and sources have their target share of tokens.

    Documents that are used more than once stand in the result as often.
    """
    counted = token_counts.count_tokens(docs, keep=("doc_id", "lang", "source")).withColumnRenamed("n_tokens", "tokens")
    copies = _new_name(docs, "copies")
    used = mixing.mix_sources(mixing.with_domain(counted)).groupBy("doc_id").agg(F.max("copies").alias(copies))
    found = docs.alias("d").join(used.alias("u"), F.col("d.doc_id").eqNullSafe(F.col("u.doc_id")))
    return found.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select("d.*")


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids as ORC files; returns each document's place in the stream, read from them."""
    path = new_run_dir(spark, "token_files")
    token_files.write_tokens(docs, path)
    return token_files.token_digests(token_files.read_tokens(spark, path))


STAGES = [
    ("language ID", keep_identified),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_to_weights),
    ("token-ID output", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored as Parquet and read by the next stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, data_dir), new_run_dir(spark, name.lower().replace(" ", "_")))
    return docs
