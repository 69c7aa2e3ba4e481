"""Pipeline from raw documents to token ids: language filter, line dedup, near-dedup, decontamination and tokenization.

Each stage takes a session, the previous stage's output, and the table directory. All but the last preserve the input
columns. Every stage returns an empty result for empty input, accepts texts of any length, and is unaffected by extra
columns, regardless of their names. Exact duplicate rows are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.language import LanguageModel, filter_by_language
from tillbook.llm.line_dedup import drop_common_lines
from tillbook.llm.queries import is_held_out, read_table, tokenize
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.storage.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or do not confidently match a trained language.

    This includes texts in unseen scripts and encoded data. The model is trained on the documents' own ``lang`` labels.
    A document with a null ``lang`` is classified like any other, and one that ties between two languages is kept.
    If there is no usable training data, only documents without letters are dropped.
    """
    return filter_by_language(docs, LanguageModel.fit(docs.filter(~is_held_out())))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute ``n_chars``.

    Documents are kept even if all their lines are removed. Null texts become empty, and duplicate rows count once.
    """
    cleaned = drop_common_lines(docs, count_lines=False)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null texts and texts without words form one cluster. All rows with the lowest id or a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the ``benchmark`` table.

    Null texts, empty texts and rows with a null id are kept. Rows with the same id are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text. Null texts yield no tokens."""
    return tokenize(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
