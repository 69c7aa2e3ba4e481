"""Report queries that run each operator on a folder of corpus tables and return one compact row per document.

Long outputs are reported as digests, so that two runs or two implementations can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.bpe import TokenAutomaton
from tillbook.llm.chat import format_conversations, parse_turns, extract_loss_text
from tillbook.llm.decontamination import detect_contamination
from tillbook.llm.language import LanguageModel
from tillbook.llm.line_dedup import drop_common_lines
from tillbook.llm.merkle import build_manifest
from tillbook.llm.phrase_index import PhraseIndex
from tillbook.llm.pii import PiiModel
from tillbook.llm.pii_rules import PII_KINDS
from tillbook.llm.quality import evaluate_documents
from tillbook.llm.sharding import write_shards
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.spelling_variants import group_variants, extract_latin_words
from tillbook.llm.toxicity import ToxicityModel
from tillbook.llm.vector_search import quantize, top_inner_products
from tillbook.sources.dataset import table_path
from tillbook.storage.scratch import resolve_output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _digest(text: Column | str) -> Column:
    return F.sha2(text, 256)


def tokenize(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and the decoded text.

    :param tokenizer: path to a tokenizer file; defaults to ``TOKENIZER_FILE`` in the ``TOKENIZER_DIR`` directory.
    """
    automaton = TokenAutomaton.from_file(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return docs.select("doc_id", automaton.round_trip("text").alias("trip")).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("trip.ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _digest("trip.decoded").alias("decoded_sha256"),
        F.col("trip.ids").alias("token_ids"),
    )


def token_digests(
    spark: SparkSession, folder: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize(read_table(spark, folder, "documents"), tokenizer).drop("token_ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def shard_manifest(
    spark: SparkSession, folder: str, *, shards: int = 16, output: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards of equal row counts and return a manifest with one row per slot."""
    written_df = write_shards(
        read_table(spark, folder, "documents"),
        resolve_output_folder(spark, output).path,
        shards,
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    return written_df.select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, folder, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.spans").cast("long").alias("n_spans"),
    )


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's line count, the number of common lines dropped, and a digest of the remaining text."""
    cleaned_df = drop_common_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", _digest("text").alias("kept_sha256")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule-based matches, plus all detected spans."""
    docs = read_table(spark, folder, "documents")
    pii_df = docs.select("doc_id", PiiModel.fit(docs).find("text").alias("found"))
    rule_spans = F.filter("found", lambda span: span["by_rule"])

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = _digest(format_spans(rule_spans)).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        format_spans("found").alias("spans"),
    )


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, extract the turns and the text included in the loss from the result, and hash both."""
    formatted_df = format_conversations(turns_df)
    parsed_df = formatted_df.withColumns(
        {"turns": parse_turns("text"), "learnt": extract_loss_text("segments")}
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        _digest("learnt").alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "error",
    )


def conversation_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``chat_digests`` to the conversations table."""
    return chat_digests(read_table(spark, folder, "conversations"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which items they match."""
    index = PhraseIndex.build(read_table(spark, folder, "documents"))
    return detect_contamination(index, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the holdout labels."""
    docs = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    scored_df = model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(
    spark: SparkSession, folder: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each one whose id is a multiple of ``query_every``."""
    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    queries_df = vectors_df.filter(
        F.col("vec_id") % query_every == 0
    ).withColumnRenamed("vec_id", "query_id")
    return top_inner_products(queries_df, vectors_df, k)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and result, with failed document and host rules as comma-separated strings."""
    evaluated_df = evaluate_documents(read_table(spark, folder, "documents")).drop(
        "host"
    )
    return evaluated_df.withColumns(
        {name: F.array_join(name, ",") for name in ("failed_rules", "host_faults")}
    )


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each long word that recurs in the corpus to the common spelling it may be a variant of."""
    return group_variants(
        read_table(spark, folder, "documents").select(
            F.explode(extract_latin_words("text")).alias("word")
        )
    )


def dataset_manifest(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the Merkle manifest, with an inclusion proof for each document, and read it back."""
    manifest_df = build_manifest(read_table(spark, folder, "documents"))
    target = resolve_output_folder(spark, output)
    target.publish(manifest_df.write.parquet)
    return spark.read.schema(manifest_df.schema).parquet(target.path)
