"""Detect benchmark passages in training documents using a positional inverted index of the documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import get_side_table_bytes, exclude_documents
from tillbook.llm.phrase_index import PhraseIndex, words
from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import materialize

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct n-grams as ``words``. Identical n-grams share a ``phrase`` id, even across items."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    tokenized_df = benchmark_df.select(item_id, words("text").alias("all"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("all") - window_words + 1, F.lit(1))
    )
    ngrams = F.explode(
        F.transform(starts, lambda start: F.slice("all", start, window_words))
    ).alias("words")
    windows_df = (
        tokenized_df.select("item_id", ngrams).filter(F.size("words") > 0).distinct()
    )
    return windows_df.withColumn("phrase", F.unhex(F.md5(F.array_join("words", " "))))


def detect_contamination(
    index: PhraseIndex,
    benchmark_df: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for every indexed row.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``n_hit`` counts the
    words covered by any window match. ``spans`` are the merged ranges of those words, as ``start`` and exclusive
    ``end``, and ``item_ids`` are the distinct ids of the items that match the document, as sorted strings.

    Null and empty texts never match, in documents or items, and texts may be of any length. Each document row gets
    one result row, so an empty corpus gives an empty result; an empty benchmark leaves every document uncontaminated.
    Item rows with the same id count as one item, a null id becomes the empty string, and other columns are ignored.

    :param benchmark_df: the benchmark items, with ``item_id`` and ``text`` columns.
    :param slop: values above 0 also match lightly edited passages; see ``PhraseIndex.search``.
    """
    windows_df = materialize(build_benchmark_windows(benchmark_df, window_words))
    phrases_df = windows_df.select("phrase", "words").distinct()
    matches_df = index.search(phrases_df, slop)
    broadcast_bytes = get_side_table_bytes(benchmark_df)

    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = (
        matches_df.withColumn("end", F.col("start") + F.col("length"))
        .withColumn("opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "stretch"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("stretch")).alias("spans"))
    )
    matched_items_df = skew_aware_join(
        matches_df.select("doc", "phrase").distinct(),
        windows_df.drop("words"),
        "phrase",
        broadcast_bytes=broadcast_bytes,
    )
    item_ids_df = matched_items_df.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    # Clip spans because a proximity match may extend past the document boundaries.
    clipped_spans = F.transform(
        F.coalesce("spans", F.array()),
        lambda span: F.struct(
            F.greatest(span["start"], F.lit(0)).cast("long").alias("start"),
            F.least(span["end"], "n_words").alias("end"),
        ),
    )
    report_df = (
        index.documents.join(spans_df, "doc", "left")
        .join(item_ids_df, "doc", "left")
        .withColumn("spans", clipped_spans)
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return report_df.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "spans",
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    slop: int = 0
) -> DataFrame:
    """Drop documents that contain a benchmark passage, preserving all columns.

    Rows with the same ``doc_id`` are kept or dropped together, and rows with a null ``doc_id`` are always kept.
    """
    report_df = detect_contamination(
        PhraseIndex.build(docs_df), benchmark_df, window_words=window_words, slop=slop
    )
    return exclude_documents(docs_df, report_df.filter("contaminated"))
