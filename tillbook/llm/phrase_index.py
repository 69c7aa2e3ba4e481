"""A distributed positional inverted index, with exact phrase and proximity search.

The index is sharded by document, so building it never shuffles postings or collects a frequent term in one partition.
Within a shard, postings are sorted by term and stored in small row groups, so a search reads only the row groups that
contain its terms. A stored term dictionary identifies the two rarest terms of each phrase. Their posting lists are
intersected at the terms' relative offset, and the few remaining candidates are verified against the stored words, so
the long posting lists of frequent terms are not read. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.columns import ascii_lower, once, sanitize_text
from tillbook.llm.documents import join_to_documents, get_side_table_bytes
from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import materialize, resolve_output_folder

GROUP_POSTINGS = 2**16
# Maximum terms in a Parquet pushdown filter. More would match nearly every row group, so a join is used instead.
MOST_PUSHED_TERMS = 20_000

# Keep document row groups small so that work is spread evenly across the tasks that sort their postings.
_GROUP_BYTES = 2**22
# Words are runs of digits, lower-case ASCII letters and non-ASCII characters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TABLES = {
    "documents": "doc bigint, doc_id bigint, n_words bigint, words string",
    "postings": "term bigint, doc bigint, position int",
    "dictionary": "term bigint, count bigint",
}


def _normalize_words(text: Column | str) -> Column:
    return F.trim(
        F.regexp_replace(ascii_lower(sanitize_text(text)), _BETWEEN_WORDS, " ")
    )


def words(text: Column | str) -> Column:
    """Tokenize text into words, lower-casing ASCII letters only. Null text produces an empty array."""
    return F.array_remove(F.split(_normalize_words(text), " "), "")


def _term_key(word_col: str) -> Column:
    """Pack a word's length (high bits) and hash into a key. Frequent words are short, so they sort apart from rare ones."""
    length = F.least(F.octet_length(word_col), F.lit(15)).cast("long")
    return (
        F.shiftleft(length, 48) + F.shiftrightunsigned(F.xxhash64(word_col), 16)
    ).alias("term")


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(_TABLES[table]).parquet(f"{path}/{table}")


def _join_lookup_table(
    df: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table derived from the phrases, using a broadcast join if it fits and a salted join otherwise."""
    return skew_aware_join(
        df, materialize(table), on, how, broadcast_bytes=get_side_table_bytes(df)
    )


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index stored as three tables.

    :ivar documents: each indexed row's surrogate key ``doc``, ``doc_id``, ``n_words`` and space-separated ``words``.
    :ivar postings: one row per occurrence of a ``term`` at a ``position`` in a ``doc``.
    :ivar dictionary: each ``term`` with the ``count`` of its postings.
    """

    documents: DataFrame
    postings: DataFrame
    dictionary: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        group_postings: int = GROUP_POSTINGS,
    ) -> PhraseIndex:
        """Build an index from the ``doc_id`` and ``text`` columns and write it to ``path`` or to scratch space.

        Each row gets a surrogate key, so duplicate rows, duplicate ids and null ids are indexed separately. Null and
        empty texts have no words, texts may be of any length, empty input produces an empty index, and other columns
        are ignored.

        :param group_postings: the number of postings per row group, the smallest unit that a search can read.
        """
        spark = docs.sparkSession
        folder = resolve_output_folder(docs.sparkSession, path)

        def write_tables(staging_path: str) -> None:
            doc_key = F.monotonically_increasing_id().alias("doc")
            normalized_text = _normalize_words("text").alias("words")
            word_count = (
                F.when(F.col("words") == "", 0)
                .otherwise(F.size(F.split("words", " ")))
                .cast("long")
            )
            documents = docs.select(
                doc_key, F.col("doc_id").cast("long"), normalized_text
            ).withColumn("n_words", word_count)
            documents.write.option("parquet.block.size", _GROUP_BYTES).parquet(
                f"{staging_path}/documents"
            )
            exploded_words = F.posexplode(F.split("words", " ")).alias(
                "position", "word"
            )
            tokens = (
                _read(spark, staging_path, "documents")
                .filter(F.col("n_words") > 0)
                .select("doc", exploded_words)
            )
            write_options = {
                "compression": "zstd",
                "parquet.block.row.count.limit": group_postings,
                "parquet.enable.dictionary#position": False,
            }
            postings = tokens.select(
                _term_key("word"), "doc", "position"
            ).sortWithinPartitions("term")
            postings.write.options(**write_options).parquet(f"{staging_path}/postings")
            _read(spark, staging_path, "postings").groupBy(
                "term"
            ).count().write.parquet(f"{staging_path}/dictionary")

        folder.publish(write_tables)
        return cls.open(spark, folder.path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(*[_read(spark, path, table) for table in _TABLES])

    def lists(self, terms: DataFrame) -> DataFrame:
        """Return the postings of each distinct ``term`` in a single scan, skipping row groups with no matching term."""
        term_keys = terms.limit(MOST_PUSHED_TERMS + 1).toArrow()["term"].to_pylist()
        if not 0 < len(term_keys) <= MOST_PUSHED_TERMS:
            return _join_lookup_table(self.postings, terms, "term", "left_semi")
        return self.postings.filter(
            f"term IN ({', '.join(f'{term}L' for term in term_keys)})"
        )

    def _seeds(self, phrases: DataFrame) -> DataFrame:
        """Select each phrase's rarest term (``anchor``, at ``offset``) and next rarest (``partner``, at ``offset + gap``).

        A single-word phrase uses its anchor as the partner. Phrases containing a word missing from the index are dropped.
        """
        tokens = phrases.select("phrase", F.posexplode("words").alias("offset", "word"))
        terms = materialize(tokens.select("phrase", "offset", _term_key("word")))
        term_counts = _join_lookup_table(
            self.dictionary, terms.select("term").distinct(), "term", "left_semi"
        )
        terms_by_frequency = F.sort_array(
            F.collect_list(F.struct("count", "offset", "term"))
        ).alias("terms")
        ranked_terms = (
            _join_lookup_table(terms, term_counts, "term", "left")
            .groupBy("phrase")
            .agg(terms_by_frequency)
        )
        anchor = F.get("terms", 0)
        partner = F.coalesce(F.get("terms", 1), anchor)
        seed_cols = (
            anchor["term"],
            anchor["offset"],
            partner["term"],
            partner["offset"] - anchor["offset"],
        )
        seeds = ranked_terms.filter(anchor["count"].isNotNull()).select(
            "phrase", *seed_cols
        )
        return materialize(seeds.toDF("phrase", "anchor", "offset", "partner", "gap"))

    def candidates(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase``, ``doc`` and ``start`` wherever a phrase's two rarest terms occur at the expected distance.

        Overlapping phrases share an anchor, and its posting list is shifted once per gap rather than once per phrase.
        """
        seeds = self._seeds(phrases)
        postings = materialize(
            self.lists(
                seeds.select(
                    F.explode(F.array("anchor", "partner")).alias("term")
                ).distinct()
            )
        )
        anchors = _join_lookup_table(
            postings.toDF("anchor", "doc", "at"),
            seeds.select("anchor", "gap").distinct(),
            "anchor",
        )
        expected_position = F.col("at") + F.col("gap")
        shifted = anchors.withColumn(
            "position",
            F.explode(F.sequence(expected_position - slop, expected_position + slop)),
        )
        term_pairs = materialize(
            shifted.join(
                postings.withColumnRenamed("term", "partner"), ["doc", "position"]
            )
        )
        seed_matches = _join_lookup_table(
            term_pairs, seeds, ["anchor", "gap", "partner"]
        )
        return seed_matches.select(
            "phrase", "doc", (F.col("at") - F.col("offset")).alias("start")
        ).distinct()

    def _passages(self, places: DataFrame, slop: int) -> DataFrame:
        """Add each candidate's ``passage``: its words plus ``slop`` on each side, null-padded outside the text."""
        documents = self.documents.select(F.col("doc").alias("doc_id"), "words")
        candidate_docs = join_to_documents(
            documents, places.select(F.col("doc").alias("key")).distinct(), "inner"
        )
        candidates_by_doc = places.groupBy("doc").agg(
            F.collect_list(F.struct("phrase", "start", "length")).alias("places")
        )

        def add_passage(doc_words: Column, candidate: Column) -> Column:
            positions = F.sequence(
                candidate["start"] - slop,
                candidate["start"] + candidate["length"] - 1 + slop,
            )
            return candidate.withField(
                "passage",
                F.transform(positions, lambda position: F.get(doc_words, position)),
            )

        passages = once(
            F.split("words", " "),
            lambda tokens: F.transform(
                "places", lambda candidate: add_passage(tokens, candidate)
            ),
        )
        candidates_with_words = candidates_by_doc.join(
            candidate_docs.select(F.col("key").alias("doc"), "record.words"), "doc"
        )
        return candidates_with_words.select("doc", F.inline(passages))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of each phrase, returning ``phrase``, ``doc``, the word position ``start`` and ``length``.

        :param phrases: a unique, non-null ``phrase`` id with its array of ``words``. An empty phrase never matches.
        :param slop: 0 for exact matching. Otherwise, the maximum distance of each word from its expected position
            relative to the phrase's rarest word (the first one in case of a tie). ``start`` is also derived from
            that word's position.
        """
        phrases = materialize(phrases.select("phrase", "words"))
        phrase_lengths = phrases.select("phrase", F.size("words").alias("length"))
        candidates = materialize(
            _join_lookup_table(self.candidates(phrases, slop), phrase_lengths, "phrase")
        )

        def is_within_slop(word: Column, offset: Column) -> Column:
            return F.array_contains(F.slice("passage", offset + 1, 2 * slop + 1), word)

        broadcast_threshold = get_side_table_bytes(phrases)
        joined = skew_aware_join(
            self._passages(candidates, slop),
            phrases,
            "phrase",
            keys_like=candidates,
            broadcast_bytes=broadcast_threshold,
        )
        matches = joined.filter(
            F.forall(F.transform("words", is_within_slop), lambda is_match: is_match)
        )
        return materialize(matches.select("phrase", "doc", "start", "length"))
