"""Join-based exact word search: find the best document containing all required words and the most preferred ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    bool_and,
    col,
    collect_list,
    concat,
    explode,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trackyard.algorithms.joins import skew_join
from trackyard.algorithms.membership import possibly_among, split_by
from trackyard.session import partition_count_for_rows
from trackyard.sources.scratch import materialize, materialize_counted


def find_best_documents(
    searches: DataFrame,
    documents: DataFrame,
    doc_freq_threshold: int = 4,
    shortest_first: bool = False,
) -> DataFrame:
    """Match searches (``required`` and ``preferred`` words) to their best documents (``words`` and a ``rank``).

    All three word columns are arrays of distinct, non-empty words without spaces. Of the documents with every required
    word, the one with the most preferred words is selected, with ties broken by lowest ``rank``. Returns ``required``,
    ``preferred``, the document's ``rank`` and its number of ``matched`` preferred words, for each distinct search that
    has a match.

    Common words are not dropped as stop words. Each search is instead expanded into lookups: one for each preferred
    word that could be the rarest in the best match, with a ``tail`` of that word and the more frequent ones, and one
    with an empty tail. Lookups on a rare word join few documents, and those on only common words are shared by many
    searches. Intermediate steps identify a search by a numeric id rather than by its words.

    Pass ``shortest_first`` if fewer words always imply a lower ``rank``. A single-word lookup then joins only the
    shortest documents that contain the word. Duplicate documents do not affect the result, but each is searched, so
    deduplicate them first, while they are still compact strings.
    """
    documents = materialize(
        documents.withColumn("document", monotonically_increasing_id())
    )
    searches, term_count = _assign_search_ids(searches)

    # Of two documents that match equally well, the one in the higher tier is never selected.
    documents = documents.withColumn(
        "tier", size("words") if shortest_first else lit(0)
    )
    matches = _run_lookups(
        materialize(
            _build_lookups(searches, term_count, documents, doc_freq_threshold)
        ),
        documents,
    )
    best_matches = matches.groupBy("search").agg(F.min("best").alias("best"))
    results = _deserialize_word_arrays(
        best_matches.join(searches, "search"), "required", "preferred"
    )
    match_count = size(array_intersect("required", "preferred")) - col(
        "best.negated_matches"
    )
    return results.select(
        "required", "preferred", "best.rank", match_count.alias("matched")
    )


def serialize_word_arrays(rows: DataFrame, *columns: str) -> DataFrame:
    """Serialize word arrays as space-delimited strings to reduce shuffle size.

    A shuffled array pads each word and adds eight bytes to it.
    """
    return rows.withColumns({name: array_join(name, " ") for name in columns})


def _deserialize_word_arrays(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumns({name: _split_words(name) for name in columns})


def _split_words(column: str) -> Column:
    return array_remove(split(column, " "), "")


def _assign_search_ids(searches: DataFrame) -> tuple[DataFrame, int]:
    """Return the serialized, deduplicated searches with a ``search`` id, and their total word count.

    Searches without a required word are dropped.
    """
    serialized = serialize_word_arrays(searches, "required", "preferred")
    with_ids = (
        serialized.select("required", "preferred")
        .distinct()
        .withColumn("search", monotonically_increasing_id())
    )
    observation = Observation()
    term_count = F.sum(
        array_size(concat(_split_words("required"), _split_words("preferred")))
    )
    valid_searches = materialize(
        with_ids.filter(col("required") != "").observe(
            observation, term_count.alias("terms")
        )
    )
    return valid_searches, observation.get["terms"] or 0


def _build_lookups(
    searches: DataFrame, term_count: int, documents: DataFrame, doc_freq_threshold: int
) -> DataFrame:
    """Build one lookup per ``search`` and ``tail``, with its ``required`` words and the join key ``entry``.

    The join key is a hash of the rarest word that a document must contain. If more than ``doc_freq_threshold``
    documents contain that ``first`` word, it is ``paired`` with the second rarest or, if there is none, restricted to
    the lowest tier that contains it.
    """
    occurrences = documents.select(explode("words").alias("word"), "tier")
    frequencies = occurrences.groupBy("word").agg(
        F.count("*").alias("count"), F.min("tier").alias("tier")
    )
    deserialized = _deserialize_word_arrays(searches, "required", "preferred")
    terms = deserialized.withColumn(
        "word", explode(array_union("required", "preferred"))
    )
    terms = terms.select(
        "search", "word", array_contains("required", col("word")).alias("is_required")
    )
    is_required = col("is_required")
    in_corpus = col("count").isNotNull()

    def collect_rarest_first(condition: Column) -> Column:
        return sort_array(
            collect_list(when(condition, struct("count", "word", "tier")))
        )

    # The join spreads a search's words across partitions, so map-side aggregation would only build one-word lists.
    sorted_terms = (
        skew_join(terms, frequencies, "word")
        .repartition(
            partition_count_for_rows(searches.sparkSession, term_count), "search"
        )
        .groupBy("search")
        .agg(
            collect_rarest_first(is_required).alias("musts"),
            collect_rarest_first(~is_required & in_corpus).alias("extras"),
            bool_and(in_corpus | ~is_required).alias("answerable"),
        )
        .filter("answerable")
    )
    tail = F.slice("extras", col("start"), size("extras"))
    rarest = F.slice(sort_array(concat("musts", F.slice(tail, 1, 1))), 1, 2)
    tail_starts = sorted_terms.withColumn(
        "start", explode(sequence(lit(1), size("extras") + 1))
    )
    lookups = tail_starts.select(
        "search",
        col("musts.word").alias("required"),
        tail["word"].alias("tail"),
        rarest.alias("rarest"),
    )

    first_term = get("rarest", 0)
    second_term = get("rarest", 1)
    first_key = xxhash64(first_term["word"])
    is_frequent = first_term["count"] > doc_freq_threshold
    is_paired = is_frequent & second_term.isNotNull()
    second_key = (
        when(is_paired, xxhash64(second_term["word"]))
        .when(is_frequent, first_term["tier"])
        .otherwise(first_key)
    )
    keyed = lookups.withColumns(
        {
            "first": first_key,
            "paired": is_paired,
            "entry": xxhash64(first_key, second_key),
        }
    )
    return serialize_word_arrays(keyed.drop("rarest"), "required", "tail")


def _run_lookups(lookups: DataFrame, documents: DataFrame) -> DataFrame:
    """Run the lookups and return a few rows per ``search`` with the ``best`` matches found.

    A lookup shared by several searches runs once, with a null search id, and its result is joined back on its words.
    All other lookups keep their search id, so they skip both the deduplication and the join back.
    """
    shared, unshared = _split_shared_lookups(lookups)
    deduplicated = unshared.unionByName(
        shared.drop("search").distinct(), allowMissingColumns=True
    )

    is_shared = isnull("search")
    join_keys = ["required", "tail"]
    required_words = concat(
        _split_words("required"), F.slice(_split_words("tail"), 1, 1)
    )
    sort_key = struct(
        (-size(array_intersect(_split_words("tail"), "words"))).alias(
            "negated_matches"
        ),
        "rank",
    )
    matches = materialize(
        _candidates(deduplicated, documents)
        .join(documents, "document")
        .filter(size(array_except(required_words, "words")) == 0)
        .groupBy(
            "search", *(when(is_shared, col(name)).alias(name) for name in join_keys)
        )
        .agg(F.min(sort_key).alias("best"))
    )
    shared_matches = skew_join(
        shared, matches.filter(is_shared).drop("search"), join_keys, "inner"
    )
    return (
        matches.filter(~is_shared)
        .select("search", "best")
        .unionByName(shared_matches.select("search", "best"))
    )


def _split_shared_lookups(lookups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lookups into those possibly shared across searches and those definitely not. Only hashes are shuffled."""
    hashed = lookups.withColumn("lookup", xxhash64("required", "tail"))
    duplicates, count = materialize_counted(
        hashed.groupBy("lookup").count().filter("count > 1").select("lookup")
    )
    shared, unshared = split_by(hashed, duplicates, count)
    return materialize(shared.drop("lookup")), unshared.drop("lookup")


def _candidates(lookups: DataFrame, documents: DataFrame) -> DataFrame:
    """Pair each lookup with the id of every ``document`` that matches its ``entry`` join key.

    Joining on hashes keeps the rows of the largest shuffle narrow. Words and word pairs that no lookup uses are
    filtered out during the document scan, before the join.
    """
    lookup_df, lookup_count = materialize_counted(lookups)

    hashed = documents.select(
        "document",
        "tier",
        transform("words", lambda word: xxhash64(word)).alias("hashes"),
    )
    occurrences = hashed.withColumn("first", explode("hashes")).withColumn(
        "paired", explode(lit([False, True]))
    )
    postings = possibly_among(
        occurrences, lookup_df.select("first", "paired"), lookup_count
    )
    second_keys = when(col("paired"), col("hashes")).otherwise(array("first", "tier"))
    pairs = postings.select("document", "first", explode(second_keys).alias("second"))
    document_keys = pairs.select("document", xxhash64("first", "second").alias("entry"))
    candidate_keys = possibly_among(
        document_keys, lookup_df.select("entry"), lookup_count
    )
    return candidate_keys.join(
        lookup_df.select("search", "required", "tail", "entry"), "entry"
    )
