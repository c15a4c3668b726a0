"""Named queries with the signature ``query(spark, data_dir)``, each applying one operator to the full corpus.

The data directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text) as Parquet. Models are trained with one fold held out, so they can be evaluated on it without leakage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from trackyard.llm import (
    alignment,
    decontamination,
    minhash,
    quality_rules,
    sharding,
    simhash,
    tokens,
)
from trackyard.llm.labelled_pages import label_pages
from trackyard.llm.language_model import fit_language_model
from trackyard.llm.main_text import extract_main_text, fit_page_model
from trackyard.llm.quality_network import fit_quality_network, score_quality
from trackyard.llm.text_scores import score_texts
from trackyard.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from trackyard.llm.training_order import write_training_order
from trackyard.sources.locations import child
from trackyard.sources.scratch import materialize, scratch_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
SHARDS = 16


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``num_folds``, equals 1. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        _load_documents(spark, data_dir),
        _load_training_labels(spark, data_dir, "toxic"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label at a threshold of 0.7."""
    scored = score_toxicity(
        _load_documents(spark, data_dir), toxicity_model(spark, data_dir), ["doc_id"]
    )
    return _select_predictions(scored, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte-level network's quality probability per document and the prediction at a threshold of 0.5."""
    docs = _load_documents(spark, data_dir)
    network = fit_quality_network(
        docs, _load_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(
        score_quality(docs, network, ["doc_id"]), QUALITY_THRESHOLD
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, with the keep flag and posterior from the weakly supervised rules."""
    metrics = materialize(
        quality_rules.measure_texts(_load_documents(spark, data_dir)).drop("text")
    )
    scored = quality_rules.judge_quality(
        metrics, quality_rules.fit_label_model(metrics)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


TEXT_COUNTS_SQL = r"""
WITH parsed AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(len(words) - 2)) AS place, unnest(words[:-3]) AS a, unnest(words[2:-2]) AS b,
           unnest(words[3:]) AS c
    FROM parsed WHERE len(words) > 2
), twins AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, a, b, c) > 1
), repeated AS (
    SELECT row_no, count(DISTINCT place + step) AS covered FROM twins, range(3) steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM parsed LEFT JOIN repeated USING (row_no)
"""


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a new slot map for 16 size-balanced shards, and return each document's shard and position within it."""
    checksum = coalesce(crc32("text"), lit(0))
    sized_docs = sharding.with_hash_and_size(
        _load_documents(spark, data_dir)
    ).withColumn("text_crc32", checksum)
    records = materialize(sized_docs.drop("text"))
    location = scratch_path(spark, "slot-map")
    sharding.save_slot_map(
        spark,
        sharding.rebalance(records, sharding.SlotMap.round_robin(SHARDS)),
        location,
    )
    slot_map = sharding.load_slot_map(spark, location)
    return sharding.number_within_shards(
        sharding.assign_shards(records, slot_map), "slot"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = simhash.find_near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    benchmark = load_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _load_documents(spark, data_dir), benchmark, keep=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH parsed AS (
    SELECT row_number() OVER () AS row_no, * EXCLUDE (text),
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item, text FROM documents
          UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM parsed WHERE item IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT row_no, item, width, unnest(range(len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM parsed JOIN widths ON item IS NULL OR width = least(len(words), 10)
), hits AS (
    SELECT seen.row_no, sought.item, unnest(range(seen.place, seen.place + seen.width)) AS place
    FROM windows seen JOIN windows sought USING (phrase) WHERE seen.item IS NULL AND sought.item IS NOT NULL
), found AS (
    SELECT row_no, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM parsed LEFT JOIN found USING (row_no) WHERE item IS NULL
"""


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards and return their index, listing each 2,048-token sequence with its slot and documents."""
    output_dir = scratch_path(spark, "training-order")
    return write_training_order(
        _load_documents(spark, data_dir), tokens.load_tokenizer(spark), output_dir
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    docs = _load_documents(spark, data_dir)
    return tokens.round_trip(docs, tokens.compile_tokenizer(docs), ["doc_id"]).select(
        "doc_id", *token_digests()
    )


def token_digests() -> list[Column]:
    return [
        (length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 80% of the corpus."""
    docs = _load_documents(spark, data_dir)
    model = fit_language_model(
        docs.filter(~is_held_out(5)), scratch_path(spark, "language-model")
    )
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each row of ``pages`` (page_id, url, html), removing boilerplate."""
    pages = load_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, fit_page_model(label_pages(pages)), ["page_id", "url"]
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct bigram count and the minimum id in its connected component (Jaccard >= 80%)."""
    groups = minhash.find_similar_groups(
        _load_documents(spark, data_dir), minhash.MinHashSettings(shingle_words=2)
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE parsed AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_no, doc_id,
           if(len(words) < 2, words,
              list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS pairs
    FROM parsed
), held AS (SELECT row_no, len(pairs) AS size, unnest(pairs) AS pair FROM sets
), links AS MATERIALIZED (
    SELECT one.row_no AS source, other.row_no AS target FROM held one JOIN held other USING (pair)
    WHERE 100 * least(one.size, other.size) >= 80 * greatest(one.size, other.size)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM sets UNION SELECT target, doc_id FROM reached JOIN links ON source = row_no
)
SELECT sets.doc_id, len(pairs) AS n_shingles, component_id, sets.doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
"""


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document across two tokenizers; return token, group and link counts with corpus frequency scores."""
    docs = _load_documents(spark, data_dir)
    tokenizer_pair = alignment.load_tokenizer_pair(spark)
    aligned = alignment.align_tokens(
        docs, tokenizer_pair, ["doc_id"], [*alignment.GROUP_COLUMNS, "listing"]
    )
    count_cols = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_sizes",
        "n_links": "links",
    }
    count_exprs = (
        size(column).cast("bigint").alias(name) for name, column in count_cols.items()
    )
    digest = when(col("listing") == "", "").otherwise(sha2("listing", 256))
    doc_links = materialize(
        aligned.select("doc_id", *count_exprs, digest.alias("groups_sha256"), "links")
    )
    scored = alignment.score_links(
        doc_links,
        alignment.count_links(doc_links),
        ["doc_id", *count_cols, "groups_sha256"],
    )
    return scored.select("doc_id", *count_cols, "n_best", "count_sum", "groups_sha256")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents").select(
        "doc_id", col("text").cast("string")
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = load_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(3)).select(
        "doc_id", col(label_col).alias("label")
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_held_out(3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
