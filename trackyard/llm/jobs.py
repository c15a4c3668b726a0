"""Corpus jobs that read from and write to storage locations. Inputs are Parquet files or tables saved by other jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit, size

from trackyard.errors import InputError
from trackyard.jobs.outputs import JobOutput, JobResult
from trackyard.llm import (
    alignment,
    decontamination,
    language_model,
    main_text,
    minhash,
    quality_rules,
    sharding,
    simhash,
    tokens,
)
from trackyard.llm.labelled_pages import label_pages
from trackyard.llm.manifest import (
    ManifestSettings,
    find_missing_leaves,
    load_manifest,
    verify_rows,
    write_manifest,
)
from trackyard.llm.quality_network import fit_quality_network, score_quality
from trackyard.llm.text_scores import score_texts
from trackyard.llm.toxicity import fit_toxicity, score_toxicity
from trackyard.llm.training_order import write_training_order
from trackyard.sources import locations, versions
from trackyard.sources.scratch import materialize


def extract_text(
    spark: SparkSession, *, pages: str, output: str, labelled: str | None = None
) -> JobResult:
    """Extract and save the main text of all ``pages``.

    The model is trained on ``labelled`` (html, main_text) if given, otherwise on an auto-labelled sample of the pages.
    """
    pages_df = _read(spark, pages, "html")
    out = JobOutput(spark, output)
    weights = main_text.fit_page_model(
        _read(spark, labelled, "html", "main_text")
        if labelled
        else label_pages(pages_df)
    )
    texts_df = main_text.extract_main_text(
        pages_df, weights, pages_df.drop("html").columns
    )
    return out.result(
        out.save_table("main_texts", texts_df, without_text=count_if(col("text") == ""))
    )


def rate_toxicity(
    spark: SparkSession,
    *,
    documents: str,
    labels: str,
    output: str,
    label: str = "toxic",
) -> JobResult:
    """Train on the ``label`` column of ``labels`` and save each document's probability of being toxic."""
    docs_df = _read_documents(spark, documents)
    out = JobOutput(spark, output)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, _read_labels(spark, labels, label)), ["doc_id"]
    )
    return out.result(
        out.save_table("toxicity_scores", scored_df, mean_score=avg("score"))
    )


def rate_quality(
    spark: SparkSession,
    *,
    documents: str,
    labels: str,
    output: str,
    label: str = "quality",
) -> JobResult:
    """Train on the ``label`` column of ``labels`` and save each document's probability of being high quality."""
    docs_df = _read_documents(spark, documents)
    out = JobOutput(spark, output)
    scored_df = score_quality(
        docs_df,
        fit_quality_network(docs_df, _read_labels(spark, labels, label)),
        ["doc_id"],
    )
    return out.result(
        out.save_table("quality_scores", scored_df, mean_score=avg("score"))
    )


def apply_quality_rules(
    spark: SparkSession, *, documents: str, output: str, threshold: float = 0.5
) -> JobResult:
    """Fit the quality rule weights on the input documents and save each document's metrics and keep/drop decision."""
    metrics_df = materialize(
        quality_rules.measure_texts(_read_documents(spark, documents)).drop("text")
    )
    verdicts_df = quality_rules.judge_quality(
        metrics_df, quality_rules.fit_label_model(metrics_df), threshold
    )
    out = JobOutput(spark, output)
    return out.result(
        out.save_table("quality_verdicts", verdicts_df, kept=count_if("kept"))
    )


def drop_near_duplicates(
    spark: SparkSession, *, documents: str, output: str, max_distance: int = 2
) -> JobResult:
    """Deduplicate with SimHash, saving one document per cluster linked by Hamming distance <= ``max_distance``."""
    docs_df = _read_documents(spark, documents)
    out = JobOutput(spark, output)
    deduplicated_df = simhash.drop_near_duplicates(
        docs_df, simhash.SimHashSettings(max_distance=max_distance)
    )
    return out.result(
        out.save_table("distinct_documents", deduplicated_df, kept=count("*"))
    )


def drop_similar_documents(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    shingle_words: int = 5,
    percent: int = 80,
) -> JobResult:
    """Deduplicate with MinHash, saving one document per cluster linked by shingle set similarity >= ``percent``."""
    docs_df = _read_documents(spark, documents)
    out = JobOutput(spark, output)
    deduplicated_df = minhash.drop_similar(
        docs_df, minhash.MinHashSettings(shingle_words, percent)
    )
    return out.result(
        out.save_table("dissimilar_documents", deduplicated_df, kept=count("*"))
    )


def decontaminate(
    spark: SparkSession,
    *,
    documents: str,
    benchmark: str,
    output: str,
    window_words: int = 10,
) -> JobResult:
    """Remove all passages that match the ``benchmark`` (item_id, text) and save the cleaned documents."""
    benchmark_df = _read(spark, benchmark, "item_id", "text")
    settings = decontamination.SearchSettings(window_words)
    cleaned_df = decontamination.remove_contamination(
        _read_documents(spark, documents), benchmark_df, settings
    )
    out = JobOutput(spark, output)
    return out.result(
        out.save_table("decontaminated_documents", cleaned_df, kept=count("*"))
    )


def learn_language(spark: SparkSession, *, documents: str, output: str) -> JobResult:
    """Fit a trigram model to the documents and save it as the next version of ``language_model``."""
    docs_df = _read_documents(spark, documents)
    out = JobOutput(spark, output)
    with out.new_version("language_model") as folder:
        out.totals["tokens"] = language_model.fit_language_model(
            docs_df, folder
        ).train_tokens
    return out.result(docs_df)


def rate_fluency(
    spark: SparkSession, *, documents: str, model: str, output: str
) -> JobResult:
    """Save each document's log10 probability and perplexity under a saved language ``model``."""
    loaded_model = language_model.load_language_model(
        spark, versions.resolve_current_location(spark, model)
    )
    scored_df = score_texts(_read_documents(spark, documents), loaded_model)
    perplexity = F.pow(lit(10), -col("score") / col("n_tokens"))
    out = JobOutput(spark, output)
    return out.result(
        out.save_table("fluency_scores", scored_df.withColumn("perplexity", perplexity))
    )


def shard_documents(
    spark: SparkSession, *, documents: str, output: str, shards: int = 16
) -> JobResult:
    """Load or create the slot map in ``output``, rebalance it, and save the documents partitioned by shard."""
    docs_df = sharding.with_hash_and_size(_read_documents(spark, documents))
    out = JobOutput(spark, output)
    location = out.location("slot_map")
    is_new = not out.version("slot_map")
    previous_map = (
        sharding.SlotMap.round_robin(shards)
        if is_new
        else sharding.load_slot_map(spark, location)
    )
    slot_map = sharding.rebalance(docs_df, previous_map, shards)
    out.outputs["slot_map"] = sharding.save_slot_map(spark, slot_map, location)
    out.totals["moved_slots"] = sum(
        before != after for before, after in zip(previous_map.owners, slot_map.owners)
    )
    sharded_df = sharding.assign_shards(docs_df, slot_map).hint("rebalance", "shard")
    return out.result(out.save_table("shards", sharded_df, "shard"))


def encode_documents(
    spark: SparkSession, *, documents: str, output: str, tokenizer: str | None = None
) -> JobResult:
    """Tokenize each document with the ``tokenizer`` file and save the token ids."""
    docs_df = _read_documents(spark, documents)
    out = JobOutput(spark, output)
    encoded_df = tokens.encode(
        docs_df, tokens.compile_tokenizer(docs_df, tokenizer), ["doc_id"]
    )
    return out.result(
        out.save_table("token_ids", encoded_df, tokens=F.sum(size("token_ids")))
    )


def write_token_shards(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    key: str = "epoch-0",
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
) -> JobResult:
    """Save the documents as binary token shards in the training order determined by ``key``."""
    docs_df = _read_documents(spark, documents)
    loaded_tokenizer = tokens.load_tokenizer(spark, tokenizer)
    out = JobOutput(spark, output)
    with out.new_version("token_shards") as folder:
        index_df = write_training_order(
            docs_df, loaded_tokenizer, folder, key, sequence_tokens, shard_sequences
        )
    return out.result(index_df)


def align_tokenizers(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    piece_model: str | None = None,
    overlaps: bool = False,
) -> JobResult:
    """Save the token alignments between a byte-level ``tokenizer`` and a ``piece_model``, and their frequencies."""
    docs_df = _read_documents(spark, documents)
    out = JobOutput(spark, output)
    output_columns = (
        [*alignment.GROUP_COLUMNS, "overlaps"] if overlaps else alignment.GROUP_COLUMNS
    )
    tokenizer_pair = alignment.load_tokenizer_pair(spark, tokenizer, piece_model)
    aligned_df = alignment.align_tokens(
        docs_df, tokenizer_pair, ["doc_id"], output_columns
    )
    saved_df = out.save_table(
        "token_alignments", aligned_df, unaligned=count_if(size("links") == 0)
    )
    out.save_table("link_counts", alignment.count_links(saved_df), links=F.sum("count"))
    return out.result(saved_df)


def record_manifest(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    columns: Sequence[str] = ManifestSettings.columns,
    group: str = ManifestSettings.group,
) -> JobResult:
    """Save a Merkle manifest of the documents' ``columns``, with one tree per ``group``, and report its root hash."""
    docs_df = _read(spark, documents, "doc_id", group, *columns)
    out = JobOutput(spark, output)
    with out.new_version("manifest") as folder:
        out.totals["root"] = write_manifest(
            docs_df, folder, ManifestSettings(tuple(columns), group)
        ).root
    return out.result(docs_df)


def verify_documents(
    spark: SparkSession, *, documents: str, manifest: str, output: str
) -> JobResult:
    """Verify documents against a saved ``manifest`` and report any that are changed, new or missing."""
    loaded_manifest = load_manifest(
        spark, versions.resolve_current_location(spark, manifest)
    )
    out = JobOutput(spark, output)
    docs_df = _read(
        spark,
        documents,
        "doc_id",
        loaded_manifest.settings.group,
        *loaded_manifest.settings.columns,
    )
    verification_df = materialize(
        verify_rows(docs_df, loaded_manifest).select("doc_id", "leaf", "verified")
    )
    out.save_table(
        "absent_documents",
        find_missing_leaves(verification_df, loaded_manifest),
        absent=count("*"),
    )
    totals = {"changed": count("leaf"), "unrecorded": count_if(isnull("leaf"))}
    return out.result(
        out.save_table(
            "unverified_documents", verification_df.filter("NOT verified"), **totals
        )
    )


JOBS = (
    extract_text,
    rate_toxicity,
    rate_quality,
    apply_quality_rules,
    drop_near_duplicates,
    drop_similar_documents,
    decontaminate,
    learn_language,
    rate_fluency,
    shard_documents,
    encode_documents,
    write_token_shards,
    align_tokenizers,
    record_manifest,
    verify_documents,
)


def _read(spark: SparkSession, location: str, *required_columns: str) -> DataFrame:
    if not locations.exists(spark, location):
        raise InputError(f"An input is missing: nothing lies at '{location}'.")
    df = spark.read.parquet(versions.resolve_current_location(spark, location))
    if missing_columns := [name for name in required_columns if name not in df.columns]:
        raise InputError(
            f"The input at '{location}' lacks the column(s) {', '.join(missing_columns)}."
        )
    return df


def _read_documents(spark: SparkSession, location: str) -> DataFrame:
    return _read(spark, location, "doc_id", "text")


def _read_labels(spark: SparkSession, location: str, label_column: str) -> DataFrame:
    return _read(spark, location, "doc_id", label_column).select(
        "doc_id", col(label_column).alias("label")
    )
