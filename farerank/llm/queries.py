"""Predefined jobs. Each applies one operator to a full table in a data directory and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farerank.llm import (
    decontamination,
    line_templates,
    pieces,
    repeats,
    secret_scan,
    sharding,
    simhash,
    token_store,
    top_k,
    toxicity,
)
from farerank.llm.corpus import DOC_ID, TEXT, text_or_empty
from farerank.llm.piece_model import PieceModel
from farerank.llm.tokenising import resolve_tokenizer_path
from farerank.sources.storage import scratch_path
from farerank.sources.tables import Tables

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2

N_SHARDS = 24
RECORD_HEADER_BYTES = 8

QUANTISATION_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
N_NEIGHBOURS = 20

# Whitespace other than a single space. Matching single spaces too would cost one replacement per word.
IRREGULAR_WHITESPACE_PATTERN = r"[ \t-\r]{2,}|[\t-\r]"


def token_offsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, and read back each document's offset, token count and checksum."""
    path = output_dir or scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_PAIR_VOCABULARY, tokenizer_dir)
    token_store.write_token_store(
        _read_documents(spark, data_dir), path, tokenizer_path, END_OF_DOCUMENT_ID
    )
    stored = token_store.read_token_store(spark, path, packed=True)
    return stored.select(DOC_ID, "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard if the shard count grew by one."""
    content = F.coalesce(F.col(TEXT), F.lit("")).cast("binary")
    records = _read_documents(spark, data_dir).select(
        DOC_ID,
        (F.octet_length(content).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, sharding.equal_shard_weights(N_SHARDS))
    return sharded.withColumn(
        "grown_shard",
        sharding.get_shard_for_key(
            F.col(DOC_ID), sharding.equal_shard_weights(N_SHARDS + 1)
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages against earlier documents, and return word counts and a digest of the remaining text."""
    normalised_text = F.trim(
        F.regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    deduplicated = repeats.remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated.select(
        DOC_ID,
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        simhash.FINGERPRINT, F.lower(F.lpad(F.hex(simhash.FINGERPRINT), 16, "0"))
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the ids decode to the original text."""
    return compute_piece_ids(_read_documents(spark, data_dir), tokenizer_dir)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per secret pattern, a digest of those findings, and all finding spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secret_scan.SECRETS, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return secret_scan.scan_secrets(_read_documents(spark, data_dir)).select(
        DOC_ID,
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col(secret_scan.SECRETS)).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, ranked by inner product after quantisation."""
    vectors = top_k.quantise(
        Tables(spark, data_dir).read("embeddings"), QUANTISATION_SCALE
    )
    return top_k.search_top_k(
        vectors.filter(F.col(top_k.VEC_ID) % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        N_NEIGHBOURS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` third."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col(DOC_ID).cast("string")) % 3 == 1
    model = toxicity.ToxicityModel.fit(
        docs, Tables(spark, data_dir).read("labels").filter(~held_out)
    )
    predicted = (F.col(toxicity.SCORE) >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        DOC_ID, held_out.alias("held_out"), toxicity.SCORE, predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matching benchmark items, and most similar item."""
    flagged = decontamination.flag_leaks(
        _read_documents(spark, data_dir), Tables(spark, data_dir).read("benchmark")
    )
    leaks = F.col(decontamination.LEAKS)
    best_match = F.get(
        F.filter(
            leaks, lambda leak: leak["similarity"] == F.array_max(leaks["similarity"])
        ),
        0,
    )
    return flagged.select(
        DOC_ID,
        (F.size(leaks) > 0).alias("contaminated"),
        F.size(leaks).cast("bigint").alias("n_items"),
        best_match[decontamination.ITEM_ID].alias(decontamination.ITEM_ID),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
    )


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with boilerplate lines removed, and its original and dropped line counts."""
    return line_templates.drop_template_lines(_read_documents(spark, data_dir))


def compute_piece_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute the output of :func:`sentence_pieces` for any DataFrame of documents."""
    encoded = pieces.encode_pieces(
        docs, PieceModel.load(resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    )
    return encoded.select(
        DOC_ID,
        F.size(pieces.IDS).cast("bigint").alias("n_tokens"),
        pieces.IDS,
        "round_trips",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents").select(DOC_ID, TEXT)
