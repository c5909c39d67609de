"""Pipeline from raw documents to training token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
the input columns. Null and empty texts, null IDs, duplicate rows and empty tables are handled as documented by each
stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farerank.llm import decontamination, line_templates, queries, simhash
from farerank.llm.corpus import TEXT
from farerank.llm.toxicity import ToxicityModel
from farerank.sources.storage import materialise
from farerank.sources.tables import Tables

N_CHARS = "n_chars"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model fitted on the labels in ``sf_dir``. Null and empty texts are kept."""
    reader = Tables(spark, sf_dir)
    return ToxicityModel.fit(
        reader.read("documents"), reader.read("labels")
    ).drop_toxic(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a repeated template and update ``n_chars``. Rows are kept even if they become empty.

    The first document containing a template retains it, so one member of a large near-duplicate cluster stays intact.
    """
    options = line_templates.TemplateOptions(keep_first=True)
    cleaned_df = line_templates.drop_template_lines(docs, options, count_lines=False)
    if N_CHARS not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        N_CHARS, F.length(TEXT).cast(docs.schema[N_CHARS].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, Tables(spark, sf_dir).read("benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SentencePiece ``ids`` and ``round_trips`` per row. Null texts have no IDs."""
    return queries.compute_piece_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
