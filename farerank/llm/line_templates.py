"""Dropping boilerplate lines by their templates, in built-in expressions only.

Lines are sorted into a tree of fixed depth, by their number of tokens and then by their leading tokens (after He et
al., "Drain", 2017). Tokens with a digit are variable from the start, which gives a line its *shape*. Within a leaf,
a token is also variable if far fewer shapes have it in that position than have the line's other tokens. What is left
is the line's template. Unlike parsing line after line, this does not depend on the order of the rows.

Only hashes of lines are shuffled. Tokens are fetched just for leaves that could hold a recurring template.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank.llm.corpus import DOC_ID, TEXT, document_key, get_unused_column_name
from farerank.llm.expressions import indices, let
from farerank.llm.screening import bloom_filter_join
from farerank.operators.lookups import Lookup
from farerank.sources.storage import materialise

WILDCARD = "<*>"
TOKEN_PATTERN = r"\S+"
TOKEN_WITH_DIGIT_PATTERN = r"(?<!\S)[^\s\d]*+\d\S*+"

_SHAPE_KEYS = ["leaf", "shape"]


@dataclass(frozen=True)
class TemplateOptions:
    """What counts as a recurring template.

    Attributes:
        min_documents: A template recurs if this many different texts have it. Copies of a document count once, so
            that being copied does not empty it.
        leading_tokens: The levels of the tree below the number of tokens.
        min_constant_share: Words are generalised only if this share of the line's tokens stays,
        min_constants: and at least this many.
        keep_first: Whether the text with the smallest id keeps a recurring template. Otherwise a document that has
            many near copies vanishes from the corpus along with them.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    min_constant_share: float = 0.6
    min_constants: int = 4
    keep_first: bool = False

    def __post_init__(self) -> None:
        counts_fit = (
            self.min_documents >= 2
            and self.leading_tokens >= 0
            and self.min_constants >= 1
        )
        if not (counts_fit and 0 < self.min_constant_share <= 1):
            raise ValueError(f"Out of range: {self}")


def drop_template_lines(
    docs: DataFrame,
    options: TemplateOptions = TemplateOptions(),
    count_lines: bool = True,
) -> DataFrame:
    """Remove from ``text`` every line whose template recurs. ``count_lines`` appends ``n_lines``, ``n_lines_dropped``.

    Lines end at a line feed, and tokens at ASCII white space. Blank lines always stay, other lines stay exactly as
    they were, and no row is removed even if all its lines are. A line without any constant letter, such as a row of
    numbers, has to recur literally.

    A null text stays null and an empty one empty, both with no lines; a text of any length is read whole. Each row is
    judged by its text, so null ids and repeated rows make no difference. Other columns are kept unless they have the
    name of an output. An empty table stays empty.
    """
    key = get_unused_column_name(docs, "_key")
    dropped = get_unused_column_name(docs, "_dropped")
    texts = docs.select(document_key().alias("doc"), DOC_ID, TEXT)
    lines = materialise(_hash_lines(texts, options), "lines")
    doomed = Lookup.of(_find_recurring_shapes(texts, lines, options)).join(
        lines, _SHAPE_KEYS, "inner"
    )
    if options.keep_first:
        doomed = doomed.filter(F.col("content") != F.col("first_content"))
    numbers = Lookup.of(
        doomed.groupBy(F.col("doc").alias(key)).agg(
            F.collect_set("line_no").alias(dropped)
        )
    )

    def kept(all_lines: Column) -> Column:
        return F.transform(
            F.array_except(indices(F.size(all_lines)), dropped),
            lambda number: all_lines[number],
        )

    n_breaks = F.octet_length(TEXT) - F.octet_length(F.replace(TEXT, F.lit("\n")))
    results = {
        TEXT: F.when(F.isnull(dropped), F.col(TEXT)).otherwise(
            F.array_join(let(_split_lines(), kept), "\n")
        )
    }
    if count_lines:
        results["n_lines"] = (
            F.when(F.col(TEXT) != "", n_breaks + 1).otherwise(0).cast("bigint")
        )
        results["n_lines_dropped"] = F.coalesce(F.array_size(dropped), F.lit(0)).cast(
            "bigint"
        )
    marked = bloom_filter_join(numbers, docs.withColumn(key, document_key()), [key])
    return marked.withColumns(results).drop(key, dropped)


def _split_lines() -> Column:
    return F.split(TEXT, "\n")


def _with_tokens(lines: DataFrame) -> DataFrame:
    line, masked = F.col("line"), F.col("masked")
    return (
        lines.withColumn(
            "masked",
            F.when(
                line.rlike(r"\d"),
                F.regexp_replace(line, TOKEN_WITH_DIGIT_PATTERN, WILDCARD),
            ),
        )
        .withColumn("masked", F.when(masked.rlike(r"\p{L}"), masked).otherwise(line))
        .withColumn("tokens", F.regexp_extract_all(masked, F.lit(TOKEN_PATTERN), 0))
        .drop("line", "masked")
    )


def _hash_lines(texts: DataFrame, options: TemplateOptions) -> DataFrame:
    """For every line that is not blank, where it is, and hashes of its ``leaf``, its ``shape`` and its whole text."""
    hashed = texts.withColumn("content", F.xxhash64(TEXT))
    lines = hashed.select(
        "doc", DOC_ID, "content", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, options.leading_tokens))
    return _with_tokens(lines.filter(F.col("line").rlike(r"\S"))).select(
        "doc",
        DOC_ID,
        "content",
        "line_no",
        leaf.alias("leaf"),
        F.xxhash64("tokens").alias("shape"),
    )


def _find_recurring_shapes(
    texts: DataFrame, lines: DataFrame, options: TemplateOptions
) -> DataFrame:
    """The shapes whose template is in enough different texts, and the first of those as ``first_content``."""
    first = F.min(F.struct(F.isnull(DOC_ID), DOC_ID, "content"))["content"]
    busy_leaves = Lookup.of(
        lines.groupBy("leaf")
        .count()
        .filter(F.col("count") >= options.min_documents)
        .drop("count")
    )
    lines = busy_leaves.join(lines, ["leaf"], "left_semi")
    templates = Lookup.of(
        _extract_templates(_get_shape_examples(texts, lines), options)
    )
    recurring = Lookup.of(
        templates.join(lines, _SHAPE_KEYS, "inner")
        .groupBy("leaf", "template", "content")
        .agg(F.min(DOC_ID).alias(DOC_ID))
        .groupBy("leaf", "template")
        .agg(F.count("*").alias("n_texts"), first.alias("first_content"))
        .filter(F.col("n_texts") >= options.min_documents)
    )
    return recurring.join(templates.table, ["leaf", "template"], "inner").select(
        *_SHAPE_KEYS, "first_content"
    )


def _get_shape_examples(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``tokens`` of each shape, read from one line that has it."""
    firsts = (
        lines.groupBy(*_SHAPE_KEYS)
        .agg(F.min(F.struct("doc", "line_no")).alias("first"))
        .select(*_SHAPE_KEYS, "first.*")
    )
    wanted = Lookup.of(
        firsts.groupBy("doc").agg(
            F.collect_list(F.struct(*_SHAPE_KEYS, "line_no")).alias("wanted")
        )
    )

    def fetch(all_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda shape: shape.withField("line", all_lines[shape["line_no"]])
        )

    sources = bloom_filter_join(wanted, texts, ["doc"], "inner").select(
        F.inline(let(_split_lines(), fetch))
    )
    return materialise(
        _with_tokens(sources.drop("line_no").dropDuplicates(_SHAPE_KEYS)), "shapes"
    )


def _extract_templates(shapes: DataFrame, options: TemplateOptions) -> DataFrame:
    """For each shape, a hash of the tokens that stay constant in its ``template``, with their positions."""
    cell = ["leaf", "cell"]
    cells = shapes.select(*_SHAPE_KEYS, F.posexplode("tokens")).select(
        *_SHAPE_KEYS, F.xxhash64("pos", "col").alias("cell")
    )
    shared = Lookup.of(
        cells.groupBy(*cell)
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") > 1)
    )
    best_first = F.sort_array(F.collect_list(F.struct("support", "cell")), asc=False)
    ranked = (
        shared.join(cells, cell).groupBy(*_SHAPE_KEYS).agg(best_first.alias("cells"))
    )

    # The best supported tokens stay, and with them all that have over half the support of the weakest of those.
    n_required = F.greatest(
        F.ceil(F.size("cells") * options.min_constant_share),
        F.lit(options.min_constants),
    )
    bar = F.get("cells", (n_required - 1).cast("int"))["support"]
    constants = F.filter(
        "cells", lambda entry: bar.isNull() | (2 * entry["support"] > bar)
    )
    return ranked.select(*_SHAPE_KEYS, F.xxhash64(constants["cell"]).alias("template"))
