"""Streaming jobs that clean incoming offers and maintain search statistics and category counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.functions.numbers import finite_or_null
from farerank.operators.categories import VALUE, count_categories
from farerank.operators.metrics import is_eligible
from farerank.operators.parsing import count_unparsed, parse_offers
from farerank.operators.profiling import COLUMN_NAME
from farerank.sources.keyed_table import KeyedTable
from farerank.streaming.jobs import StreamJob, start, start_foreach_batch_query

PARSED_TEXT_COLUMNS = (*c.LEG_TIMES, *c.LEG_DURATIONS)

SEARCH_STATS_SCHEMA = (
    "ranker_id string, n_offers bigint, n_priced bigint, min_price double, max_price double, cheapest_id bigint, "
    "is_eligible boolean"
)
CATEGORY_COUNTS_SCHEMA = (
    "column_name string, value string, n_rows bigint, encoded double"
)


def clean_offers(
    offers: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Append all parsed offers to ``clean``, and the raw records of those with parse failures to ``quarantine``.

    Both outputs are Spark file sinks, which provide exactly-once delivery.
    """
    validated_df = offers.withColumn(
        "n_unparsed", count_unparsed(offers, PARSED_TEXT_COLUMNS)
    )
    parsed_df = parse_offers(validated_df).withColumn(c.PRICE, finite_or_null(c.PRICE))
    clean_df = parsed_df.select(
        c.ID, c.SEARCH_ID, c.REQUEST_TIME, *PARSED_TEXT_COLUMNS, c.PRICE, "n_unparsed"
    )
    outputs = {
        "clean": clean_df,
        "quarantine": validated_df.filter(F.col("n_unparsed") > 0),
    }
    queries = []
    for name, df in outputs.items():
        writer = df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
        queries.append(start(writer, f"{output_dir}/{name}-checkpoint", interval))
    return StreamJob(
        queries,
        lambda: offers.sparkSession.read.schema(clean_df.schema).parquet(
            f"{output_dir}/clean"
        ),
    )


def track_search_stats(
    offers: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain each search's offer count, price range and cheapest offer. The state is one small row per search."""
    price = finite_or_null(c.PRICE)
    stats_df = offers.groupBy(c.SEARCH_ID).agg(
        F.count("*").alias("n_offers"),
        F.count(price).alias("n_priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.min(F.when(price.isNotNull(), F.struct(price, c.ID)))[c.ID].alias(
            "cheapest_id"
        ),
    )
    table = KeyedTable(
        offers.sparkSession,
        f"{output_dir}/searches",
        SEARCH_STATS_SCHEMA,
        [c.SEARCH_ID],
    )
    query = start_foreach_batch_query(
        stats_df.withColumn("is_eligible", is_eligible()),
        table.upsert,
        output_dir,
        interval,
    )
    return StreamJob([query], table.read)


def track_category_counts(
    offers: DataFrame,
    output_dir: str,
    columns: Sequence[str] = c.AIRPORTS_AND_CARRIERS,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the frequency encoding table. Each micro-batch updates the running counts without rescanning history."""
    counts_df = count_categories(offers, columns).withColumn(
        "encoded", F.log1p("n_rows")
    )
    table = KeyedTable(
        offers.sparkSession,
        f"{output_dir}/counts",
        CATEGORY_COUNTS_SCHEMA,
        [COLUMN_NAME, VALUE],
    )
    return StreamJob(
        [start_foreach_batch_query(counts_df, table.upsert, output_dir, interval)],
        table.read,
    )
