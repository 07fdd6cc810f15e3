"""Return the first page of search results in the style of a document store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, least, lit, when

from changescore.operators.picking import top_n_per_key
from changescore.workspace import materialize

PAGE_SIZE = 10
MAX_TOTAL_HITS = 10_000


def get_first_page(
    hits_df: DataFrame,
    query_col: str,
    order: Sequence[Column | str],
    page_size: int = PAGE_SIZE,
    total_cap: int = MAX_TOTAL_HITS,
) -> DataFrame:
    """Return the top `page_size` hits for each value of `query_col`, ranked in `hit_no`.

    `total_hits` is the hit count, capped at `total_cap`; `relation` is `eq` if that count is
    exact and `gte` if it is a lower bound.
    """
    hits_df = materialize(hits_df, "hits")
    hit_count = count("*")
    totals_df = hits_df.groupBy(query_col).agg(
        least(hit_count, lit(total_cap)).alias("total_hits"),
        when(hit_count > total_cap, "gte").otherwise("eq").alias("relation"),
    )
    page_df = top_n_per_key(hits_df, [query_col], order, page_size, "hit_no")
    return page_df.join(totals_df, query_col).sortWithinPartitions(query_col, "hit_no")
