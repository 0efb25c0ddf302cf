"""Line deduplication by site-relative frequency, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.frames import (
    with_lookup_struct,
    unique_column_names,
    with_struct_fields,
)
from gaugehouse.sources.scratch import stage

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def find_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    site: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return ``site, line_key, n_pages, site_pages`` for lines found on more than ``max_ratio`` of a site's pages.

    A line must also appear on at least ``min_pages`` pages; otherwise every line of a small site would be boilerplate.
    Only 64-bit line hashes are shuffled, after map-side aggregation.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be above 0")
    # Blank lines have a null key. Append one to every page so the same aggregation also counts pages per site.
    line_keys = F.transform(
        F.split(F.concat_ws("\n", F.col(text), F.lit("")), "\n"), _line_key
    )
    page_lines = pages.select(
        F.col(site).alias("site"),
        F.explode(F.array_distinct(line_keys)).alias("line_key"),
    )
    counts = page_lines.groupBy("site", "line_key").agg(F.count("*").alias("n_pages"))
    frequent = stage(counts.filter(F.col("n_pages") >= min_pages))
    site_totals = frequent.filter(F.col("line_key").isNull()).select("site", "n_pages")
    lines = with_lookup_struct(
        frequent.filter(F.col("line_key").isNotNull()),
        [F.col("site")],
        site_totals,
        "total",
    )
    line_stats = lines.select(
        "site", "line_key", "n_pages", F.col("total.n_pages").alias("site_pages")
    )
    return line_stats.filter(F.col("n_pages") / F.col("site_pages") > max_ratio)


def strip_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    site: str = "source",
    text: str = "text",
    count_as: str | None = None,
) -> DataFrame:
    """Remove all lines flagged by `find_boilerplate` from ``text``, optionally counting them in ``count_as``.

    ``site`` names the column that groups pages, such as a host. Lines are compared after trimming whitespace. Blank
    lines and lines exactly at ``max_ratio`` are retained. Every row is returned, even if all its lines are removed.
    Duplicate rows count as separate pages, null sites form their own group, and a null text counts as a page and stays
    null. Empty input produces empty output.

    The boilerplate set per site is bounded by its mean lines per page divided by ``max_ratio``, regardless of page
    count.
    """
    boilerplate = find_boilerplate(pages, max_ratio, min_pages, site, text)
    site_keys = stage(
        boilerplate.groupBy("site").agg(F.collect_list("line_key").alias("keys"))
    )
    lookup_col, lines_col, temp_col = unique_column_names(
        pages, "common", "lines", "present"
    )
    split_df = with_lookup_struct(
        pages, [F.col(site)], site_keys, lookup_col
    ).withColumn(lines_col, F.split(text, "\n"))
    matched_keys = F.sort_array(
        F.array_intersect(F.col(lookup_col)["keys"], F.transform(lines_col, _line_key))
    )
    flagged_df = with_struct_fields(
        split_df, F.struct(matched_keys.alias(temp_col))
    ).drop(lookup_col)

    content_lines = F.filter(
        lines_col,
        lambda line: ~_sorted_array_contains(F.col(temp_col), _line_key(line)),
    )
    filtered_df = with_struct_fields(
        flagged_df, F.struct(content_lines.alias(temp_col))
    )
    n_removed = F.coalesce(
        F.array_size(lines_col) - F.array_size(temp_col), F.lit(0)
    ).cast("bigint")
    result_df = filtered_df.withColumn(count_as, n_removed) if count_as else filtered_df
    return result_df.withColumn(text, F.array_join(temp_col, "\n")).drop(
        lines_col, temp_col
    )


def _line_key(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _sorted_array_contains(sorted_keys: Column, key: Column) -> Column:
    """Test membership by binary search. Spark's linear search would be quadratic on long, mostly boilerplate pages."""

    def search_step(index: Column, level: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), level)
        return F.when(F.get(sorted_keys, next_index) <= key, next_index).otherwise(
            index
        )

    levels = F.sequence(F.log2(F.array_size(sorted_keys)).cast("int"), F.lit(0))
    return (
        F.get(sorted_keys, F.aggregate(levels, F.lit(0), search_step)) == key
    ).eqNullSafe(True)
