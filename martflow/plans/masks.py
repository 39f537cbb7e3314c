"""Mask list jobs: loading, compiling, and matching payment texts.

The vehicle list (``list1``) and the food list (``list2``) are SQL LIKE
patterns kept in the technical parameter table (or in comma-separated text
files).  See :mod:`martflow.functions.masks` for the matching rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.masks import contains_any_keyword, mask_hits
from martflow.operators import masks as mask_ops
from martflow.sources import tables

INCLUDE = "include"
EXCLUDE = "exclude"


def _params(spark: SparkSession, root: str) -> DataFrame:
    return mask_ops.params_masks(tables.read_table(spark, root, tables.PARAMS))


def params_table_load(spark: SparkSession, root: str) -> DataFrame:
    """ParamName, Mask: the two mask lists from the parameter table."""
    return _params(spark, root)


def mask_list_load(spark: SparkSession, root: str) -> DataFrame:
    """ListName, LineNo, ItemNo, Mask: one row per mask of the mask files."""
    return mask_ops.file_masks(tables.read_table(spark, root, tables.MASK_FILE_LINES))


def keyword_patterns(masks: DataFrame, list_col: str = "ListName") -> DataFrame:
    """Per list, one keyword alternation pattern.

    Each mask loses every ``%`` and has its backslashes doubled; empty results
    are dropped; the distinct keywords are sorted by code point and joined
    with ``|``.  Columns: ListName, Pattern, MaskCount.
    """
    keyword = F.replace(F.replace(F.col("Mask"), F.lit("%"), F.lit("")), F.lit("\\"), F.lit("\\\\"))
    keywords = masks.select(F.col(list_col).alias("ListName"), keyword.alias("Keyword")).where(
        F.length("Keyword") > 0
    )
    return keywords.groupBy("ListName").agg(
        F.array_join(F.array_sort(F.collect_set("Keyword")), "|").alias("Pattern"),
        F.size(F.collect_set("Keyword")).cast("int").alias("MaskCount"),
    )


def mask_regex_compile(spark: SparkSession, root: str) -> DataFrame:
    """One keyword pattern string per mask file list."""
    return keyword_patterns(mask_list_load(spark, root))


def keyword_regex_filter(
    spark: SparkSession, root: str, list_name: str = mask_ops.VEHICLE_LIST, mode: str = INCLUDE
) -> DataFrame:
    """Postings whose text contains (``include``) or lacks (``exclude``) a keyword of a list.

    Keywords are the list's masks without ``%``, matched as literal,
    case-sensitive substrings.  NULL texts are in neither result.
    """
    if mode not in (INCLUDE, EXCLUDE):
        raise ValueError(f"mode must be {INCLUDE!r} or {EXCLUDE!r}")
    ops = tables.read_table(spark, root, tables.OPERATION)
    keywords = (
        _params(spark, root)
        .select("ParamName", F.replace("Mask", F.lit("%"), F.lit("")).alias("Mask"))
        .where(F.length("Mask") > 0)
    )
    words = mask_ops.configured_masks(keywords, list_name)
    hit = F.coalesce(contains_any_keyword(F.col("Comment"), words), F.lit(False))
    return ops.where(F.col("Comment").isNotNull() & (hit if mode == INCLUDE else ~hit))


def _matched(text: Column, masks: list[str]) -> Column:
    """The numbers of the masks that the text matches, as an array."""
    if not masks:
        return F.array().cast("array<int>")
    return F.array_compact(F.array(*(F.when(hit, F.lit(i)) for i, hit in enumerate(mask_hits(text, masks)))))


def mask_hits_list2(spark: SparkSession, root: str, list_name: str = mask_ops.FOOD_LIST) -> DataFrame:
    """Postings matching at least one mask of the list, with MaskCount (distinct masks matched)."""
    ops = tables.read_table(spark, root, tables.OPERATION)
    masks = mask_ops.configured_masks(_params(spark, root), list_name)
    return ops.withColumn("MaskCount", F.size(_matched(F.col("Comment"), masks))).where(F.col("MaskCount") > 0)


def mask_misses_list1(spark: SparkSession, root: str, list_name: str = mask_ops.VEHICLE_LIST) -> DataFrame:
    """Postings matching no mask of the list, NULL and empty texts included."""
    ops = tables.read_table(spark, root, tables.OPERATION)
    flagged = mask_ops.with_mask_flag(ops, "Comment", _params(spark, root), list_name, "_hit")
    return flagged.where(~F.col("_hit")).drop("_hit")


def mask_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per configured mask: postings it matches, and those matching no other mask of its list.

    One pass over the postings finds the masks that each text matches; only
    these few pairs are counted.
    """
    comments = tables.read_table(spark, root, tables.OPERATION).select("Comment")
    lists = mask_ops.configured_mask_lists(_params(spark, root))
    labels = [(name, i, mask) for name, masks in sorted(lists.items()) for i, mask in enumerate(masks)]
    per_list = [
        F.struct(F.lit(name).alias("ListName"), _matched(F.col("Comment"), masks).alias("Matched"))
        for name, masks in sorted(lists.items())
    ]
    if not labels:
        return spark.createDataFrame([], "ListName string, Mask string, Postings bigint, OnlyMask bigint")
    counts = (
        comments.select(F.inline(F.array(*per_list)))
        .select("ListName", F.size("Matched").alias("n"), F.explode("Matched").alias("MaskNo"))
        .groupBy("ListName", "MaskNo")
        .agg(F.count(F.lit(1)).alias("Postings"), F.count_if(F.col("n") == 1).alias("OnlyMask"))
    )
    return (
        spark.createDataFrame(labels, "ListName string, MaskNo int, Mask string")
        .join(counts, ["ListName", "MaskNo"], "left")
        .select("ListName", "Mask", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("Postings", "OnlyMask")))
    )


# Independent DuckDB statements of the same results (default parameters), over
# the source tables registered as views under their names; used by the tests.
_MASKS_DUCKDB = r"""
WITH masks AS (
    SELECT ParamName, regexp_replace(Value, '^\s+|\s+$', '', 'g') AS Mask
    FROM calc_params WHERE ParamName IN ('list1', 'list2')
), kept AS (SELECT * FROM masks WHERE Mask IS NOT NULL AND Mask <> '')
"""

PARAMS_TABLE_LOAD_DUCKDB = _MASKS_DUCKDB + "SELECT ParamName, Mask FROM kept"

MASK_HITS_LIST2_DUCKDB = _MASKS_DUCKDB + """
SELECT o.*, CAST(m.n AS INTEGER)
FROM ledger_operation o,
     LATERAL (SELECT count(DISTINCT k.Mask) AS n FROM kept k
              WHERE k.ParamName = 'list2' AND o.Comment LIKE k.Mask) m
WHERE m.n > 0
"""

MASK_MISSES_LIST1_DUCKDB = _MASKS_DUCKDB + """
SELECT o.* FROM ledger_operation o
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.ParamName = 'list1' AND o.Comment LIKE k.Mask)
"""

MASK_HIT_COUNTS_DUCKDB = _MASKS_DUCKDB + """
, pairs AS (SELECT DISTINCT ParamName, Mask FROM kept),
matches AS (
    SELECT p.ParamName, p.Mask, o.rid
    FROM pairs p JOIN (SELECT row_number() OVER () AS rid, Comment FROM ledger_operation) o
      ON o.Comment LIKE p.Mask
), per_posting AS (
    SELECT ParamName, rid, count(*) AS n FROM matches GROUP BY ParamName, rid
)
SELECT p.ParamName, p.Mask,
       (SELECT count(*) FROM matches m WHERE m.ParamName = p.ParamName AND m.Mask = p.Mask),
       (SELECT count(*) FROM matches m JOIN per_posting q
              ON q.ParamName = m.ParamName AND q.rid = m.rid
        WHERE m.ParamName = p.ParamName AND m.Mask = p.Mask AND q.n = 1)
FROM pairs p
"""

MASK_LIST_LOAD_DUCKDB = r"""
WITH items AS (
    SELECT list_name, line_no,
           list_filter(list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ','),
                                      lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                       lambda x: length(x) > 0) AS masks
    FROM mask_file_lines
)
SELECT list_name, line_no, CAST(i AS INTEGER), masks[i]
FROM items, range(1, len(masks) + 1) r(i)
"""

MASK_REGEX_COMPILE_DUCKDB = r"""
WITH items AS (
    SELECT list_name,
           list_filter(list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ','),
                                      lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                       lambda x: length(x) > 0) AS masks
    FROM mask_file_lines
), keywords AS (
    SELECT DISTINCT list_name, replace(replace(m, '%', ''), '\', '\\') AS kw
    FROM items, unnest(masks) t(m)
)
SELECT list_name, string_agg(kw, '|' ORDER BY kw), CAST(count(*) AS INTEGER)
FROM keywords WHERE kw <> '' GROUP BY list_name
"""

KEYWORD_REGEX_FILTER_DUCKDB = _MASKS_DUCKDB + """
SELECT o.* FROM ledger_operation o
WHERE EXISTS (SELECT 1 FROM kept k
              WHERE k.ParamName = 'list1' AND replace(k.Mask, '%', '') <> ''
                AND contains(o.Comment, replace(k.Mask, '%', '')))
"""
