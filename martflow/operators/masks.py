"""Mask lists: loading them and flagging payment texts.

The two lists are configured in the technical parameter table: rows named
``list1`` (vehicle masks) and ``list2`` (food masks), one LIKE pattern per
row.  They can also arrive as comma-separated text files.

Flagging a posting needs the list's patterns.  A list is configuration, not
data: :func:`configured_mask_lists` reads it once and the patterns become
literal predicates over one pass of the postings, for lists of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.masks import (
    BYTE_ORDER_MARK,
    matches_any_mask,
    trimmed,
)

LIST_NAMES = ("list1", "list2")
VEHICLE_LIST = "list1"
FOOD_LIST = "list2"


def params_masks(params: DataFrame) -> DataFrame:
    """ParamName, Mask: the configured masks, trimmed, blanks and other names dropped."""
    mask = trimmed(F.col("Value"))
    return (
        params.where(F.col("ParamName").isin(*LIST_NAMES))
        .select("ParamName", mask.alias("Mask"))
        .where(F.col("Mask").isNotNull() & (F.length("Mask") > 0))
    )


def file_masks(lines: DataFrame) -> DataFrame:
    """ListName, LineNo, ItemNo, Mask from comma-separated mask file lines.

    A leading byte-order mark is removed, items are trimmed and empty items
    dropped; ItemNo counts the kept items of a line from 1.  Masks are not
    otherwise changed (``%%`` stays inside one mask).
    """
    text = F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")
    items = F.filter(
        F.transform(F.split(text, ",", -1), lambda item: trimmed(item)),
        lambda item: F.length(item) > 0,
    )
    return lines.select(
        F.col("list_name").alias("ListName"),
        F.col("line_no").cast("int").alias("LineNo"),
        F.posexplode(items).alias("pos", "Mask"),
    ).select("ListName", "LineNo", (F.col("pos") + 1).cast("int").alias("ItemNo"), "Mask")


def configured_mask_lists(masks: DataFrame, name_col: str = "ParamName") -> dict[str, list[str]]:
    """Every list's distinct masks, sorted, from one read of the configuration."""
    grouped: dict[str, list[str]] = {}
    for name, mask in masks.select(name_col, "Mask").distinct().collect():
        grouped.setdefault(name, []).append(mask)
    return {name: sorted(items) for name, items in grouped.items()}


def configured_masks(masks: DataFrame, list_name: str, name_col: str = "ParamName") -> list[str]:
    """The distinct masks of one list, sorted."""
    return configured_mask_lists(masks.where(F.col(name_col) == list_name), name_col).get(list_name, [])


def with_mask_flags(df: DataFrame, text_col: str, masks: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Add one boolean column per list (``flags`` maps list name to column name)."""
    lists = configured_mask_lists(masks.where(F.col("ParamName").isin(*flags)))
    for list_name, flag in flags.items():
        df = df.withColumn(flag, matches_any_mask(F.col(text_col), lists.get(list_name, [])))
    return df


def with_mask_flag(
    df: DataFrame, text_col: str, masks: DataFrame, list_name: str, flag: str
) -> DataFrame:
    """Add boolean ``flag``: ``text_col`` matches at least one mask of the list.

    NULL text matches nothing, so its flag is False.
    """
    return with_mask_flags(df, text_col, masks, {list_name: flag})
