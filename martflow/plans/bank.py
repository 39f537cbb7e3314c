"""Lazy access to the bank source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martflow.sources import tables


@dataclass(frozen=True)
class BankTables:
    clients: DataFrame
    accounts: DataFrame
    operations: DataFrame
    rates: DataFrame
    params: DataFrame


def bank_tables(spark: SparkSession, root: str) -> BankTables:
    return BankTables(
        clients=tables.read_table(spark, root, tables.CLIENT),
        accounts=tables.read_table(spark, root, tables.ACCOUNT),
        operations=tables.read_table(spark, root, tables.OPERATION),
        rates=tables.read_table(spark, root, tables.RATE),
        params=tables.read_table(spark, root, tables.PARAMS),
    )
