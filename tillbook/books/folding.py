"""Compact small writes and change files into their base tables to keep reads fast."""

from collections import Counter
from collections.abc import Iterable

from tillbook.books.transaction import Transaction
from tillbook.schemas import Table
from tillbook.storage.layout import partition_of


def fold_tables(transaction: Transaction, tables: Iterable[Table]) -> None:
    """Compact partitions that have change files or multiple folders, preserving their data."""
    for table in tables:
        folder_counts = Counter(map(partition_of, transaction.base.folders(table)))
        fragmented = {
            partition for partition, count in folder_counts.items() if count > 1
        }
        fragmented.update(map(partition_of, transaction.base.changes(table)))
        if fragmented:
            transaction.overwrite(
                table, transaction.read(table, fragmented), fragmented
            )
